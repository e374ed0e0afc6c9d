"""Main text of web pages, by wrappers inferred for each host.

The pages of a host come from few templates.  A page is read as a stream of
tags and text slots.  Parts that follow each other repeatedly become a repeated
group, and streams of the same host are aligned one after another: what only
some have becomes optional.  The result is a regular expression without unions,
the host's wrapper.  Text that nearly all pages of a host share is part of the
template, like its tags, and left out; where pages differ there is a slot.  What
differs but belongs to no article, such as adverts, menus and readers' comments,
is told by its elements and their names.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.storage import stored

#: Text on this share of a host's pages is template, if the host has so many pages.
SHARED, LEAST_PAGES = 0.8, 10

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?!svg\b[^>]*/>)(script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements, and words in class, id and role, that hold no part of an article.
_OTHER = frozenset("nav header footer aside form button select menu dialog head".split())
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
#: Of these, the words that say so as part of a longer name too, even in an article.
_CLEAR_NAMES = frozenset(
    "advert advertisement adverts breadcrumb breadcrumbs comment comments cookie cookies navbar newsletter popup promo sidebar "
    "sponsored".split()
)
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose id is an anchor rather than a role in the page.
_ANCHORED = frozenset("p li dt dd td th blockquote pre figure".split())


def extract_articles(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The main text of every page: identifier, URL, ``text`` and its length ``n_chars``.

    Blocks are joined by line breaks in page order, with white space inside a
    block taken as one space.  A null or empty page has an empty text.  Pages
    whose URL is null or names no host share one wrapper.  Other columns are
    ignored, and repeated rows get a row each.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    own = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host")
    )
    extract = F.pandas_udf(_extract, "string")
    # Stored, so that its size is known: a small table is broadcast, else large hosts are split.
    wrappers = stored(infer_wrappers(own).drop("wrapper"), "wrappers")
    texts = own.join(wrappers, "host", "left").withColumn("text", extract("html", "slots", "shared"))
    return texts.select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars")
    )


def _extract(pages: pd.Series, slots: pd.Series, shared: pd.Series) -> pd.Series:
    known = {own: [set(some) for some in json.loads(own)] for own in slots.unique()}
    template = {own: frozenset(map(int, own.split())) for own in shared.unique()}
    texts = [main_text(html or "", *known[own], template[common]) for html, own, common in zip(pages, slots, shared)]
    return pd.Series(texts, dtype="object")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A row per ``host``: its ``wrapper`` as JSON, the ``slots`` that hold the article, and the ``shared`` texts.

    Each task first aligns what it has of a host and counts its texts, so at most
    one wrapper per task and host is shuffled, and only the texts that half of
    the host's pages in the task have.  That is enough to find every text that
    nine tenths of all pages share.
    """

    def align_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts: dict[str, _Host] = {}
        read = 0
        for batch in batches:
            for name, html in zip(batch["host"], batch["html"]):
                hosts.setdefault(name, _Host()).add(html or "")
                read += len(html or "")
            if read > 1 << 28:
                yield _host_rows(hosts)
                hosts, read = {}, 0
        yield _host_rows(hosts)

    def align_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        host = wrapper = None
        for batch in batches:
            done = []
            for following, text in zip(batch["host"], batch["wrapper"]):
                if following != host:
                    done += [(host, wrapper)] if wrapper is not None else []
                    host, wrapper = following, None
                wrapper = align(wrapper, json.loads(text))
            yield _slot_rows(done)
        yield _slot_rows([(host, wrapper)] if wrapper is not None else [])

    parts = stored(pages.select("host", "html").mapInPandas(align_pages, "host string, wrapper string, text long, pages long"), "streams")
    streams, texts = parts.where("wrapper is not null"), parts.where("text is not null")
    sizes = streams.groupBy("host").agg(F.sum("pages").alias("of")).where(F.col("of") >= LEAST_PAGES)
    common = texts.groupBy("host", "text").agg(F.sum("pages").alias("pages")).join(sizes, "host")
    common = common.where(F.col("pages") >= SHARED * F.col("of")).groupBy("host")
    common = common.agg(F.array_join(F.collect_list(F.col("text").cast("string")), " ").alias("shared"))
    dealt = streams.select("host", "wrapper").distinct().repartition("host").sortWithinPartitions("host", "wrapper")
    slots = dealt.mapInPandas(align_wrappers, "host string, wrapper string, slots string")
    return slots.join(common, "host", "left").fillna("", ["shared"])


class _Host:
    """What a task has read of a host."""

    def __init__(self):
        self.wrapper, self.seen, self.pages = None, set(), 0
        self.texts: Counter[int] = Counter()

    def add(self, html: str) -> None:
        page = list(read_page(html))
        stream = fold([token for token, _ in page])
        if (key := json.dumps(stream)) not in self.seen:
            self.seen.add(key)
            self.wrapper = align(self.wrapper, [[token, False] for token in stream])
        self.pages += 1
        self.texts.update({text_key(block) for block in page_blocks(page, is_useful)})


def _host_rows(hosts: dict[str, _Host]) -> pd.DataFrame:
    rows = [(name, json.dumps(host.wrapper), None, host.pages) for name, host in hosts.items()]
    rows += [(name, None, text, n) for name, host in hosts.items() for text, n in host.texts.items() if 2 * n >= host.pages]
    shape = {"host": "object", "wrapper": "object", "text": "Int64", "pages": "int64"}
    return pd.DataFrame(rows, columns=list(shape), dtype="object").astype(shape)


def _slot_rows(done: list[tuple[str, list]]) -> pd.DataFrame:
    rows = [(host, json.dumps(wrapper), json.dumps([sorted(some) for some in article_slots(wrapper)])) for host, wrapper in done]
    return pd.DataFrame(rows, columns=["host", "wrapper", "slots"], dtype="object")


# -- pages as streams ------------------------------------------------------------


def read_page(html: str) -> Iterator[tuple[str, str]]:
    """Tags and text slots in page order, each slot with its text.

    A slot is named by the open elements around it.  End tags that were left
    out are added by the usual rules: an end tag closes what is open inside its
    element, and a block ends a paragraph.
    """
    path: list[str] = []
    at = 0
    for tag in _TOKEN.finditer(html):
        if text := html[at : tag.start()]:
            yield "#" + "/".join(path), text
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            opened = next((i for i in reversed(range(len(path))) if path[i].partition(".")[0] == name), None)
            if opened is not None:
                del path[opened:]
                yield "/" + name, ""
            continue
        if name not in _INLINE and name != "br":
            paragraph = next((i for i in reversed(range(len(path))) if path[i].partition(".")[0] == "p"), None)
            if paragraph is not None:
                del path[paragraph:]
        element = ".".join([name, *(_names(name, tag["rest"]) if "=" in tag["rest"] else ())])
        yield element, ""
        if name not in _VOID and not tag["rest"].endswith("/"):
            path.append(element)
    if text := html[at:]:
        yield "#" + "/".join(path), text


def _names(element: str, attributes: str) -> list[str]:
    """The words in an element's attributes that name boilerplate, marked ``~`` if only part of a longer name."""
    found = set()
    for attribute, *values in _NAMED.findall(attributes):
        if element in _HEADINGS or (attribute.lower() == "id" and element in _ANCHORED):
            continue
        for name in "".join(values).lower().split():
            words = set(re.split(r"[^a-z]+", name)) & _OTHER_NAMES
            found |= {word if word == name or word in _CLEAR_NAMES else "~" + word for word in words}
    return sorted(found)


def page_blocks(page: list[tuple[str, str]], is_slot: Callable[[str], bool]) -> list[str]:
    """The text of the slots, a line for each block."""
    blocks, block = [], []
    for token, text in page:
        if token[0] == "#":
            if is_slot(token):
                block.append(text)
        elif block and token.lstrip("/").partition(".")[0] not in _INLINE:
            blocks.append(unescape("".join(block)))
            block = []
    blocks.append(unescape("".join(block)))
    return [line for line in (" ".join(one.split()) for one in blocks) if line]


def main_text(html: str, inside: set[str], outside: set[str], template: frozenset[int] = frozenset()) -> str:
    """The text in the slots ``inside`` if the page has any there, else in those ``outside``.

    Blocks of the host's ``template`` are left out.  Where they are most of the
    text the page is a copy, whose article is the same on many pages, and all stay.
    """
    page = list(read_page(html))
    slots = inside if any(token in inside and text.strip() for token, text in page) else outside
    blocks = page_blocks(page, slots.__contains__)
    if template:
        own = [block for block in blocks if text_key(block) not in template]
        if 2 * sum(map(len, own)) >= sum(map(len, blocks)):
            blocks = own
    return "\n".join(blocks)


def text_key(block: str) -> int:
    return int.from_bytes(blake2b(block.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


# -- wrappers --------------------------------------------------------------------


def fold(stream: list[str]) -> list:
    """Replace parts that follow themselves by one repeated group ``["+", ...]``, inner ones first."""
    out: list = []
    places: dict[str, list[int]] = defaultdict(list)  # of each token, and of groups by their last token

    def last(token) -> str:
        while isinstance(token, list):
            token = token[-1]
        return token

    def put(token) -> None:
        places[last(token)].append(len(out))
        out.append(token)

    def drop(count: int) -> None:
        for token in reversed(out[-count:]):
            places[last(token)].pop()
        del out[-count:]

    for token in stream:
        put(token)
        folded = True
        while folded:
            folded = False
            end = len(out) - 1
            for place in reversed(places[last(out[-1])]):
                size = end - place
                if not size:
                    continue
                part = out[-size:]
                if out[place] == ["+", *part]:
                    drop(size)
                elif len(out) >= 2 * size and out[-2 * size : -size] == part and not (size == 1 and part[0][0] == "+"):
                    drop(2 * size)
                    put(["+", *part])
                else:
                    continue
                folded = True
                break
    return out


def align(wrapper: list | None, other: list) -> list:
    """Merge two wrappers, lists of ``[token or group, optional]``; what one of them lacks becomes optional."""
    if wrapper is None or wrapper == other:
        return other
    a, b = ([json.dumps(token) for token, _ in one] for one in (wrapper, other))
    merged = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [[token, x or y] for (token, x), (_, y) in zip(wrapper[i:i_end], other[j:j_end])]
        else:
            merged += [[token, True] for token, _ in wrapper[i:i_end] + other[j:j_end]]
    return merged


def article_slots(wrapper: list) -> tuple[set[str], set[str]]:
    """The slots inside ``article`` or ``main``, and for pages without these all others but boilerplate and
    repeated groups of bare links."""
    slots, links = set(), set()

    def walk(tokens: list, repeated: bool) -> None:
        texts = [token for token in tokens if isinstance(token, str) and token[0] == "#"]
        if repeated and texts and all("a" in text[1:].split("/") for text in texts):
            links.update(texts)
        slots.update(texts)
        for token in tokens:
            if isinstance(token, list):
                walk(token[1:], True)

    walk([token for token, _ in wrapper], False)
    useful = {slot for slot in slots if is_useful(slot)}
    inside = {slot for slot in useful if _ARTICLE & {part.partition(".")[0] for part in slot[1:].split("/")}}
    return inside, useful - inside - links


@cache
def is_useful(slot: str) -> bool:
    """Whether no element around a slot is boilerplate, by what it is or how it is named.

    An article's own header belongs to it, and in an article only whole names count.
    """
    in_article = False
    for part in slot[1:].split("/"):
        name, *names = part.split(".")
        if in_article:
            names = [word for word in names if word[0] != "~" and word != "header"]
        if (name in _OTHER and not (in_article and name == "header")) or (names and name not in ("html", "body", *_ARTICLE)):
            return False
        in_article = in_article or name in _ARTICLE
    return True
