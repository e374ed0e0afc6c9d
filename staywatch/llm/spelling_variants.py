"""Groups of spelling variants: words one edit away from a clearly more frequent word.

Two words are near if one code point is put in, left out or replaced.  That is
so exactly if their common prefix and common suffix together reach the length of
the longer word minus one.  One of the two then covers half of it, so only
words that share the first or the last half are compared: as padded matrices of
code points, block against block, each block of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.storage import stored

#: Letters of the Latin alphabet, with the marked ones of Latin-1.
RUN = r"[A-Za-zÀ-ÿ]+"
#: Words of one block, on average; pairs compared at a time.
BLOCK, PAIRS = 2048, 1 << 21


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_chars: int = 5, least_count: int = 3, ratio: int = 2
) -> DataFrame:
    """The words of all texts, each with the more frequent word it may stand for.

    Words are the runs of letters, with A to Z in lower case, that have
    ``least_chars`` code points and occur ``least_count`` times.  Returns
    ``word``, its count ``n``, ``n_near`` words one edit away, ``form``: the
    most frequent of these (the first in code-point order if equal), if it is
    ``ratio`` times as frequent as the word, with its count ``form_n``, and
    ``root``: the last word that following the forms leads to.

    Null and empty texts have no words; repeated rows count each; other columns
    are ignored.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they could lead in circles")
    words = stored(count_words(docs, text_column, least_chars, least_count), "words")
    near = near_words(words)
    clear = F.col("near_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.when(clear, F.col("near")).alias("form"),
        F.when(clear, F.col("near_n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
    found = stored(found, "forms")
    root = F.coalesce("root", "word").alias("root")
    return found.join(_roots(found), "word", "left").select("word", "form", root, "n", "n_near", "form_n")


def count_words(docs: DataFrame, text_column: str = "text", least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``: how often it occurs in all texts."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(RUN), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= least_chars).groupBy("run").agg(F.count("*").alias("n"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = runs.groupBy(F.translate("run", upper, upper.lower()).alias("word"))
    return words.agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """For words with a near one: ``n_near``, and the most frequent, ``near`` with its count ``near_n``."""
    one = lambda name, value: value.alias(name)
    halves = []
    for longer in (F.length("word"), F.length("word") + 1):  # of the pairs that the word can be in
        half = F.floor(longer / 2).cast("int")
        halves.append(F.struct(one("longer", longer), one("first", F.lit(True)), one("part", F.substr("word", F.lit(1), half))))
        halves.append(F.struct(one("longer", longer), one("first", F.lit(False)), one("part", F.substr("word", -half))))
    key = ["longer", "first", "part"]
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("half")).select("word", "n", "half.*")

    crowded = keyed.groupBy(*key).count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = keyed.join(crowded, key, "left").withColumn("blocks", blocks)
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = [*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    by_count = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word", "own")))
    tiles = dealt.groupBy(*tile).agg(by_count.alias("words")).where(F.size("words") > 1)

    shape = "word string, n_near long, minus_n long, near string"
    found = tiles.select("longer", "first", "low", "high", "words").mapInArrow(_compare_tiles, shape)
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def _compare_tiles(batches):
    for batch in batches:
        longer, first, low, high, groups = batch.columns
        ends, structs = groups.offsets.to_numpy(), groups.values
        minus_n, words, own = structs.field("minus_n"), structs.field("word").to_pylist(), structs.field("own").to_numpy()
        rows, counts, bests = [], [], []
        across = low.to_numpy() != high.to_numpy()
        for at in range(batch.num_rows):
            a, b = ends[at], ends[at + 1]
            count, best = near_in_tile(words[a:b], longer[at].as_py(), first[at].as_py(), own[a:b] if across[at] else None)
            some = np.flatnonzero(count)
            rows.append(a + some)
            counts.append(count[some])
            bests.append(a + best[some])
        if rows:
            words, best = structs.field("word"), pa.array(np.concatenate(bests))
            columns = [words.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(counts)), minus_n.take(best), words.take(best)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "minus_n", "near"])


def near_in_tile(words: list[str], longer: int, first: bool, blocks: np.ndarray | None = None):
    """How many near words each word has in a tile, and the place of the first of them.

    All words share their first (or last) half and have ``longer`` code points or
    one less; pairs of two shorter ones are left to their own tile, pairs that
    share the first half too to the tile of that.  With ``blocks``, only words
    of different blocks are compared.
    """
    half = longer // 2
    ahead = np.array(words, f"U{longer}").view(np.uint32).reshape(-1, longer)
    back = np.array([word[::-1] for word in words], f"U{longer}").view(np.uint32).reshape(-1, longer)
    full = np.fromiter(map(len, words), np.int64, len(words)) == longer
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    long, short = np.flatnonzero(full), np.flatnonzero(~full)
    for start in range(0, len(long), step := max(1, PAIRS // len(words))):
        some = long[start : start + step]
        prefix = _common(ahead[some], ahead, half if first else 0)
        near = prefix + _common(back[some], back, 0 if first else half) >= longer - 1
        near[np.arange(len(some)), some] = False
        if not first:
            near &= prefix < half
        if blocks is not None:
            near &= blocks[some][:, None] != blocks
        count[some] = near.sum(1)
        best[some] = near.argmax(1)
        near = near[:, short]
        count[short] += near.sum(0)
        best[short] = np.minimum(best[short], np.where(near.any(0), some[near.argmax(0)], len(words)))
    return count, best


def _common(some: np.ndarray, others: np.ndarray, known: int) -> np.ndarray:
    """Length of the common start of each pair of lines, of which ``known`` code points are sure."""
    same = np.ones((len(some), len(others)), bool)
    length = np.full(same.shape, known, np.int32)
    for at in range(known, some.shape[1]):
        same &= some[:, at, None] == others[:, at]
        if not same.any():
            break
        length += same
    return length


def _roots(found: DataFrame) -> DataFrame:
    """The end of each chain of forms; every round doubles the links a word has followed."""
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left"), "roots")
        moved = links.where("next is not null").limit(1).count()
        links = links.select("word", F.coalesce("next", "root").alias("root"))
        if not moved:
            return links
