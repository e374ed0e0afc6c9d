"""Packing, decontamination, quality rules, languages, toxicity and pages on small rows."""

import datetime as dt
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from staywatch.llm import chat_formatting, html_wrappers, jobs, language_mixture, line_quality, packing, toxicity
from staywatch.llm.decontamination import OVERLAP, SEEDS, find_contamination
from staywatch.llm.line_quality import score_documents
from staywatch.llm.url_lists import filter_captures

ODD = [None, "", " \n\t", "Ünï T̈est, don't<|endoftext|> A.B. it's.", "a b c a b c a\n\na b\na b\n#$", "Wort " * 9000]


def test_packing_is_an_exact_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, jobs.default_tokenizer()).toPandas()
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    for doc, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(ODD[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        own = own.sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"])] == list(own["ids_crc32"])
    ordered = pieces.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (before == ordered["offset"]).all() and ordered.groupby("sequence_id")["length"].sum().max() <= 4096
    assert packing.pack_documents(docs.limit(0), jobs.default_tokenizer()).count() == 0


def test_windows_use_every_piece_and_fill_as_well_as_possible():
    counts = {7: 3, 5: 4, 3: 2, 2: 1}
    windows = packing.fill_windows(counts, 10)
    used = Counter()
    for window, times in windows:
        assert sum(length * n for length, n in window.items()) <= 10
        used.update({length: n * times for length, n in window.items()})
    assert used == counts and sum(times for _, times in windows) == 5


def test_seeds_survive_any_two_replaced_words():
    for replaced in combinations(range(OVERLAP), 2):
        assert any(not {at + p for p in seed} & set(replaced) for seed in SEEDS for at in range(OVERLAP - seed[-1]))


def test_contamination_is_found_through_replaced_words(spark):
    item = [f"item{i}" for i in range(20)]
    changed = [*item]
    changed[4] = changed[11] = "other"
    texts = [" ".join(item).upper(), "before " + ", ".join(changed) + " after", " ".join(item[:9]), None, "", "clean words " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    found = find_contamination(docs, bench).collect()
    assert sorted(map(tuple, found)) == [(0, 5, 20), (1, 5, 18)]
    assert find_contamination(docs, bench.limit(0)).count() == 0


def test_passages_are_found_without_identifiers(spark):
    passages = [" ".join(f"{name}{i}" for i in range(20)) for name in ("one", "two")]
    docs = spark.createDataFrame([(None, passages[0]), (1, passages[1]), (None, "clean")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, passages[0]), (None, passages[1]), (None, "short")], "item_id long, text string")
    assert set(map(tuple, find_contamination(docs, bench).collect())) == {(None, 5, 20), (1, None, 20)}


def test_quality_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, source string")
    for row in score_documents(docs).collect():
        text = ODD[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert tuple(row)[1:6] == expected


def test_equal_windows_are_found_around_one_with_the_same_low_bits(spark):
    windows = spark.createDataFrame([([5, 5 + (1 << 40), 5],)], "windows array<long>")
    assert windows.select(line_quality._repeat_words()).first()[0] == 5


def test_boilerplate_documents_are_rejected_and_copies_kept(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    rows = [(i, f"{menu}\nown text {name(i)}", "site") for i in range(40)]
    copy = "\n".join(" ".join(f"line{n}word{i}" for i in range(20)) for n in range(10))
    rows += [(100 + i, copy, "site") for i in range(40)]
    kept = {r["doc_id"]: r["kept"] for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(40)) and all(kept[100 + i] for i in range(40))


def test_documents_that_are_nearly_all_template_are_rejected(spark):
    template = "\n".join(" ".join(f"part{chr(97 + n)}{chr(97 + i)}" for i in range(10)) for n in range(10))
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    rows = [(i, f"{template}\nonly {name(i)} is new", "site") for i in range(60)]
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert scored.where("not base_failed and not kept").count() == 60


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = jobs.document_languages(spark, folder).where("held_out").join(documents.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.95
    model = language_mixture.learn_languages(documents)
    one, other = (documents.where(f"lang = '{lang}' and n_chars > 1500").first()["text"][:1500] for lang in ("en", "de"))
    assert set(model.mixture(one + " " + other)) == {"en", "de"} and list(model.mixture(one)) == ["en"]
    assert model.mixture(None) == model.mixture("12 !?") == {}


def test_gapped_insults_are_recognised(spark):
    # Invented texts: made-up words stand for insults.
    names = [f"n{i * 7919:x}" for i in range(240)]
    plain = [f"the weather with {' '.join(names[i : i + 3])} was fine" for i in range(0, 120)]
    rude = [f"the weather with {' '.join(names[i : i + 3])} was zorgblat" for i in range(120, 236)]
    rows = spark.createDataFrame([(t, 0) for t in plain] + [(t, 1) for t in rude], "text string, toxic int")
    model = toxicity.learn_toxicity(rows)
    scores = model.scores(["such a zorgblat", "such a zor-gb.lat", "such a zorxgblat", "such fine weather", "", None])
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()


def test_a_letter_put_into_a_short_insult_does_not_hide_it(spark):
    # Invented texts: made-up words stand for insults.
    for insult in ("zorg", "blarn", "vivok"):
        marks = toxicity.Landmarks([insult.encode()])
        gapped = [insult[:i] + letter + insult[i:] for i in range(len(insult) + 1) for letter in "x" + insult]
        assert (marks.features([*gapped, " ".join(insult), ". ".join(insult)]) >= toxicity.SIMILAR).all()
        assert not marks.features(["a b", "fine weather", insult[::-1], insult[:2] + "tuwe"]).any()
    names = [f"n{i * 7919:x}" for i in range(240)]
    rows = [(f"the weather with {' '.join(names[i : i + 3])} was {'fine' if i < 120 else 'zorg'}", int(i >= 120)) for i in range(236)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert (model.scores(["such a zoxrg", "such a z o r g"]) > 0.5).all()


def test_article_text_without_what_surrounds_it(spark):
    page = "<title>T</title><nav><a href=x>Menu</a></nav><article><h1>Head &amp; tail</h1><p>One <b>bold</b>\n word<p>Two{}</article><div class='comments'>Nice</div>"
    rows = [(1, "http://a.b/1", page.format("")), (2, "http://a.b/2", page.format("<p>Three")), (3, None, None), (4, "x", "<p>Lone</p><footer>f</footer>")]
    found = html_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    start = "Head & tail\nOne bold word\nTwo"
    assert {r["page_id"]: r["text"] for r in found} == {1: start, 2: start + "\nThree", 3: "", 4: "Lone"}


def test_pages_with_and_without_an_article_element_share_a_host(spark):
    pages = ["<nav>Menu</nav><article><p>Inside</p></article><p>Beside</p>", "<nav>Menu</nav><div><p>Plain</p></div>", "<main></main><p>Bare</p>"]
    rows = [(i, f"http://a.b/{i}", page) for i, page in enumerate(pages)]
    found = html_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {0: "Inside", 1: "Plain", 2: "Bare"}


def test_repeated_parts_fold_and_missing_ones_become_optional():
    assert html_wrappers.fold(list("xababac")) == ["x", ["+", "a", "b"], "a", "c"]
    merged = html_wrappers.align([["a", False], ["b", False]], [["a", False], ["c", False], ["b", False]])
    assert merged == [["a", False], ["c", True], ["b", False]]


def test_conversations_read_back_exactly(spark):
    # Invented turns that hold the template's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <s>", None, "", "line\nbreak"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(texts)] + [(2, 0, None, "x")]
    turns = chat_formatting.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(chat_formatting.read_turn(t["piece"]) for t in turns) == sorted((r[2] or "", r[3] or "") for r in rows)
    learnt = [chat_formatting.unescape(t["piece"][t["text_from"] : t["text_to"]]) for t in turns if t["loss"]]
    assert learnt == [texts[1], ""]


def test_templates_see_every_earlier_turn(spark):
    def alternating(messages):
        assert all(m["role"] == ("assistant" if i % 2 else "user") for i, m in enumerate(messages))
        return "".join(f"{i}:{m['content']};" for i, m in enumerate(messages))

    # Invented turns.
    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(10)]
    turns = chat_formatting.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), alternating).collect()
    assert [t["piece"] for t in turns] == [f"{i}:text {i};" for i in range(10)]
    assert [t["piece"][t["text_from"] : t["text_to"]] for t in turns] == [f"text {i}" for i in range(10)]
    assert not any(t["replaced"] for t in turns)


def test_template_that_rewrites_history_is_detected():
    last_only = lambda messages: "".join(m["content"] if m is messages[-1] else "..." for m in messages)
    first, second = ({"role": "user", "content": text} for text in ("hello", "again"))
    assert chat_formatting.locate_turn([first], second, last_only)["replaced"] == 5
    assert chat_formatting.locate_turn([first], second, chat_formatting.inst_template)["replaced"] == 0


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = [("Bad.org", "spam", day(5), True), ("bad.org", "spam", day(9), False), ("ok.org/x/", "ads", day(1), True), (None, "ads", day(1), True)]
    urls = {"http://www.bad.org/a": (7, True), "http://bad.org": (9, False), "https://bad.org/": (4, False), "http://ok.org/x/y?z": (2, True),
            "http://ok.org/xy": (2, False), "nonsense": (7, False), "http://notbad.org": (7, False)}
    captures = [(i, url, dt.datetime(2024, 1, n)) for i, (url, (n, _)) in enumerate(urls.items())] + [(99, None, None)] * 2
    found = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz"),
        spark.createDataFrame(changes, "entry string, category string, changed_on date, listed boolean"),
    ).collect()
    assert len(found) == len(captures)
    assert {r["url"]: r["blocked"] for r in found} == {url: blocked for url, (_, blocked) in urls.items()} | {None: False}
