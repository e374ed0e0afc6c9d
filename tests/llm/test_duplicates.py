"""Near-duplicate groups and repeated line runs, against brute force on small rows."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywatch.llm import simhash
from staywatch.llm.line_runs import remove_repeated_runs

SHAPE = "doc_id long, text string, a string, fingerprint string"


def test_groups_match_brute_force_on_odd_rows(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "x"]), " ".join(words), None, "", " \t\n", "One two", "ONE  TWO", "q " * 5000]
    rows = [(10 - i, text, "clash", "clash") for i, text in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SHAPE)).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    group = {i: {i} for i in got}
    for i, j in combinations(got, 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            for k in (joined := group[i] | group[j]):
                group[k] = joined
    assert {i: min(members) for i, members in group.items()} == {i: r["component_id"] for i, r in got.items()}
    assert prints[7] == prints[6] == prints[5] == 0 and prints[4] == prints[3]


def test_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "a b c d e", "", ""), (1, "a b c d e", "", ""), (None, "z", "", "")], SHAPE)
    assert simhash.near_duplicates(rows).count() == 3
    assert simhash.drop_near_duplicates(rows).count() == 2
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("parts, crowd", [(2, 1 << 20), (3, 1 << 20), (5, 1 << 20), (2, 20)])
def test_links_connect_what_all_pairs_connect(spark, parts, crowd):
    rng = np.random.default_rng(parts)
    centres = rng.integers(-(2**63), 2**63, 15)
    prints = {int(centre ^ sum(1 << int(b) for b in rng.choice(63, n, replace=False))) for centre in centres for n in rng.integers(0, 5, 12)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, parts, crowd).collect()
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4

    def groups(pairs):
        group = {p: frozenset([p]) for p in prints}
        for a, b in pairs:
            group |= dict.fromkeys(group[a] | group[b], group[a] | group[b])
        return set(group.values())

    assert all(close(link["a"], link["b"]) for link in links)
    assert groups((link["a"], link["b"]) for link in links) == groups(p for p in combinations(prints, 2) if close(*p))


def test_thresholds_add_up_and_follow_the_cost():
    even = [np.full(32, 0.5), np.full(32, 0.5)]
    skewed = [np.full(32, 0.01), np.full(32, 0.5)]
    assert sum(t + 1 for t in simhash.allot_thresholds(10**6, even, 4)) == 5
    loose, tight = simhash.allot_thresholds(10**6, skewed, 4)
    assert loose < tight


def test_later_copies_of_line_runs_go(spark):
    run = "one two three\n\nfour  five six"
    texts = {1: f"start\n{run}\nend", 2: f"other\n{run}", 3: run, 4: "four five six\nalone", 5: None, 6: "", 7: f"{run}\nmid\n{run}"}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, cut string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_runs(docs, min_words=6).collect()}
    assert got == {1: texts[1], 2: "other", 3: "", 4: texts[4], 5: None, 6: "", 7: "mid"}
    assert remove_repeated_runs(docs.where(F.lit(False))).count() == 0
    twice = docs.where("doc_id = 1").unionAll(docs.where("doc_id = 1"))
    assert [r["text"] for r in remove_repeated_runs(twice, min_words=6).collect()] == [texts[1]] * 2
