"""Deleted line runs against a comparison of all of them."""

import random

import pytest

from staywatch.llm.line_runs import remove_repeated_runs

WORDS = 5


def brute_force(texts):
    """Every line from which ``WORDS`` words are reached starts a run; later copies of a run go, outside the first."""
    firsts, gone = {}, {i: set() for i in texts}
    for i, text in sorted(texts.items()):
        lines = [line.split() for line in (text or "").split("\n")]
        for start, line in enumerate(lines):
            words, end = 0, start
            while line and end < len(lines) and words + len(lines[end]) < WORDS:
                words += len(lines[end])
                end += 1
            if not line or end == len(lines):
                continue
            run = tuple(tuple(x) for x in lines[start : end + 1] if x)
            if run in firsts:
                doc, last = firsts[run]
                gone[i] |= set(range(max(start, last + 1) if doc == i else start, end + 1))
            else:
                firsts[run] = (i, end)
    return {i: text and "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i]) for i, text in texts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_runs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = ["a", "b b", "c  c c", "", "d", "e e", " f"]
    texts = {i: "\n".join(rng.choice(lines[: rng.randint(1, 7)]) for _ in range(rng.randint(1, 15))) for i in range(40)} | {90: None, 91: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {row["doc_id"]: row["text"] for row in remove_repeated_runs(docs, min_words=WORDS).collect()}
    assert got == brute_force(texts)


def test_the_first_of_overlapping_copies_stays(spark):
    docs = spark.createDataFrame([(1, "\n".join(["one line of five words"] * 20))], "doc_id long, text string")
    assert remove_repeated_runs(docs).first()["text"].count("\n") == 9
