"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from staywatch.llm import spelling_variants as variants

ABC = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(texts):
    lower = str.maketrans(ABC, ABC.lower())
    runs = (run.translate(lower) for text in texts for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in Counter(runs).items() if len(word) >= 5 and count >= 3}
    near = {word: sorted((-n[other], other) for other in n if is_near(word, other)) for word in n}
    form = {word: some[0][1] if some and -some[0][0] >= 2 * n[word] else None for word, some in near.items()}
    root = lambda word: word if form[word] is None else root(form[word])
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("block", [2048, 7])
def test_variants_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK", block)
    rng = random.Random(block)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randint(4, 8))) for _ in range(250)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [" ".join(rng.choice(words[: rng.randint(1, len(words))]) for _ in range(60)) for _ in range(60)]
    texts += [None, "", "12 _ -", "Zebra,ZEBRA;zebra ÀÉÎÕÜ", "long" * 5000, *["zebras zebra"] * 6]
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    got = variants.spelling_variants(docs).collect()
    expected = brute_force(texts)
    assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected
    assert any(row["form"] not in (None, row["root"]) for row in got)


def test_an_empty_table(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
