"""Hard negatives against plain inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywatch.llm import hard_negatives
from staywatch.llm.hard_negatives import mine_hard_negatives

SHAPE = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    whole = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and None not in vector and np.isfinite(vector).all():
            whole[i] = (label, [int(np.floor(256 * x)) for x in vector])
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    found = set()
    for anchor in filter(is_anchor, whole):
        order = sorted((-score(anchor, i), i) for i in whole if i != anchor)
        own = [(s, i) for s, i in order if whole[i][0] == whole[anchor][0]][:positives]
        for s, positive in own:
            fits = [(t, i) for t, i in order if whole[i][0] != whole[anchor][0] and -50 * s <= -100 * t <= -95 * s]
            found |= {(anchor, positive, n + 1, i, -s, -t) for n, (t, i) in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("scale", [1, 3e5])
def test_negatives_match_brute_force(spark, scale, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 20))
    rows = [(i, list(map(float, scale * (centres[i % 6] + rng.normal(size=20)))), i % 4, "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3, "x") for i in range(30)]  # ties
    rows += [(400, None, 1, "x"), (401, rows[0][1], None, "x"), (402, [], 1, "x"), (None, rows[0][1], 1, "x")]
    rows += [(403, [None, *rows[0][1][1:]], 1, "x"), (404, [float("nan")] * 20, 1, "x"), (405, [float("inf")] * 20, 1, "x")]
    rows += [(410, rows[10][1][:7], 2, "x"), (420, rows[20][1] + [9.0] * 9, 0, "x")]
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    got = mine_hard_negatives(spark.createDataFrame(rows, SHAPE), F.col("vec_id") % 5 == 0).collect()
    expected = brute_force(rows, lambda i: i % 5 == 0)
    assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(i // 2, [1.0 + i // 2, 1.0], i // 2 % 2, None) for i in range(12)]
    table = spark.createDataFrame(rows, SHAPE)
    got = mine_hard_negatives(table, F.col("vec_id") < 3).collect()
    assert set(map(tuple, got)) == brute_force(rows, lambda i: i < 3) and len(got) == len(set(got))
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_scores_are_exact_inner_products():
    rng = np.random.default_rng(2)
    for bound in (2, 256, 2**20, 2**28):
        anchors, rows = (rng.integers(-bound, bound, (n, 24)) for n in (70, 33))
        bits, planes = hard_negatives.bit_planes(rows)
        assert planes.shape == (33, bits, 3) and (hard_negatives.from_planes(planes) == rows).all()
        assert (hard_negatives.scores(hard_negatives.subset_sums(anchors), planes) == anchors @ rows.T).all()
