"""Dense keys after a high-water mark, independent of partitioning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.operators.keys import assign_ids


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10**6), unique=True, max_size=200), st.integers(0, 10**9))
def test_keys_are_dense_and_unique(spark, values, mark):
    df = spark.createDataFrame([(v, v % 7) for v in values], "stay_id long, patient_id long")
    got = sorted(r["tag_id"] for r in assign_ids(df, ["patient_id", "stay_id"], mark, "tag_id", 16).collect())
    assert got == list(range(mark + 1, mark + 1 + len(values)))


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_keys_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(500).selectExpr("id AS stay_id", "id % 13 AS patient_id")
    base = {r["stay_id"]: r["tag_id"] for r in assign_ids(df, ["patient_id", "stay_id"], 10, "tag_id", 8).collect()}
    other = {
        r["stay_id"]: r["tag_id"]
        for r in assign_ids(df.repartition(partitions), ["patient_id", "stay_id"], 10, "tag_id", 8).collect()
    }
    assert base == other


def test_major_column_orders_keys(spark):
    df = spark.range(300).selectExpr("id AS stay_id", "CAST(id % 3 AS INT) AS step")
    rows = assign_ids(df, ["stay_id"], 0, "audit_id", 4, major="step").collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r["step"], []).append(r["audit_id"])
    assert max(by_step[0]) < min(by_step[1]) and max(by_step[1]) < min(by_step[2])
