"""A patient holding a third of all stays: the pair listing is split, results unchanged."""

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from staywatch.model import Policy
from staywatch.operators import reports, steps
from staywatch.operators.census import pending_action_census, stay_tag_actions
from staywatch.operators.repair import managed_tag_repair
from staywatch.plans.nightly import nightly_run

T = dt.datetime(2024, 7, 1, 0, 15)
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "16",
}


@contextmanager
def split_settings(spark):
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_inputs(spark, n=300000):
    stays = spark.range(n).select(
        F.col("id").alias("stay_id"),
        F.when(F.col("id") % 3 == 0, F.lit(999)).otherwise(F.col("id") % 4000).cast("long").alias("patient_id"),
        F.lit("I").alias("stay_type"),
        F.lit("2024-05-01 00:00:00").cast("timestamp_ntz").alias("admitted_at"),
        F.lit(None).cast("date").alias("discharge_date"),
        F.lit(None).cast("timestamp_ntz").alias("discharged_at"),
    )
    tags = spark.range(8000).select(
        F.col("id").alias("tag_id"), (F.col("id") % 4000).alias("patient_id"), F.lit(12).cast("int").alias("category")
    ).unionByName(
        spark.range(3).select(
            (F.col("id") + 10**6).alias("tag_id"), F.lit(999).cast("long").alias("patient_id"), F.lit(46).cast("int").alias("category")
        )
    )
    return stays, tags


def test_hot_patient_join_is_split_and_counts_agree(spark):
    stays, tags = skewed_inputs(spark)
    expected = {r["action"]: r["n"] for r in pending_action_census(stays, tags, T, Policy()).collect()}
    with split_settings(spark):
        pairs = stay_tag_actions(stays, tags, T, Policy()).select("action")
        rows = pairs.collect()
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    got = {}
    for r in rows:
        got[r["action"]] = got.get(r["action"], 0) + 1
    assert got == expected
    assert "SortMergeJoin(skew=true)" in plan


@pytest.mark.parametrize("step", [steps.enrol_grant, steps.escalate_events, steps.escalate_grant, steps.replace_grant])
def test_steps_that_return_stays_split_the_hot_patient(spark, step):
    stays, tags = skewed_inputs(spark)
    tags = tags.unionByName(spark.createDataFrame([(2 * 10**6, 1, 47)], tags.schema))
    expected = step(stays, tags, T, Policy()).count()
    with split_settings(spark):
        result = step(stays, tags, T, Policy())
        assert len(result.collect()) == expected
        assert "SortMergeJoin(skew=true)" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        lambda stays, tags: steps.escalate_untag(stays, tags, T, Policy()),
        lambda stays, tags: reports.stranded_tags(stays, tags, T, Policy()),
        lambda stays, tags: reports.orphan_tags(stays, tags),
    ],
)
def test_steps_that_return_tags_shuffle_one_row_per_patient(spark, run, monkeypatch):
    stays, tags = skewed_inputs(spark)
    for module in (steps, reports):  # shows what is otherwise behind a checkpoint
        monkeypatch.setattr(module, "cut_lineage", lambda df: df)
    with split_settings(spark):
        plan = run(stays, tags)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Range (0, 300000")].splitlines()[::-1]
    first = next(line for line in above if "Exchange" in line or "HashAggregate" in line)
    assert "HashAggregate" in first


def hot_tags(spark, n=300000):
    """A third of the tags on one patient, as risk tags that every removal rule meets."""
    stays = spark.range(4000).select(
        F.col("id").alias("stay_id"),
        F.when(F.col("id") == 0, F.lit(999)).otherwise(F.col("id")).cast("long").alias("patient_id"),
        F.lit("I").alias("stay_type"),
        F.lit("2024-05-01 00:00:00").cast("timestamp_ntz").alias("admitted_at"),
        F.when(F.col("id") % 2 == 0, F.lit("2024-06-30").cast("date")).alias("discharge_date"),
        F.lit(None).cast("timestamp_ntz").alias("discharged_at"),
    )
    patient = F.when(F.col("id") % 3 == 0, F.lit(999)).otherwise(F.col("id") % 8000).cast("long")
    category = F.when(F.col("id") % 5 == 0, F.lit(12)).otherwise(F.lit(46)).cast("int")
    return stays, spark.range(n).select(F.col("id").alias("tag_id"), patient.alias("patient_id"), category.alias("category"))


@pytest.mark.parametrize(
    "run",
    [
        lambda stays, tags: steps.discharge_untag(stays, tags, T, Policy()),
        lambda stays, tags: steps.escalate_untag(stays, tags, T, Policy()),
        lambda stays, tags: steps.replace_untag(stays, tags, T, Policy()),
        lambda stays, tags: steps.replace_events(stays, tags, T, Policy()),
        lambda stays, tags: steps.managed_tags_left_yesterday(stays, tags, T, Policy()),
        lambda stays, tags: steps.unaudited_risk_removals(stays, tags, T, Policy()),
        lambda stays, tags: reports.stranded_tags(stays, tags, T, Policy()),
        lambda stays, tags: reports.orphan_tags(stays, tags),
        lambda stays, tags: managed_tag_repair(stays, tags, T, Policy()),
        lambda stays, tags: nightly_run(stays, tags, T, Policy()).tags,
    ],
)
def test_a_patient_with_very_many_tags_is_split(spark, run):
    stays, tags = hot_tags(spark)
    expected = run(stays, tags).count()
    with split_settings(spark):
        result = run(stays, tags)
        assert len(result.collect()) == expected
        assert "SortMergeJoin(skew=true)" in result._jdf.queryExecution().executedPlan().toString()
