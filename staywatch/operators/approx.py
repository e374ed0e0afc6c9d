"""Sketch-based estimates for dashboards over very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both aggregate
partially on every task, so only small sketches are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import action as action_of
from staywatch.functions import as_of_column, elapsed_days, is_open
from staywatch.model import Policy
from staywatch.operators.census import cohort

#: Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summaries (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10000
#: Quantiles reported for the age of open stays.
AGE_QUANTILES = (0.5, 0.9, 0.99)


def approx_cohort_patients(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Estimated distinct patients per pending action.

    Pairs are reduced to (patient, action) before the sketch: a patient's
    stays collapse by (open, long-stay age) and tags by category first.
    """
    c = cohort(stays, as_of, policy)
    stay_groups = c.select("patient_id", "is_open", (F.col("age") >= F.lit(policy.long_days)).alias("aged_long")).distinct()
    tag_groups = tags.select("patient_id", "category").distinct()
    pairs = stay_groups.join(tag_groups, "patient_id", "left").select(
        "patient_id", action_of(F.col("category"), F.col("is_open"), F.col("aged_long"), policy).alias("action")
    )
    return pairs.groupBy("action").agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("double").alias("approx_patients")
    )


def approx_distinct_tagged_patients(tags: DataFrame) -> DataFrame:
    """Estimated distinct patients per tag category (null is one category)."""
    return tags.groupBy("category").agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("double").alias("approx_patients")
    )


def approx_open_age_quantiles(stays: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Approximate median and upper percentiles of elapsed days of open stays."""
    open_ = stays.where(is_open() & F.col("admitted_at").isNotNull() & (F.col("admitted_at") <= as_of_column(as_of)))
    sketch = open_.agg(
        F.percentile_approx(elapsed_days("admitted_at", as_of), list(AGE_QUANTILES), QUANTILE_ACCURACY).alias("p")
    )
    pairs = ", ".join(f"CAST({q} AS DOUBLE), get(p, {i})" for i, q in enumerate(AGE_QUANTILES))
    return sketch.selectExpr(f"stack({len(AGE_QUANTILES)}, {pairs}) as (quantile, elapsed_days)").select(
        "quantile", F.col("elapsed_days").cast("double").alias("elapsed_days")
    )
