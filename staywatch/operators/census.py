"""The cohort of stays a run considers, pending actions and the phase gates.

The census pairs every cohort stay with every tag of its patient (a patient
with k tags gives k pairs) and counts pairs per action.  Counting does not
need the pairs themselves: stays are first reduced to (patient, open,
long-stay age) groups and tags to (patient, category) groups, then the two
small aggregates are joined and the pair count is the product.  A patient
holding a third of all stays collapses to at most four rows before the
shuffle, so the join has no hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import age_days, aged, is_inpatient, is_open, left_yesterday
from staywatch.functions import action as action_of
from staywatch.model import PHASES, STAYS, Policy


def inpatient_stays(encounters: DataFrame, policy: Policy) -> DataFrame:
    """Stays of the configured type, with the columns the steps use."""
    return encounters.where(is_inpatient(policy)).select(*[f.name for f in STAYS.fields])


def cohort(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Stays aged at least the risk threshold that are open or left yesterday.

    ``stays`` must already be inpatient stays.  Columns: stay_id, patient_id,
    age, is_open.
    """
    return stays.where(aged(as_of, policy.risk_days) & (is_open() | left_yesterday(as_of))).select(
        "stay_id",
        "patient_id",
        age_days("admitted_at", as_of).alias("age"),
        is_open().alias("is_open"),
    )


def stay_tag_actions(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Every cohort stay with every tag of its patient and the pair's action.

    This lists the pairs, so the output grows with stays times tags per
    patient; adaptive execution splits a hot patient's partition of the
    stay side across tasks.
    """
    c = cohort(stays, as_of, policy)
    pairs = c.join(tags.select("patient_id", "tag_id", "category"), "patient_id", "left")
    return pairs.select(
        "stay_id",
        "patient_id",
        "tag_id",
        "category",
        "age",
        "is_open",
        action_of(F.col("category"), F.col("is_open"), F.col("age") >= F.lit(policy.long_days), policy).alias(
            "action"
        ),
    )


def pending_action_census(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Number of (stay, tag) pairs per pending action; absent actions have no row."""
    c = cohort(stays, as_of, policy)
    stay_groups = c.groupBy(
        "patient_id", "is_open", (F.col("age") >= F.lit(policy.long_days)).alias("aged_long")
    ).agg(F.count(F.lit(1)).alias("stays"))
    tag_groups = tags.groupBy("patient_id", "category").agg(F.count(F.lit(1)).alias("tags"))
    pairs = stay_groups.join(tag_groups, "patient_id", "left")
    return (
        pairs.select(
            action_of(F.col("category"), F.col("is_open"), F.col("aged_long"), policy).alias("action"),
            (F.col("stays") * F.coalesce(F.col("tags"), F.lit(1))).alias("pairs"),
        )
        .groupBy("action")
        .agg(F.sum("pairs").cast("long").alias("n"))
    )


def census_summary_line(census: DataFrame) -> DataFrame:
    """One row: ``'action: n. '`` items in byte order of action, concatenated."""
    items = F.array_sort(F.collect_list(F.struct("action", "n")))
    text = F.array_join(F.transform(items, lambda x: F.format_string("%s: %d. ", x["action"], x["n"])), "")
    return census.agg(F.coalesce(text, F.lit("")).alias("summary"))


def phase_gates(census: DataFrame) -> DataFrame:
    """Four rows, phases D, I, U, A: whether the census has the action, and its count."""
    wide = census.agg(*[F.max(F.when(F.col("action") == F.lit(p), F.col("n"))).alias(p) for p in PHASES])
    stacked = wide.selectExpr(
        "stack(4, " + ", ".join(f"'{p}', `{p}`" for p in PHASES) + ") as (phase, n)"
    )
    return stacked.select(
        "phase",
        F.col("n").isNotNull().alias("ran"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("planned"),
    )


def is_noop(census: DataFrame) -> bool:
    """True when no pair needs an action (every pair is ``NA``, or there are none)."""
    return census.agg(F.coalesce(F.sum(F.when(F.col("action") != F.lit("NA"), F.col("n"))), F.lit(0))).first()[0] == 0
