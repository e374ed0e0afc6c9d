"""The audit log: cleaning, daily counts, replay, reconciliation and dwell times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions import normalised_event, readable_event
from staywatch.functions.time import ntz_literal, parse_instant
from staywatch.model import AUDIT, TAGS
from staywatch.operators.keys import assign_ids
from staywatch.session import path_exists


def clean_tag_log(tag_log: DataFrame) -> DataFrame:
    """Readable log rows in the audit layout, with the event normalised and a run_date."""
    return tag_log.where(readable_event()).select(
        "audit_id",
        "patient_id",
        "category",
        normalised_event().alias("event"),
        "occurred_at",
        "actor",
        F.to_date("occurred_at").alias("run_date"),
    )


def write_clean_tag_log(tag_log: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the log once: readable rows in the audit layout, unreadable rows set aside.

    Rows go under ``target`` partitioned by ``outcome`` and ``run_date``
    (``outcome=clean`` is the audit table partitioned by day,
    ``outcome=quarantine`` keeps unreadable rows as they were).  Returns
    (clean, quarantine) read back.
    """
    spark = tag_log.sparkSession
    readable = readable_event()
    tag_log.select(
        "audit_id",
        "patient_id",
        "category",
        F.when(readable, normalised_event()).otherwise(F.col("event")).alias("event"),
        "occurred_at",
        "actor",
        F.to_date("occurred_at").alias("run_date"),
        F.when(readable, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
    ).hint("rebalance", "outcome", "run_date").write.mode("errorifexists").partitionBy("outcome", "run_date").parquet(target)
    cols = ["audit_id", "patient_id", "category", "event", "occurred_at", "actor", "run_date"]
    out = []
    for outcome in ("clean", "quarantine"):
        path = f"{target.rstrip('/')}/outcome={outcome}"
        if path_exists(spark, path):
            out.append(spark.read.schema(AUDIT).option("basePath", path).parquet(path).select(*cols))
        else:
            out.append(spark.createDataFrame([], AUDIT).select(*cols))
    return out[0], out[1]


def audit_daily_counts(tag_log: DataFrame) -> DataFrame:
    """Events and distinct patients per day, event and category."""
    return (
        clean_tag_log(tag_log)
        .groupBy(F.col("run_date").alias("day"), "event", "category")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("patient_id").alias("patients"))
    )


def _signed(tag_log: DataFrame) -> DataFrame:
    """Readable rows with a category, as +1 for an addition and -1 for a removal."""
    return clean_tag_log(tag_log).where(F.col("category").isNotNull()).withColumn(
        "delta", F.when(F.col("event") == F.lit("INC"), F.lit(1)).otherwise(F.lit(-1))
    )


def tags_as_of_from_log(tag_log: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Tags a patient held at ``at`` by the log: additions minus removals, when positive."""
    return (
        _signed(tag_log)
        .where(F.col("occurred_at") <= ntz_literal(parse_instant(at)))
        .groupBy("patient_id", "category")
        .agg(F.sum("delta").cast("long").alias("net"))
        .where(F.col("net") > 0)
    )


def tag_log_reconciliation(tags: DataFrame, tag_log: DataFrame) -> DataFrame:
    """Patients and categories where held tags differ from the log's net count."""
    held = tags.where(F.col("category").isNotNull()).groupBy("patient_id", "category").agg(
        F.count(F.lit(1)).alias("held")
    )
    logged = _signed(tag_log).groupBy("patient_id", "category").agg(F.sum("delta").cast("long").alias("logged"))
    both = held.join(logged, ["patient_id", "category"], "full_outer")
    return both.select(
        "patient_id",
        "category",
        F.coalesce("held", F.lit(0)).cast("long").alias("held"),
        F.coalesce("logged", F.lit(0)).cast("long").alias("logged"),
    ).where(F.col("held") != F.col("logged"))


def tag_dwell_times(tag_log: DataFrame) -> DataFrame:
    """Pair each logged addition with the removal that closed it, first in first out.

    Per patient and category, in (occurred_at, audit_id) order, a removal
    closes the earliest open addition and is ignored when none is open.  With
    S the running sum of +1/-1, a removal is ignored exactly when S reaches a
    new low below every earlier value and 0; the k-th removal that is not
    ignored closes the k-th addition.  Running sums and minima are computed
    per day of the log first and then carried across days, so one patient's
    long history is split over many tasks instead of one.
    """
    rows = _signed(tag_log).select("audit_id", "patient_id", "category", "occurred_at", "delta")
    rows = rows.withColumn("day", F.to_date("occurred_at"))
    group = ["patient_id", "category"]
    order = [F.col("occurred_at"), F.col("audit_id")]
    in_day = Window.partitionBy(*group, "day").orderBy(*order)
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    is_inc = (F.col("delta") == 1).cast("long")
    local = rows.select(
        "*",
        F.sum("delta").over(running).alias("l_sum"),
        F.sum(is_inc).over(running).alias("l_inc"),
        F.sum(1 - is_inc).over(running).alias("l_exc"),
    ).withColumn("l_prev_min", F.min("l_sum").over(before))

    days = local.groupBy(*group, "day").agg(
        F.sum("delta").alias("d_sum"),
        F.sum(is_inc).alias("d_inc"),
        F.sum(1 - is_inc).alias("d_exc"),
        F.min("l_sum").alias("d_min"),
    )
    prior = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        *group,
        "day",
        F.coalesce(F.sum("d_sum").over(prior), F.lit(0)).alias("c_sum"),
        F.coalesce(F.sum("d_inc").over(prior), F.lit(0)).alias("c_inc"),
        F.coalesce(F.sum("d_exc").over(prior), F.lit(0)).alias("c_exc"),
        "d_min",
    )
    carried = carried.withColumn(
        "c_min", F.min(F.col("c_sum") + F.col("d_min")).over(prior)
    ).drop("d_min")

    walk = local.join(carried, [*group, "day"])
    s = F.col("c_sum") + F.col("l_sum")
    prev_min = F.least(
        F.lit(0),
        F.coalesce(F.col("c_min"), F.lit(0)),
        F.coalesce(F.col("c_sum") + F.col("l_prev_min"), F.lit(0)),
    )
    walk = walk.select(
        "audit_id",
        *group,
        "occurred_at",
        "delta",
        s.alias("s"),
        prev_min.alias("prev_min"),
        (F.col("c_inc") + F.col("l_inc")).alias("incs"),
        (F.col("c_exc") + F.col("l_exc")).alias("excs"),
    )
    additions = walk.where(F.col("delta") == 1).select(
        F.col("audit_id").alias("inc_audit_id"), *group, F.col("occurred_at").alias("added_at"), F.col("incs").alias("rank")
    )
    removals = walk.where((F.col("delta") == -1) & (F.col("s") >= F.col("prev_min"))).select(
        *group,
        F.col("occurred_at").alias("removed_at"),
        (F.col("excs") + F.least(F.col("prev_min"), F.col("s"))).alias("rank"),
    )
    paired = additions.join(removals, [*group, "rank"], "left")
    return paired.select(
        "inc_audit_id",
        *group,
        "added_at",
        "removed_at",
        (F.timestamp_diff("SECOND", F.col("added_at"), F.col("removed_at")) / F.lit(86400.0)).alias("dwell_days"),
    )


def tag_flapping(tag_log: DataFrame, within_seconds: int = 7 * 86400) -> DataFrame:
    """Tags re-added soon after their removal: a sign of rules that undo each other.

    Per patient and category, in (occurred_at, audit_id) order, each
    addition is compared with the latest removal before it; when the gap is
    at most ``within_seconds`` one row is returned.  The latest earlier
    removal is a running maximum, computed per day and carried across days
    so a long history is spread over many tasks.
    """
    rows = _signed(tag_log).select("audit_id", "patient_id", "category", "occurred_at", "delta")
    rows = rows.withColumn("day", F.to_date("occurred_at"))
    group = ["patient_id", "category"]
    removal_at = F.when(F.col("delta") == -1, F.col("occurred_at"))
    before = Window.partitionBy(*group, "day").orderBy("occurred_at", "audit_id").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("l_last", F.max(removal_at).over(before))
    days = rows.groupBy(*group, "day").agg(F.max(removal_at).alias("d_last"))
    prior = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*group, "day", F.max("d_last").over(prior).alias("c_last"))
    walk = local.join(carried, [*group, "day"]).where(F.col("delta") == 1)
    last_removal = F.greatest(F.col("l_last"), F.col("c_last"))
    gap = F.timestamp_diff("SECOND", last_removal, F.col("occurred_at"))
    return walk.where(last_removal.isNotNull() & (gap <= F.lit(within_seconds))).select(
        "patient_id",
        "category",
        last_removal.alias("removed_at"),
        F.col("occurred_at").alias("readded_at"),
        F.col("audit_id").alias("inc_audit_id"),
        (gap / F.lit(3600.0)).alias("gap_hours"),
    )


def tags_from_log(tag_log: DataFrame, before: dt.date) -> DataFrame:
    """The tags that the log says were held when ``before`` began, one row each, with keys from 1."""
    held = tags_as_of_from_log(tag_log, dt.datetime.combine(before, dt.time()) - dt.timedelta(seconds=1))
    each = held.select("patient_id", "category", F.explode(F.sequence(F.lit(1), F.col("net"))).alias("copy"))
    return assign_ids(each, ["patient_id", "category", "copy"], 0, "tag_id").select(*TAGS.names)


def event_differences(audit: DataFrame, tag_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Tag events of which a replay's audit rows and the log hold different numbers.

    Both are counted in one aggregation, by the day of the event, patient,
    category and event, for events from ``first_day`` to ``last_day``.  ``audit``
    may hold equal rows once, with their number in ``repeats``.
    """
    columns = ["occurred_at", "patient_id", "category", "event"]
    repeats = F.col("repeats") if "repeats" in audit.columns else F.lit(1)
    none, one = (F.lit(number).cast("long") for number in (0, 1))
    known = clean_tag_log(tag_log).where(F.col("category").isNotNull())
    both = audit.select(*columns, repeats.cast("long").alias("replayed"), none.alias("logged")).unionByName(
        known.select(*columns, none.alias("replayed"), one.alias("logged"))
    )
    day = F.to_date("occurred_at")
    return (
        both.where(day.between(F.lit(first_day), F.lit(last_day)))
        .groupBy(day.alias("day"), "patient_id", "category", "event")
        .agg(F.sum("replayed").alias("replayed"), F.sum("logged").alias("logged"))
        .where(F.col("replayed") != F.col("logged"))
    )
