"""The job's own run history: monthly summaries, missed days and what to resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import parse_instant


def _per_day(run_history: DataFrame) -> DataFrame:
    """One row per run day: attempts, status counts, and the last attempt's status."""
    return run_history.groupBy(F.to_date("as_of").alias("run_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
    )


def run_attempt_summary(run_history: DataFrame) -> DataFrame:
    """Attempts per month by status, days run to ok, and days run to ok more than once."""
    return (
        _per_day(run_history)
        .groupBy(F.trunc("run_date", "month").alias("month"))
        .agg(
            F.sum("attempts").cast("long").alias("attempts"),
            F.sum("ok").cast("long").alias("ok"),
            F.sum("failed").cast("long").alias("failed"),
            F.sum("running").cast("long").alias("running"),
            F.count_if(F.col("ok") >= 1).alias("days_ok"),
            F.count_if(F.col("ok") >= 2).alias("days_repeated"),
        )
    )


def _days_between(first: F.Column, last: F.Column) -> F.Column:
    """Ascending days from ``first`` to ``last``; empty when ``first`` is later."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def missed_run_days(run_history: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Days since the first run, up to yesterday, with no successful attempt."""
    yesterday = parse_instant(as_of).date() - dt.timedelta(days=1)
    span = run_history.agg(F.min(F.to_date("as_of")).alias("first"))
    days = span.select(F.explode(_days_between(F.col("first"), F.lit(yesterday))).alias("run_date"))
    per_day = _per_day(run_history)
    return (
        days.join(per_day, "run_date", "left")
        .where(F.coalesce(F.col("ok"), F.lit(0)) == 0)
        .select(
            "run_date",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            "last_status",
        )
    )


def resume_after_stop(run_history: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Run days still to do: after the last successful day up to the run day.

    When no day has succeeded the list starts at the first recorded day.
    Each day carries its run instant (the day at the time of day of ``as_of``).
    """
    t = parse_instant(as_of)
    offset = t.hour * 3600 + t.minute * 60 + t.second
    bounds = run_history.agg(
        F.max(F.when(F.col("status") == "ok", F.to_date("as_of"))).alias("last_done"),
        F.min(F.to_date("as_of")).alias("first"),
    )
    start = F.coalesce(F.date_add("last_done", 1), F.col("first"))
    days = bounds.select(F.explode(_days_between(start, F.lit(t.date()))).alias("run_date"))
    return (
        days.join(_per_day(run_history), "run_date", "left")
        .select(
            "run_date",
            F.timestamp_add("SECOND", F.lit(offset), F.col("run_date").cast("timestamp_ntz")).alias("as_of"),
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            "last_status",
        )
        .orderBy("run_date")
    )
