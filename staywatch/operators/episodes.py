"""Episodes of care and the outlook for current stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions import as_of_column, discharge_instant, parse_instant
from staywatch.functions.time import SECONDS_PER_DAY, rounded_days, seconds_until_age
from staywatch.model import Policy


def stays_until(stays: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Stays admitted by ``as_of``, with ``ended_at`` (null while open) and the ``seconds`` they lasted so far.

    A discharge after ``as_of`` is not known yet; one before the admission
    counts as at the admission.
    """
    at, end = as_of_column(as_of), discharge_instant()
    ended = F.when(end <= at, F.greatest(F.col("admitted_at"), end))
    return stays.where(F.col("admitted_at") <= at).select(
        "patient_id",
        "admitted_at",
        ended.alias("ended_at"),
        F.timestamp_diff("SECOND", F.col("admitted_at"), F.coalesce(ended, at)).alias("seconds"),
    )


def inpatient_episodes(stays: DataFrame, as_of: str | dt.datetime, gap_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Stays that overlap or follow each other within ``gap_seconds``, joined into episodes.

    Admissions of a patient that lie less than the gap apart always belong
    together.  So stays are first summed up by patient and time slot of that
    length, which leaves a patient with very many stays one row per slot; a
    running latest end over the slots then tells where an episode begins.
    """
    slot = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("admitted_at")) / gap_seconds)
    slots = (
        stays_until(stays, as_of)
        .groupBy("patient_id", slot.alias("slot"))
        .agg(
            F.min("admitted_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max(F.col("ended_at").isNull()).alias("is_open"),
            F.count(F.lit(1)).alias("stays"),
            F.max("seconds").alias("longest"),
        )
    )
    by_time = Window.partitionBy("patient_id").orderBy("slot")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    joined = F.max("is_open").over(before) | (
        F.col("started_at") <= F.timestamp_add("SECOND", F.lit(gap_seconds), F.max("ended_at").over(before))
    )
    begun = slots.withColumn("begins", (~F.coalesce(joined, F.lit(False))).cast("int"))
    episodes = (
        begun.withColumn("episode", F.sum("begins").over(by_time))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.when(~F.max("is_open"), F.max("ended_at")).alias("ended_at"),
            F.sum("stays").alias("stays"),
            F.max("longest").alias("longest"),
        )
    )
    lasted = F.timestamp_diff("SECOND", F.col("started_at"), F.coalesce(F.col("ended_at"), as_of_column(as_of)))
    return episodes.select(
        "patient_id",
        "started_at",
        "ended_at",
        "stays",
        rounded_days(lasted).alias("age"),
        rounded_days(F.col("longest")).alias("longest_stay_age"),
    )


def long_stay_forecast(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """How many current inpatients reach the long-stay age on each coming day.

    The share of stays that end at each age, among those that got that far,
    gives the chance that an open stay goes on to the long-stay age.  ``due``
    counts the stays that would reach it on a day, ``expected`` adds up their
    chances.  The stays are read once and summed up by age and day, which
    leaves a few rows per day of the threshold, however many stays there are.
    """
    limit, first = policy.long_days, parse_instant(as_of).date()
    age = F.least(rounded_days(F.col("seconds")), F.lit(limit))
    reaches = F.to_date(F.timestamp_add("SECOND", F.lit(seconds_until_age(limit)), F.col("admitted_at")))
    opened = F.col("ended_at").isNull()
    rows = (
        stays_until(stays, as_of)
        .groupBy(age.alias("age"), opened.alias("open"), F.when(opened & (age < limit), reaches).alias("day"))
        .count()
        .collect()
    )
    chance = [1.0] * (limit + 1)
    for j in range(limit - 1, -1, -1):
        reached = sum(row["count"] for row in rows if row["age"] >= j)
        ended = sum(row["count"] for row in rows if row["age"] == j and not row["open"])
        chance[j] = chance[j + 1] * (1 - ended / reached if reached else 1.0)
    days = {first + dt.timedelta(days=i): [0, 0.0] for i in range(limit + 1)}
    for row in rows:
        if row["day"] is not None:
            days[row["day"]][0] += row["count"]
            days[row["day"]][1] += row["count"] * chance[row["age"]]
    return stays.sparkSession.createDataFrame(
        [(day, due, expected) for day, (due, expected) in days.items()], "day date, due long, expected double"
    )
