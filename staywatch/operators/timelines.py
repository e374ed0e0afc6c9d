"""Night-by-night histories of patients, from intervals instead of one row per night.

A stay or a tag counts over an interval of nights.  Each interval gives a step up
where it begins and one down after it ends; steps are summed up by patient and
night before a running sum puts them together.  So a patient with very many stays
or tags has at most one row a night, and nobody has a row for an uneventful one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions import discharge_instant, is_inpatient
from staywatch.functions.events import normalised_event, readable_event
from staywatch.functions.time import SECONDS_PER_DAY, ntz_literal
from staywatch.model import Policy
from staywatch.operators.changes import ROW_COLUMNS, change_versions, snapshot_versions
from staywatch.session import partitions_for

RUN_TIME = dt.time(0, 15)


def _seconds(time: dt.time) -> int:
    return time.hour * 3600 + time.minute * 60 + time.second


def first_night(instant: Column, time: dt.time = RUN_TIME) -> Column:
    """The first day on which ``time`` is not before an instant."""
    return F.to_date(F.timestamp_add("SECOND", F.lit(SECONDS_PER_DAY - 1 - _seconds(time)), instant))


def night_of_age(days: int, time: dt.time = RUN_TIME) -> Column:
    """The first day on which a stay's rounded age at ``time`` is ``days``; it grows by one a night."""
    shift = SECONDS_PER_DAY // 2 - 1 - _seconds(time)
    return F.date_add(F.to_date(F.timestamp_add("SECOND", F.lit(shift), F.col("admitted_at"))), days)


def counts_by_night(intervals: DataFrame, kinds: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """How much of each kind a patient has, as periods of nights without a change.

    ``intervals`` has ``patient_id``, ``kind``, the night it counts from
    (``since``; null: always), the night it no longer counts (``until``; null:
    never) and its ``weight``.  Periods run from night ``since`` to night
    ``until``, both within ``first`` and ``last``.
    """
    begin, end = F.greatest("since", F.lit(first)), F.col("until")
    step = lambda night, weight: F.struct(night.alias("since"), weight.alias("weight"))
    steps = (
        intervals.where((begin <= F.lit(last)) & (end.isNull() | (end > begin)))
        .select("patient_id", "kind", F.inline(F.array(step(begin, F.col("weight")), step(end, -F.col("weight")))))
        .where(F.col("since") <= F.lit(last))
        .groupBy("patient_id", "since")
        .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0)).alias(kind) for kind in kinds])
    )
    by_night = Window.partitionBy("patient_id").orderBy("since")
    following = F.date_sub(F.lead("since").over(by_night), 1)
    return steps.select(
        "patient_id",
        "since",
        F.coalesce(following, F.lit(last)).alias("until"),
        *[F.sum(kind).over(by_night).alias(kind) for kind in kinds],
    )


def _tier_intervals(kinds: dict[str, int], since: Column, until: Column) -> Column:
    """One interval per threshold: from the night a stay reaches that age until it no longer counts."""
    return F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.greatest(night_of_age(days), since).alias("since"),
                until.alias("until"),
                F.lit(1).alias("weight"),
            )
            for kind, days in kinds.items()
        ]
    )


def _due(risk: str, long: str, policy: Policy) -> Column:
    """The category that a patient's oldest stay earns, from the number of stays past each threshold."""
    return F.when(F.col(long) > 0, policy.long_category).when(F.col(risk) > 0, policy.risk_category).cast("int")


def tag_accuracy_history(
    stays: DataFrame, tag_log: DataFrame, first: dt.date, last: dt.date, policy: Policy, log_time: dt.time = dt.time(1)
) -> DataFrame:
    """Per month and managed category: nights of patients on which it was due, held by the log, and both.

    A patient is due the tier of the oldest stay they are in at the run; what they
    hold is the log's additions less its removals up to ``log_time``, when the run
    is over.
    """
    always = F.lit(None).cast("date")
    tiers = {"risk": policy.risk_days, "long": policy.long_days}
    due = stays.where(F.col("admitted_at").isNotNull()).select(
        "patient_id", F.inline(_tier_intervals(tiers, always, first_night(discharge_instant())))
    )
    held = tag_log.where(
        readable_event() & F.col("category").isin(*policy.managed) & F.col("occurred_at").isNotNull()
    ).select(
        "patient_id",
        F.when(F.col("category") == policy.risk_category, "held_risk").otherwise("held_long").alias("kind"),
        first_night(F.col("occurred_at"), log_time).alias("since"),
        always.alias("until"),
        F.when(normalised_event() == "INC", 1).otherwise(-1).alias("weight"),
    )
    periods = counts_by_night(due.unionByName(held), ["risk", "long", "held_risk", "held_long"], first, last)

    category = lambda code, held: F.struct(
        F.lit(code).cast("int").alias("category"),
        F.coalesce(_due("risk", "long", policy) == code, F.lit(False)).alias("due"),
        (F.col(held) > 0).alias("held"),
    )
    month = F.explode(F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month")))
    nights = F.datediff(F.least("until", F.last_day("month")), F.greatest("since", "month")) + 1
    both = F.array(category(policy.risk_category, "held_risk"), category(policy.long_category, "held_long"))
    counted = (
        periods.select("since", "until", F.inline(both))
        .where("due or held")
        .select("*", month.alias("month"))
        .select("month", "category", "due", "held", nights.alias("nights"))
    )
    months = F.sequence(F.trunc(F.lit(first), "month"), F.lit(last), F.expr("interval 1 month"))
    every = (
        stays.sparkSession.range(1)
        .select(F.explode(months).alias("month"))
        .select("month", F.explode(F.array(*map(F.lit, policy.managed))).alias("category"))
        .select("*", F.lit(False).alias("due"), F.lit(False).alias("held"), F.lit(0).alias("nights"))
    )
    total = lambda condition, name: F.sum(F.when(F.expr(condition), F.col("nights")).otherwise(0)).alias(name)
    return (
        counted.unionByName(every)
        .groupBy("month", "category")
        .agg(total("due", "due"), total("held", "held"), total("due and held", "matched"))
    )


def versions_by_night(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """The version of each stay that was known on each night, as periods of nights.

    A change is known from the first run after it was received and counts if no
    later version is known by then.  ``known_from`` is null for what was known
    all along, ``known_until`` (the first night with another version) for what
    is known now.  Both tables are dealt out by stay once, into more partitions
    the more rows they have.
    """
    version = F.struct("v_at", "v_change", "v_id", "deleted", *ROW_COLUMNS)
    parts = max(partitions_for(encounters), partitions_for(changes))
    recorded = change_versions(changes, first_night(F.col("received_at")).alias("known_from")).repartition(parts, "stay_id")
    snapshot = snapshot_versions(encounters.repartition(parts, "stay_id")).withColumn("known_from", F.lit(None).cast("date"))
    changed = changes.select("stay_id").repartition(parts, "stay_id").distinct()
    by_night = Window.partitionBy("stay_id").orderBy(F.col("known_from").asc_nulls_first())
    known = (
        recorded.unionByName(snapshot.join(changed, "stay_id", "left_semi"))
        .groupBy("stay_id", "known_from")
        .agg(F.max(version).alias("v"))
        .withColumn("known_until", F.lead("known_from").over(by_night))
        .withColumn("v", F.max("v").over(by_night))
        .select("stay_id", "known_from", "known_until", "v.*")
    )
    untouched = snapshot.join(changed, "stay_id", "left_anti").withColumn("known_until", F.lit(None).cast("date"))
    return known.unionByName(untouched).where("not deleted").select("stay_id", "known_from", "known_until", *ROW_COLUMNS)


def late_data_tag_errors(
    encounters: DataFrame, changes: DataFrame, first: dt.date, last: dt.date, policy: Policy
) -> DataFrame:
    """Nights and patients whose due tag would have been another, had all changes been there in time.

    ``known`` follows from the changes received by the run, ``actual`` from all
    changes, with discharges after the run left out.
    """
    known = _tier_intervals(
        {"known_risk": policy.risk_days, "known_long": policy.long_days}, F.col("known_from"), F.col("known_until")
    )
    is_open = F.col("discharge_date").isNull()
    left = F.when(~is_open, first_night(discharge_instant()))
    actual = _tier_intervals(
        {"actual_risk": policy.risk_days, "actual_long": policy.long_days}, F.lit(None).cast("date"), left
    )
    counting = is_inpatient(policy) & F.col("admitted_at").isNotNull() & (is_open | (left > F.lit(first)))
    views = F.array(F.when(is_open, known), F.when(F.col("known_until").isNull(), actual))
    intervals = (
        versions_by_night(encounters, changes).where(counting).select("patient_id", F.inline(F.flatten(F.array_compact(views))))
    )
    periods = counts_by_night(intervals, ["known_risk", "known_long", "actual_risk", "actual_long"], first, last)
    return (
        periods.select(
            F.explode(F.sequence("since", "until")).alias("day"),
            "patient_id",
            _due("known_risk", "known_long", policy).alias("known"),
            _due("actual_risk", "actual_long", policy).alias("actual"),
        )
        .where(~F.col("known").eqNullSafe(F.col("actual")))
    )


def threshold_sweep(stays: DataFrame, first: dt.date, last: dt.date, longest: int = 60) -> DataFrame:
    """Mean and greatest number of stays in both tiers per night, for every pair of thresholds up to ``longest`` days.

    Stays are read once and counted by the night they were new and the last night
    they were there.  These counts depend on the length of the range only, and all
    thresholds are read off them.
    """
    born = F.greatest(night_of_age(0), F.date_sub(F.lit(first), longest))
    until = F.least(F.date_sub(first_night(discharge_instant()), 1), F.lit(last))
    since = F.greatest(F.date_add("born", 1), F.lit(first))
    present = (
        stays.where(F.col("admitted_at") <= ntz_literal(dt.datetime.combine(last, RUN_TIME)))
        .select(born.alias("born"), until.alias("until"))
        .groupBy("born", "until")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(since <= F.col("until"))
        .select("born", "n", F.explode(F.sequence(since, F.col("until"))).alias("night"))
        .select("night", F.datediff("night", "born").alias("age"), "n")
    )
    nights = stays.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night"), F.lit(0).alias("age"), F.lit(0).cast("long").alias("n")
    )
    aged = [F.sum(F.when(F.col("age") >= days, F.col("n")).otherwise(0)) for days in range(1, longest + 1)]
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(longest - 1)),
            lambda risk: F.transform(
                F.sequence(risk + 1, F.lit(longest)),
                lambda long: F.struct(
                    risk.alias("risk_days"),
                    long.alias("long_days"),
                    (F.get("aged", risk - 1) - F.get("aged", long - 1)).alias("risk"),
                    F.get("aged", long - 1).alias("long"),
                ),
            ),
        )
    )
    return (
        present.unionByName(nights)
        .groupBy("night", "age")
        .agg(F.sum("n").alias("n"))
        .groupBy("night")
        .agg(F.array(*aged).alias("aged"))
        .select(F.inline(pairs))
        .groupBy("risk_days", "long_days")
        .agg(
            F.avg("risk").alias("risk_mean"),
            F.max("risk").alias("risk_max"),
            F.avg("long").alias("long_mean"),
            F.max("long").alias("long_max"),
        )
    )
