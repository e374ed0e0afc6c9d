"""Reports on stays and tags: ages, tiers, worklists and data-quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import (
    age_days,
    aged,
    as_of_column,
    discharge_instant,
    elapsed_days,
    is_inpatient,
    is_managed,
    is_open,
    left_yesterday,
    tier,
)
from staywatch.functions.time import SECONDS_PER_DAY, ntz_literal, seconds_until_age
from staywatch.model import Policy
from staywatch.operators.census import cohort
from staywatch.operators.steps import open_stays_aged, stays_left_yesterday
from staywatch.session import cut_lineage


def stay_age(encounters: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Elapsed days and rounded age of every encounter at the run instant."""
    return encounters.select(
        "stay_id",
        elapsed_days("admitted_at", as_of).alias("elapsed_days"),
        age_days("admitted_at", as_of).alias("age"),
    )


def long_stay_cohort(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Inpatient stays past the risk threshold, open or discharged yesterday."""
    return cohort(stays, as_of, policy)


def stay_tier(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Tier each open inpatient stay past the risk threshold earns."""
    return open_stays_aged(stays, as_of, policy.risk_days).select(
        "stay_id", "patient_id", "age", tier(F.col("age"), policy).alias("tier")
    )


def left_yesterday_stays(stays: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Inpatient stays discharged on the day before the run."""
    return stays_left_yesterday(stays, as_of)


def tier_crossing_times(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Instants at which a stay reached each tier while still admitted and by ``as_of``."""
    end = discharge_instant()
    t = as_of_column(as_of)

    def crossing(days: int):
        at = F.timestamp_add("SECOND", F.lit(seconds_until_age(days)), F.col("admitted_at"))
        return F.when((at <= t) & (end.isNull() | (at < end)), at)

    return (
        stays.where(F.col("admitted_at").isNotNull())
        .select(
            "stay_id",
            "patient_id",
            crossing(policy.risk_days).alias("risk_at"),
            crossing(policy.long_days).alias("long_at"),
        )
        .where(F.col("risk_at").isNotNull())
    )


def stranded_tags(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Managed tags no run will clear: the patient has no open stay and left not yesterday."""
    managed = tags.where(is_managed(policy))
    # One row per patient, checkpointed so that the join can split a patient with very many tags.
    history = stays.groupBy("patient_id").agg(
        F.max("discharge_date").alias("last_discharge_date"),
        F.max(F.coalesce(is_open() | left_yesterday(as_of), F.lit(False))).alias("active"),
    )
    return (
        managed.join(cut_lineage(history), "patient_id", "left")
        .where(~F.coalesce("active", F.lit(False)))
        .select("tag_id", "patient_id", "category", "last_discharge_date")
    )


def duplicate_tags(tags: DataFrame) -> DataFrame:
    """Patients holding one category more than once, with the keys of the copies."""
    return (
        tags.groupBy("patient_id", "category")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("tag_id")).alias("tag_ids"))
        .where(F.col("copies") >= 2)
    )


def multiple_open_stays(stays: DataFrame) -> DataFrame:
    """Patients with two or more open inpatient stays."""
    return (
        stays.where(is_open())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("open_stays"), F.min("admitted_at").alias("oldest_admitted_at"))
        .where(F.col("open_stays") >= 2)
    )


def orphan_tags(encounters: DataFrame, tags: DataFrame) -> DataFrame:
    """Tags whose patient has no encounter of any type."""
    present = cut_lineage(encounters.select("patient_id").distinct())
    return tags.join(present, "patient_id", "left_anti").select("tag_id", "patient_id", "category")


def patient_stay_summary(stays: DataFrame, tags: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Worklist of patients with an open stay past the risk threshold."""
    per_patient = (
        stays.where(is_open())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("open_stays"),
            F.max(age_days("admitted_at", as_of)).alias("max_age"),
            F.max(aged(as_of, policy.risk_days).cast("int")).alias("_reached"),
        )
        .where(F.col("_reached") == 1)
    )
    held = (
        tags.where(F.col("category").isNotNull())
        .select("patient_id", "category")
        .distinct()
        .groupBy("patient_id")
        .agg(F.array_sort(F.collect_list("category")).alias("held"))
    )
    return per_patient.join(held, "patient_id", "left").select(
        "patient_id",
        "open_stays",
        "max_age",
        tier(F.col("max_age"), policy).alias("tier"),
        F.coalesce(F.col("held"), F.array().cast("array<int>")).alias("held"),
    )


def late_recorded_discharges(encounters: DataFrame, policy: Policy) -> DataFrame:
    """Inpatient discharges recorded more than a day after they happened."""
    lag = F.timestamp_diff("SECOND", F.col("discharged_at"), F.col("updated_at"))
    return encounters.where(
        is_inpatient(policy) & F.col("discharged_at").isNotNull() & (lag > F.lit(SECONDS_PER_DAY))
    ).select(
        "stay_id",
        "patient_id",
        "discharged_at",
        "updated_at",
        (lag / F.lit(3600.0)).alias("delay_hours"),
    )


#: Stay types the quality profile recognises.
KNOWN_STAY_TYPES = ("I", "A", "U", "E")

QUALITY_CHECKS = (
    "stay_type_null",
    "stay_type_unknown",
    "admission_missing",
    "admission_after_run",
    "discharge_before_admission",
    "date_without_time",
    "time_without_date",
    "date_mismatch",
    "late_record",
)


def encounter_quality_profile(encounters: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Rows failing each data-quality check, in one pass over the table."""
    t = as_of_column(as_of)
    checks = {
        "stay_type_null": F.col("stay_type").isNull(),
        "stay_type_unknown": F.col("stay_type").isNotNull() & ~F.col("stay_type").isin(*KNOWN_STAY_TYPES),
        "admission_missing": F.col("admitted_at").isNull(),
        "admission_after_run": F.col("admitted_at") > t,
        "discharge_before_admission": F.col("discharged_at") < F.col("admitted_at"),
        "date_without_time": F.col("discharge_date").isNotNull() & F.col("discharged_at").isNull(),
        "time_without_date": F.col("discharge_date").isNull() & F.col("discharged_at").isNotNull(),
        "date_mismatch": F.col("discharge_date") != F.to_date("discharged_at"),
        "late_record": F.timestamp_diff("SECOND", F.col("discharged_at"), F.col("updated_at")) > F.lit(SECONDS_PER_DAY),
    }
    wide = encounters.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) as (check, failing)").select(
        "check", F.col("failing").cast("long").alias("failing")
    )


def monthly_long_stay_rate(stays: DataFrame, policy: Policy) -> DataFrame:
    """Share of closed inpatient stays per admission month that reached the long-stay age."""
    length = F.timestamp_diff("SECOND", F.col("admitted_at"), F.col("discharged_at"))
    closed = stays.where(
        F.col("admitted_at").isNotNull()
        & F.col("discharged_at").isNotNull()
        & (F.col("discharged_at") >= F.col("admitted_at"))
    )
    return (
        closed.groupBy(F.trunc(F.to_date("admitted_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.count_if(length >= F.lit(seconds_until_age(policy.long_days))).alias("long_stays"),
        )
        .select("month", "stays", "long_stays", (F.col("long_stays") / F.col("stays")).alias("long_share"))
    )


def daily_tier_occupancy(
    stays: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    policy: Policy,
    time_of_day: dt.time = dt.time(0, 15),
) -> DataFrame:
    """Stays and patients in each tier at the run instant of every day in a range.

    A stay is in a tier over one interval of instants, so each stay emits one
    row per day it spends in the range (a generator, not a join with a day
    table); counts are then grouped by day and tier.  Stays that ended before
    the range or are too young for it are left out by the scan.  The
    day-by-tier skeleton comes from the range itself, so days with no stays
    show zeros.
    """
    offset = time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second
    first_run, last_run = (dt.datetime.combine(day, time_of_day) for day in (first_day, last_day))
    still_there = (F.col("discharged_at") > ntz_literal(first_run)) | (
        F.col("discharged_at").isNull()
        & (F.col("discharge_date").isNull() | (F.col("discharge_date") > F.lit(first_day)))
    )
    risk_at, long_at = (
        F.timestamp_add("SECOND", F.lit(seconds_until_age(days)), F.col("admitted_at"))
        for days in (policy.risk_days, policy.long_days)
    )
    end = discharge_instant()

    def days_in(tier_code: int, start, stop):
        # first run instant at or after `start`, last run instant strictly before `stop`
        first = F.to_date(F.timestamp_add("SECOND", F.lit(SECONDS_PER_DAY - 1 - offset), start))
        last = F.to_date(F.timestamp_add("SECOND", F.lit(-1 - offset), stop))
        return F.struct(
            F.lit(tier_code).alias("tier"),
            F.greatest(first, F.lit(first_day)).alias("lo"),
            F.least(last, F.lit(last_day)).alias("hi"),
        )

    tiers = F.array(
        days_in(policy.risk_category, risk_at, F.least(long_at, end)), days_in(policy.long_category, long_at, end)
    )
    in_tier = (
        stays.where(still_there & aged(last_run, policy.risk_days))
        .select("patient_id", F.inline(tiers))
        .where(F.col("lo") <= F.col("hi"))
        .select("patient_id", "tier", F.explode(F.sequence("lo", "hi")).alias("day"))
    )
    counts = in_tier.groupBy("day", "tier").agg(
        F.count(F.lit(1)).alias("stays"), F.countDistinct("patient_id").alias("patients")
    )
    spark = stays.sparkSession
    skeleton = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
        .select("day", F.explode(F.array(F.lit(policy.risk_category), F.lit(policy.long_category))).alias("tier"))
    )
    return skeleton.join(counts, ["day", "tier"], "left").select(
        "day",
        F.col("tier").cast("int").alias("tier"),
        F.coalesce("stays", F.lit(0)).cast("long").alias("stays"),
        F.coalesce("patients", F.lit(0)).cast("long").alias("patients"),
    )


def category_tag_counts(tags: DataFrame, categories: DataFrame) -> DataFrame:
    """Tags and distinct patients per category, with the category's label and kind.

    The category table is small, so adaptive execution broadcasts it after
    the aggregation; no hint is forced.
    """
    counts = tags.groupBy("category").agg(
        F.count(F.lit(1)).alias("tags"), F.countDistinct("patient_id").alias("patients")
    )
    return counts.join(categories.select("category", "label", "kind"), "category", "left").select(
        "category", "label", "kind", "tags", "patients"
    )


#: Age bands of the open-stay dashboard, in display order.
AGE_BANDS = ("under_risk", "risk", "long", "very_long", "unknown")


def open_stay_age_bands(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Open inpatient stays and patients per age band at the run instant.

    Bands: below the risk age, the risk tier, the long-stay tier up to twice
    the long-stay age, beyond that, and stays without an admission instant.
    Every band has a row, zeros included.
    """
    age = age_days("admitted_at", as_of)
    band = (
        F.when(F.col("admitted_at").isNull(), F.lit("unknown"))
        .when(age < F.lit(policy.risk_days), F.lit("under_risk"))
        .when(age < F.lit(policy.long_days), F.lit("risk"))
        .when(age < F.lit(2 * policy.long_days), F.lit("long"))
        .otherwise(F.lit("very_long"))
    )
    counts = (
        stays.where(is_open())
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("stays"), F.count_distinct("patient_id").alias("patients"))
    )
    bands = stays.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, AGE_BANDS))).alias("band"))
    return bands.join(counts, "band", "left").select(
        "band", F.coalesce("stays", F.lit(0)).cast("long").alias("stays"), F.coalesce("patients", F.lit(0)).cast("long").alias("patients")
    )


def risk_to_long_conversion(stays: DataFrame, as_of: str | dt.datetime, policy: Policy) -> DataFrame:
    """Per admission month: stays that reached the risk age while admitted, and how many went on to long stay.

    Stays still open between the two ages count as not converted so far, so the
    latest months read low until these stays end or reach the long-stay age.
    """
    crossings = tier_crossing_times(stays, as_of, policy)
    return (
        crossings.groupBy(F.trunc(F.to_date(F.timestamp_add("SECOND", F.lit(-seconds_until_age(policy.risk_days)), F.col("risk_at"))), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reached_risk"), F.count("long_at").alias("reached_long"))
        .select("month", "reached_risk", "reached_long", (F.col("reached_long") / F.col("reached_risk")).alias("conversion"))
    )
