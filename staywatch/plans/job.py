"""The nightly job with its writes, and the backfill that replays it day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions import as_of_column, parse_instant, run_instant
from staywatch.functions.stays import yesterday
from staywatch.model import Policy, RunResult
from staywatch.operators.census import inpatient_stays
from staywatch.operators.history import masked_stays_as_of
from staywatch.operators.keys import high_water
from staywatch.plans.nightly import nightly_run
from staywatch.plans.store import RunDateTaken, TagStore
from staywatch.session import cut_lineage

DEFAULT_RUN_TIME = dt.time(0, 15)


def run_and_write(
    encounters: DataFrame,
    tags: DataFrame,
    as_of: str | dt.datetime | None,
    store: TagStore,
    policy: Policy = Policy(),
    audit_high_water: int = 0,
    marks: tuple[int, int] | None = None,
    history: DataFrame | None = None,
    attempt: str | None = None,
) -> RunResult:
    """Run once and write tags, audit and report, in that order.

    A day with a report is refused.  ``attempt`` names an attempt that the caller
    has already written something for.

    Key marks are ``marks`` (tag, audit) when the caller carries them from
    the previous run, else the highest of the store's finished runs, else
    the largest input tag key and ``audit_high_water``.  ``history`` is passed
    on to the run.  Returns the written tables read back.
    """
    as_of = run_instant(encounters.sparkSession) if as_of is None else parse_instant(as_of)
    day = as_of.date()
    if store.is_done(day):
        raise RunDateTaken(f"run date {day} is already done under {store.root}")
    if marks is not None:
        tag_hw, audit_hw = marks
    else:
        saved = store.marks()
        if saved is not None:
            tag_hw, audit_hw = saved
            tag_hw = max(tag_hw, high_water(tags, "tag_id"))
        else:
            tag_hw, audit_hw = None, audit_high_water
    result = nightly_run(encounters, tags, as_of, policy, tag_hw, audit_hw, history)
    attempt = attempt or store.new_attempt()
    result.tags.write.parquet(store.attempt_dir("tags", day, attempt))
    result.audit_groups.drop("run_date").write.parquet(store.attempt_dir("audit", day, attempt))
    result.report.select(
        "*",
        F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("as_of"),
        F.lit(result.tag_high_water).cast("long").alias("tag_high_water"),
        F.lit(result.audit_high_water).cast("long").alias("audit_high_water"),
    ).coalesce(1).write.parquet(store.attempt_dir("reports", day, attempt))
    return RunResult(
        store.read_tags(day),
        store.read_audit(day),
        store.read_report(day),
        result.census,
        result.tag_high_water,
        result.audit_high_water,
        store.read_audit_groups(day),
    )


def days_between(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    return [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]


def finished_first(days: list[dt.date], store: TagStore) -> list[bool]:
    """Which days are finished; refused if one is that follows an unfinished one."""
    done = [store.is_done(day) for day in days]
    if sorted(done, reverse=True) != done:
        early, late = days[done.index(False)], days[len(done) - 1 - done[::-1].index(True)]
        raise RunDateTaken(f"{late} is already done under {store.root}, without {early} before it")
    return done


def stays_from(
    encounters: DataFrame, tags: DataFrame, first_run: dt.datetime, policy: Policy
) -> tuple[DataFrame, DataFrame | None]:
    """What all runs from ``first_run`` on need of the encounters, written once.

    These are the inpatient stays that any of the runs can find open or
    discharged the day before, and the earliest stay of patients for whom a run
    may ask whether any stay began long enough ago (none where the policy looks
    at open stays only).  ``tags`` are those before the first run.
    """
    stays = inpatient_stays(encounters, policy)
    recent = stays.where(
        F.col("discharge_date").isNull()
        | (F.col("discharge_date") >= F.lit(yesterday(first_run)))
        | (F.col("discharged_at") > as_of_column(first_run))
    )
    recent = cut_lineage(recent)
    if policy.escalate_open_only:
        return recent, None
    earliest = stays.where(F.col("admitted_at").isNotNull()).groupBy("patient_id").agg(
        F.min(F.struct("admitted_at", "stay_id")).alias("stay")
    )
    return recent, earlier_admissions(earliest.select("patient_id", "stay.*"), recent, tags, policy)


def earlier_admissions(first: DataFrame, current: DataFrame, tags: DataFrame, policy: Policy) -> DataFrame:
    """The rows of ``first`` that a series of runs can ask for, written once.

    Whether a stay of a patient began long enough ago only matters while the
    patient holds a risk tag.  So these are the patients who hold one in ``tags``
    and those with a ``current`` stay, who may earn one.
    """
    holders = tags.where(F.col("category") == F.lit(policy.risk_category)).select("patient_id")
    asked = current.select("patient_id").unionByName(holders).distinct()
    same = F.col("first.patient_id").eqNullSafe(F.col("asked.patient_id"))
    return cut_lineage(first.alias("first").join(asked.alias("asked"), same, "left_semi"))


def backfill(
    encounters: DataFrame,
    tags: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    store: TagStore,
    policy: Policy = Policy(),
    run_time: dt.time = DEFAULT_RUN_TIME,
    audit_high_water: int = 0,
) -> DataFrame:
    """Replay the nightly run for each day in order, carrying tags forward.

    Each day sees the encounters masked to its run instant; they are read
    twice in all, however many days there are.  Days already
    finished in ``store`` are skipped and their tags carried, so a stopped
    backfill resumes at the first day without a report.  A finished day after
    one that is still to do is refused before anything runs, as its tags were
    built without that day.  Days run in sequence because each day's census
    depends on the previous day's tags; each day is itself distributed.
    Returns the tags after the last day.
    """
    current = tags
    marks = None
    days = days_between(first_day, last_day)
    done = finished_first(days, store)
    history = None
    if not all(done):
        first = done.index(False)
        before = store.read_tags(days[first - 1]) if first else tags
        encounters, history = stays_from(encounters, before, dt.datetime.combine(days[first], run_time), policy)
    for day, finished in zip(days, done):
        if finished:
            current = store.read_tags(day)
            marks = None
            continue
        as_of = dt.datetime.combine(day, run_time)
        result = run_and_write(
            masked_stays_as_of(encounters, as_of), current, as_of, store, policy, audit_high_water, marks, history
        )
        marks = (result.tag_high_water, result.audit_high_water)
        current = result.tags
    return current
