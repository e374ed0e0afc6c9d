"""Nights in a row, each on what the hospital knew when it ran.

A night takes in the encounter changes received since the last one and starts
from the tags that the last one left.  What the nights take in is written before
they run, in one pass over the feed, and counts once their reports are there.  So
a night that was stopped leaves no trace: the next attempt takes in the same
changes again.  Running the nights one at a time or all at once gives the same tags.

The encounters are far larger than what a night changes.  So they are merged with
these changes once for all nights that are to be run, each version of a stay with
the nights on which it counts, and only what these nights ask for is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.stays import is_inpatient, yesterday
from staywatch.functions.time import ntz_literal
from staywatch.model import Policy, RunResult
from staywatch.operators.changes import apply_versions, change_versions, latest_versions, snapshot_versions, versions_by_day
from staywatch.plans.job import DEFAULT_RUN_TIME, days_between, earlier_admissions, finished_first, run_and_write
from staywatch.plans.store import RunDateTaken, TagStore
from staywatch.session import cut_lineage, path_exists

#: After so many nights with changes the merged encounters are written as a whole.
NIGHTS_PER_COPY = 30


def run_nights(
    encounters: DataFrame,
    changes: DataFrame,
    tags: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    store: TagStore,
    policy: Policy = Policy(),
    run_time: dt.time = DEFAULT_RUN_TIME,
    audit_high_water: int = 0,
) -> DataFrame:
    """Run every night from ``first_day`` to ``last_day`` and return the tags after the last.

    Nights that already have a report are not run again, so a stopped series
    goes on with the first night without one.  A finished night that follows an
    unfinished one is refused before anything runs.
    """
    days = days_between(first_day, last_day)
    due = [dt.datetime.combine(day, run_time) for day, finished in zip(days, finished_first(days, store)) if not finished]
    if due:
        _run(encounters, changes, tags, due, store, policy, audit_high_water)
    return store.read_tags(last_day)


def run_night(
    encounters: DataFrame,
    changes: DataFrame,
    tags: DataFrame,
    as_of: dt.datetime,
    store: TagStore,
    policy: Policy = Policy(),
    audit_high_water: int = 0,
) -> RunResult:
    """Run the job at ``as_of`` on the encounters with every change received by then.

    ``encounters`` is the snapshot before all nights of ``store``, ``changes``
    the change feed, of which only what came in since the last night is read.
    ``tags`` are used if the store has no earlier night.  A change received after
    ``as_of``, however old, counts from the next night on.  A night is refused
    once it or a later one is done.
    """
    return _run(encounters, changes, tags, [as_of], store, policy, audit_high_water)


def _run(
    encounters: DataFrame,
    changes: DataFrame,
    tags: DataFrame,
    due: list[dt.datetime],
    store: TagStore,
    policy: Policy,
    audit_high_water: int,
) -> RunResult:
    """Run the nights ``due``, a day apart each, in order; the result of the last."""
    done = store.done_days()
    if done and done[-1] >= due[0].date():
        raise RunDateTaken(f"run date {done[-1]} is already done under {store.root}, so {due[0].date()} cannot be run")
    taken = store.finished_folders("changes")
    if taken:
        changes = changes.where(F.col("received_at") > ntz_literal(store.run_instant(max(taken))))
    carried = store.tags_before(due[0].date())
    carried = tags if carried is None else carried
    attempt, marks = store.new_attempt(), None
    received = _take_in(changes, due, store, attempt)
    stays, history = _stays_known(encounters, received, carried, due, store, policy)
    for as_of in due:
        day = F.lit(as_of.date())
        _copy_if_due(encounters, as_of, store, attempt)
        counts = (F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))
        earlier = None if history is None else history.where(counts)
        result = run_and_write(stays.where(counts), carried, as_of, store, policy, audit_high_water, marks, earlier, attempt)
        carried, marks = result.tags, (result.tag_high_water, result.audit_high_water)
    return result


def _table(encounters: DataFrame, store: TagStore) -> tuple[DataFrame, list[str]]:
    """The last whole copy of the encounters and the folders of changes taken in since."""
    taken, copies = store.finished_folders("changes"), store.finished_folders("encounters")
    copied = max(copies, default=dt.date.min)
    table = encounters.sparkSession.read.parquet(copies[copied]) if copies else snapshot_versions(encounters)
    return table, [folder for day, folder in taken.items() if day > copied]


def _take_in(changes: DataFrame, due: list[dt.datetime], store: TagStore, attempt: str) -> DataFrame:
    """Write what each night takes in; returns all of it, with the night in ``since``.

    Of the changes of a stay that the same night takes in, only the latest counts.
    """
    first, last = due[0], due[-1]
    # A change counts from the first run that is not before its receipt.
    to_next_run = dt.timedelta(days=1, microseconds=-1) - (first - dt.datetime.combine(first.date(), dt.time()))
    run_day = F.greatest(F.to_date(F.col("received_at") + F.lit(to_next_run)), F.lit(first.date()))
    received = change_versions(changes.where(F.col("received_at") <= ntz_literal(last)), run_day.alias("run_date"))
    latest = latest_versions(received, "run_date")
    store.write_days("changes", latest, attempt)
    folders = [store.attempt_dir("changes", as_of.date(), attempt) for as_of in due]
    for folder in folders:
        if not path_exists(store.spark, folder):  # nothing was received
            latest.limit(0).drop("run_date").write.parquet(folder)
    read = store.spark.read.option("basePath", f"{store.root}/changes").parquet(*folders)
    return read.withColumn("since", F.col("run_date").cast("date")).drop("run_date", "attempt")


def _copy_if_due(encounters: DataFrame, as_of: dt.datetime, store: TagStore, attempt: str) -> None:
    """Now and then write all encounters with what was taken in up to this night."""
    table, since = _table(encounters, store)
    if len(since) + 1 >= NIGHTS_PER_COPY:
        incoming = encounters.sparkSession.read.parquet(*since, store.attempt_dir("changes", as_of.date(), attempt))
        apply_versions(table, incoming).write.parquet(store.attempt_dir("encounters", as_of.date(), attempt))


def _stays_known(
    encounters: DataFrame, incoming: DataFrame, tags: DataFrame, due: list[dt.datetime], store: TagStore, policy: Policy
) -> tuple[DataFrame, DataFrame | None]:
    """What the nights ``due`` need of the encounters, each row with the nights on which it counts.

    ``incoming`` is what they take in.  Kept are the inpatient stays that a night can
    find open or discharged the day before, and of the others each patient's first
    admission.
    """
    first = due[0]
    table, folders = _table(encounters, store)
    table = table.withColumn("since", F.lit(first.date()))
    if folders:
        incoming = incoming.unionByName(encounters.sparkSession.read.parquet(*folders).withColumn("since", F.lit(first.date())))
    # Of the table, only inpatient stays and versions that can outdo a change matter.
    inpatient = F.coalesce(~F.col("deleted") & is_inpatient(policy), F.lit(False))
    oldest = incoming.agg(F.date_format(F.min("v_at"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    newer = F.lit(False) if oldest is None else F.col("v_at") >= F.lit(oldest).cast("timestamp_ntz")
    columns = ["stay_id", "v_at", "v_change", "v_id", "since", "patient_id", "admitted_at", "discharge_date", "discharged_at"]
    versions = table.where(inpatient | newer).unionByName(incoming).select(*columns, inpatient.alias("inpatient"))

    recent = F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.lit(yesterday(first)))
    # Earlier stays share a row per patient, the others keep their own.
    own = F.when(recent, F.col("stay_id")).alias("stay_id")
    dates = [F.min(name).alias(name) for name in ("admitted_at", "discharge_date", "discharged_at")]
    stays = versions_by_day(versions).where("inpatient").groupBy("patient_id", "since", "until", own).agg(*dates)
    stays = cut_lineage(stays.withColumn("stay_type", F.lit(policy.stay_type)))
    current = cut_lineage(stays.where("stay_id is not null"))
    if policy.escalate_open_only:
        return current, None
    return current, earlier_admissions(stays.where("stay_id is null"), current, tags, policy)
