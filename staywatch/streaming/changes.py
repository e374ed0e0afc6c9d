"""Streaming the encounter change feed.

The feed is read as a file stream (one or more Parquet files per micro-batch,
in arrival order).  Two patterns are used:

* **Deduplication** is a stateful ``dropDuplicates`` on ``change_id`` with
  the seen keys in the streaming state store (checkpointed with the query);
  no watermark is set, because a copy must be dropped however late it
  arrives.  The Parquet file sink commits each batch exactly once.
* **Merging** into the encounter table uses ``foreachBatch``: every
  micro-batch writes the latest change of each stay it touches as a small
  delta, and then a commit marker named by batch.  Readers merge the deltas
  with the last full copy by the order-free merge rule, and after
  ``DELTAS_PER_COPY`` deltas a new full copy is written.  A batch replayed after a restart finds its marker and is
  skipped, so no change is lost or applied twice; an interrupted write
  leaves an uncommitted folder that is never read.  Reports that follow the
  stream (open-stay counts, threshold alerts, census) are computed from the
  committed version and the feed's event-time clock, the greatest
  ``changed_at`` seen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.model import DEFAULT_AS_OF, ENCOUNTER_CHANGES, ENCOUNTERS, STAYS, Policy
from staywatch.operators.census import inpatient_stays, pending_action_census
from staywatch.operators.changes import (
    VERSIONED_COLUMNS,
    apply_versions,
    change_versions,
    current_rows,
    latest_versions,
    snapshot_versions,
)
from staywatch.functions import discharge_instant, is_open
from staywatch.functions.time import ntz_literal, seconds_until_age
from staywatch.session import is_folder
from staywatch.sources.tables import read_table
from staywatch.streaming.versions import CommittedVersions, Version

#: So many micro-batches are kept as deltas before the table is written as a whole again.
DELTAS_PER_COPY = 50


@dataclass(frozen=True)
class FeedSource:
    """A folder the change files arrive in; ``pattern`` selects the feed's files by name."""

    folder: str
    pattern: str = "*.parquet"
    files_per_trigger: int = 1
    recursive: bool = False


def feed_at(spark: SparkSession, path: str) -> FeedSource:
    """The feed stored at ``path``: a folder of Parquet files, or one file.

    A stream reads folders only, so a single file is picked from its parent by
    name.  A path that does not exist is an error.
    """
    if is_folder(spark, path):
        return FeedSource(path, files_per_trigger=100)
    folder, name = path.rsplit("/", 1)
    return FeedSource(folder, name)


def read_change_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """The change feed as a stream, ``files_per_trigger`` files per micro-batch in arrival order."""
    return (
        spark.readStream.schema(ENCOUNTER_CHANGES)
        .option("maxFilesPerTrigger", source.files_per_trigger)
        .option("pathGlobFilter", source.pattern)
        .option("recursiveFileLookup", str(source.recursive).lower())
        .parquet(source.folder)
    )


def dedupe_change_stream(spark: SparkSession, source: FeedSource, output: str, checkpoint: str) -> DataFrame:
    """Pass each change record on once, appending first-seen records to ``output``.

    Runs until the feed available now is consumed and returns the output.
    Restarting with the same ``checkpoint`` resumes where it stopped.
    """
    query = (
        read_change_stream(spark, source)
        .dropDuplicates(["change_id"])
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(ENCOUNTER_CHANGES).parquet(output)


class VersionedEncounters:
    """An encounter table kept as committed versions under ``root``.

    Each version holds the versioned layout (tombstones for deleted stays and
    each row's version key), of all stays or of those that changed; its note
    is the event-time clock, the greatest ``changed_at`` applied so far.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = CommittedVersions(spark, root)

    @staticmethod
    def clock(version: Version) -> dt.datetime | None:
        return dt.datetime.fromisoformat(version.note) if version.note else None

    def latest(self) -> Version | None:
        return self.versions.latest()

    def read(self, version: Version | None = None) -> DataFrame:
        """All stays as of one version: the last full copy merged with the deltas after it."""
        version = version or self.latest()
        deltas = []
        while version is not None and self.versions.is_delta(version):
            deltas.append(self.versions.path(version))
            version = self.versions.get(version.number - 1)
        if version is not None and self.versions.is_external(version):
            table = snapshot_versions(read_table(self.spark, self.versions.path(version), ENCOUNTERS))
        else:
            table = self.versions.read(version)
        table = table.select(*VERSIONED_COLUMNS)
        return apply_versions(table, self.spark.read.parquet(*deltas)) if deltas else table

    def initialise(self, encounters: DataFrame | str) -> Version:
        """Version 0 from the encounter snapshot, unless already there.

        Given the snapshot's path, version 0 refers to it in place (it must not
        change afterwards); given a DataFrame, its rows are written once.
        """
        current = self.latest()
        if current is not None:
            return current
        if isinstance(encounters, str):
            return self.versions.commit_external(0, encounters)
        return self.versions.commit(0, snapshot_versions(encounters))

    def current(self) -> DataFrame:
        """Encounter rows of the latest version."""
        return current_rows(self.read())

    def rows(self, version: Version) -> DataFrame:
        """Encounter rows of one committed version."""
        return current_rows(self.read(version))

    def apply_batch(self, batch: DataFrame, batch_id: int, whole: bool = False) -> Version | None:
        """Apply one micro-batch as version ``batch_id + 1``; skip it if already committed.

        ``whole`` writes the merged table at once instead of a delta.
        """
        number = batch_id + 1
        if self.versions.is_committed(number):
            return None
        previous = self.latest()
        if previous is None or previous.number != number - 1:
            raise RuntimeError(f"version {number - 1} missing; cannot apply batch {batch_id}")
        batch = batch.persist()
        try:
            seen = batch.agg(F.max("changed_at")).first()[0]
            clocks = [c for c in (self.clock(previous), seen) if c is not None]
            clock = max(clocks) if clocks else None
            whole = whole or number % (DELTAS_PER_COPY + 1) == 0
            changed = change_versions(batch)
            rows = apply_versions(self.read(previous), changed) if whole else latest_versions(changed)
            return self.versions.commit(number, rows, clock.isoformat(sep=" ") if clock else "", delta=not whole)
        finally:
            batch.unpersist()


def merge_change_stream(
    spark: SparkSession,
    encounters: DataFrame | str,
    source: FeedSource,
    root: str,
    checkpoint: str,
    on_commit=None,
) -> VersionedEncounters:
    """Apply the change feed continuously to a versioned encounter table.

    Runs until the feed available now is consumed.  ``on_commit(table,
    version)`` is called after each committed version, for reports that
    follow the table; it is called again when a batch is replayed after a
    restart, so it must be idempotent (``CommittedVersions.commit`` is).  Restarting with the same ``root`` and ``checkpoint``
    continues from the last committed batch.
    """
    table = VersionedEncounters(spark, root)
    table.initialise(encounters)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        version = table.apply_batch(batch, batch_id)
        if version is None:
            # A replayed batch: its version is committed, but the follow-up may not be.
            version = table.versions.get(batch_id + 1)
        if on_commit is not None:
            on_commit(table, version)

    query = (
        read_change_stream(spark, source)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


# -- reports that follow the merged table --------------------------------------


def open_stay_counts(encounters: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Open inpatient stays per patient; patients with none are absent."""
    return (
        encounters.where((F.col("stay_type") == F.lit(policy.stay_type)) & is_open())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("open_stays"))
    )


class OpenStayCounts:
    """Open-stay counts that follow a versioned encounter table by what each version changed.

    The counts of the starting snapshot are written once; after that every
    version adds the difference that its stays make, so what is counted and
    written follows the batch.  A version that is there already is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, policy: Policy = Policy()):
        self.versions, self.policy = CommittedVersions(spark, root), policy

    def follow(self, table: VersionedEncounters, version: Version) -> None:
        """Bring the counts to ``version``; those before it must be there, or none at all."""
        number, kept = version.number, table.versions
        if self.versions.latest() is None or not kept.is_delta(version):
            self.versions.commit(number, open_stay_counts(table.rows(version), self.policy))
            return
        if self.versions.is_committed(number):
            return
        touched = kept.read(version).select("stay_id")
        count = lambda of: open_stay_counts(current_rows(table.read(of).join(touched, "stay_id", "left_semi")), self.policy)
        before = count(kept.get(number - 1)).withColumn("open_stays", -F.col("open_stays"))
        change = count(version).unionByName(before).groupBy("patient_id").agg(F.sum("open_stays").alias("open_stays"))
        self.versions.commit(number, change.where("open_stays != 0"), delta=True)

    def read(self) -> DataFrame:
        """Patients with open stays and their number."""
        version, parts = self.versions.latest(), []
        while self.versions.is_delta(version):
            parts.append(self.versions.path(version))
            version = self.versions.get(version.number - 1)
        every = self.versions.spark.read.parquet(self.versions.path(version), *parts)
        return every.groupBy("patient_id").agg(F.sum("open_stays").alias("open_stays")).where("open_stays > 0")


def threshold_alerts(encounters: DataFrame, clock: dt.datetime | None, policy: Policy = Policy()) -> DataFrame:
    """One row per tier a stay reached by ``clock`` while still admitted; none before the clock has started."""
    stays = encounters.where((F.col("stay_type") == F.lit(policy.stay_type)) & F.col("admitted_at").isNotNull())
    w = F.lit(None).cast("timestamp_ntz") if clock is None else ntz_literal(clock)

    def crossing(tier: int, days: int) -> Column:
        at = F.timestamp_add("SECOND", F.lit(seconds_until_age(days)), F.col("admitted_at"))
        return F.struct(F.lit(tier).cast("int").alias("tier"), at.alias("crossed_at"))

    tiers = F.array(crossing(policy.risk_category, policy.risk_days), crossing(policy.long_category, policy.long_days))
    crossings = stays.select("stay_id", "patient_id", discharge_instant().alias("end"), F.inline(tiers))
    admitted = F.col("end").isNull() | (F.col("end") > F.col("crossed_at"))
    return crossings.where((F.col("crossed_at") <= w) & admitted).drop("end")


def census_at_clock(
    encounters: DataFrame, tags: DataFrame, clock: dt.datetime | None, policy: Policy = Policy()
) -> DataFrame:
    """Pending-action census of the merged encounters at the feed's clock; empty before the clock has started."""
    stays = inpatient_stays(encounters, policy).select(*STAYS.names)
    if clock is None:
        return pending_action_census(stays.where(F.lit(False)), tags, DEFAULT_AS_OF, policy)
    return pending_action_census(stays, tags, clock, policy)


class AlertLog:
    """Append-only log of threshold alerts: each version adds the alerts not emitted before."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = CommittedVersions(spark, root)

    def emitted(self) -> DataFrame | None:
        numbers = self.versions.numbers()
        if not numbers:
            return None
        return self.spark.read.parquet(*[self.versions.path(self.versions.get(n)) for n in numbers])

    def emit(self, number: int, current: DataFrame) -> None:
        if self.versions.is_committed(number):
            return
        seen = self.emitted()
        fresh = current if seen is None else current.join(seen.select("stay_id", "tier"), ["stay_id", "tier"], "left_anti")
        self.versions.commit(number, fresh.withColumn("emitted_version", F.lit(number)))
