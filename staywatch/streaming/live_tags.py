"""Managed tags kept right while the change feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.time import ntz_literal
from staywatch.model import TAGS, Policy
from staywatch.operators.census import inpatient_stays
from staywatch.operators.keys import assign_ids, high_water
from staywatch.operators.repair import managed_tag_repair
from staywatch.streaming.changes import VersionedEncounters
from staywatch.streaming.versions import CommittedVersions, Version


class LiveTags:
    """Tags that follow a versioned encounter table, kept as the events that changed them.

    After each version the managed tags are compared with the ones due at the feed's
    clock, so a tag also changes when only time has passed.  The differences are
    committed as one set of audit events; the tags are those at the start with all
    events applied.  A version whose events are there already is skipped, so that
    after a stop none is lost or written twice.
    """

    def __init__(self, spark: SparkSession, root: str, tags: DataFrame, policy: Policy = Policy()):
        self.events_by_version = CommittedVersions(spark, root)
        self.start, self.policy = tags.select(*TAGS.names), policy

    def follow(self, table: VersionedEncounters, version: Version) -> None:
        """Bring the tags in line with a version of the encounters."""
        clock = VersionedEncounters.clock(version)
        if clock is None or self.events_by_version.is_committed(version.number):
            return
        changes = managed_tag_repair(inpatient_stays(table.rows(version), self.policy), self.tags(), clock, self.policy)
        self.events_by_version.commit(version.number, self._keyed(changes).select(
            "tag_id",
            "patient_id",
            "category",
            F.when(F.col("change") == "added", "INC").otherwise("EXC").alias("event"),
            ntz_literal(clock).alias("occurred_at"),
            F.lit(self.policy.actor).alias("actor"),
        ))

    def _keyed(self, changes: DataFrame) -> DataFrame:
        """The changes with keys for added tags, above every key given out so far."""
        events = self.events()
        given = high_water(self.start, "tag_id", 0 if events is None else high_water(events, "tag_id"))
        added = changes.where("change = 'added'").drop("tag_id")
        keyed = assign_ids(added, ["patient_id", "category"], given, "tag_id", self.policy.id_buckets)
        return changes.where("change = 'removed'").unionByName(keyed)

    def events(self) -> DataFrame | None:
        """One audit event per tag added or removed so far; None before the first version."""
        versions = self.events_by_version
        paths = [versions.path(versions.get(number)) for number in versions.numbers()]
        return versions.spark.read.parquet(*paths) if paths else None

    def tags(self) -> DataFrame:
        """All tags as they are now."""
        events = self.events()
        if events is None:
            return self.start
        given = self.start.unionByName(events.where("event = 'INC'").select(*TAGS.names))
        return given.join(events.where("event = 'EXC'").select("tag_id"), "tag_id", "left_anti")
