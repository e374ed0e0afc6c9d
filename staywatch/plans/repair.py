"""The tag repair with its writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions import as_of_column, parse_instant
from staywatch.model import Policy
from staywatch.operators.census import inpatient_stays
from staywatch.operators.keys import assign_ids, high_water
from staywatch.operators.repair import managed_tag_repair
from staywatch.operators.steps import TAG_COLUMNS
from staywatch.streaming.versions import CommittedVersions


def repair_tags(
    encounters: DataFrame,
    tags: DataFrame,
    as_of: str | dt.datetime,
    target: str,
    policy: Policy = Policy(),
    audit_high_water: int = 0,
) -> DataFrame:
    """Repair the managed tags and write the outcome to the new folder ``target``.

    ``changes`` is written first and decides the rest: ``tags`` (all tags after
    the repair, added ones with keys after the highest so far) and ``audit``
    (one event per change).  Started again after a stop, the repair keeps the
    changes it had decided on and writes what is missing.  Returns the changes;
    ``repaired`` reads any of the three.
    """
    spark = encounters.sparkSession

    def written(name: str, rows) -> DataFrame:
        versions = CommittedVersions(spark, f"{target}/{name}")
        if not versions.is_committed(0):
            versions.commit(0, rows())
        return versions.read()

    changes = written("changes", lambda: managed_tag_repair(inpatient_stays(encounters, policy), tags, as_of, policy))

    def after() -> DataFrame:
        kept = tags.select(*TAG_COLUMNS).join(changes.where("change = 'removed'").select("tag_id"), "tag_id", "left_anti")
        added = changes.where("change = 'added'").drop("tag_id")
        keyed = assign_ids(added, ["patient_id", "category"], high_water(tags, "tag_id"), "tag_id", policy.id_buckets)
        return kept.unionByName(keyed.select(*TAG_COLUMNS))

    def events() -> DataFrame:
        return assign_ids(changes, ["patient_id", "tag_id"], audit_high_water, "audit_id", policy.id_buckets).select(
            "audit_id",
            "patient_id",
            "category",
            F.when(F.col("change") == "added", "INC").otherwise("EXC").alias("event"),
            as_of_column(as_of).alias("occurred_at"),
            F.lit(policy.actor).alias("actor"),
            F.lit(parse_instant(as_of).date()).alias("run_date"),
        )

    written("tags", after)
    written("audit", events)
    return changes


def repaired(spark: SparkSession, target: str, name: str) -> DataFrame:
    """What a finished repair wrote: ``changes``, ``tags`` or ``audit``."""
    return CommittedVersions(spark, f"{target}/{name}").read()
