"""Applying the encounter change feed to the encounter snapshot.

Every candidate version of a stay is put in one layout: the snapshot row is
versioned by ``updated_at``; a change record by ``changed_at``, beating the
snapshot on a tie, with a higher ``change_id`` beating a lower one.  The
latest version wins and a winning delete removes the stay.  The rule is
idempotent and order-free, so repeated or late records need no special
handling: applying a copy again selects the same winner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions import as_of_column
from staywatch.model import ENCOUNTERS

ROW_COLUMNS = ["patient_id", "stay_type", "admitted_at", "discharge_date", "discharged_at"]
#: Version key of snapshot rows, below every change record's key.
SNAPSHOT_CHANGE_ID = -(2**63)

#: Columns of a versioned encounter: the stay, its version key, a delete flag and the row.
VERSIONED_COLUMNS = ["stay_id", "v_at", "v_change", "v_id", "deleted", *ROW_COLUMNS]

#: So many versions or fewer take up no more than Spark broadcasts by default (10 MB).
FEW_VERSIONS = 100_000


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per change record; copies share ``change_id`` and are identical."""
    return changes.dropDuplicates(["change_id"])


def late_change_report(changes: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Change records received more than ``max_lag_seconds`` after their commit."""
    lag = F.timestamp_diff("SECOND", F.col("changed_at"), F.col("received_at"))
    late = changes.select("change_id", "stay_id", "op", "changed_at", "received_at").where(lag > F.lit(max_lag_seconds))
    return (
        dedupe_changes(late)
        .select("change_id", "stay_id", "op", lag.cast("long").alias("lag_seconds"))
    )


def snapshot_versions(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "stay_id",
        F.col("updated_at").alias("v_at"),
        F.lit(0).alias("v_change"),
        F.lit(SNAPSHOT_CHANGE_ID).cast("long").alias("v_id"),
        F.lit(False).alias("deleted"),
        *ROW_COLUMNS,
    )


def change_versions(changes: DataFrame, *more: Column) -> DataFrame:
    return changes.select(
        "stay_id",
        F.col("changed_at").alias("v_at"),
        F.lit(1).alias("v_change"),
        F.col("change_id").alias("v_id"),
        (F.col("op") == F.lit("delete")).alias("deleted"),
        *ROW_COLUMNS,
        *more,
    )


def latest_versions(versions: DataFrame, *within: str) -> DataFrame:
    """The winning version per stay (deletes kept as tombstones), for each value of the columns ``within``."""
    winner = F.max(F.struct("v_at", "v_change", "v_id", "deleted", *ROW_COLUMNS)).alias("w")
    return versions.groupBy("stay_id", *within).agg(winner).select("stay_id", *within, "w.*")


def apply_versions(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge versioned rows into a versioned table, which has one row per stay.

    Incoming versions are reduced to the latest per stay and joined with the
    table.  Few of them are broadcast by adaptive execution, so that the large
    table is never shuffled, and a scan of its keys alone tells which stays are
    new.  Where many come in, the table has to be shuffled anyway: then one full
    join finds the winners and the new stays.
    """
    few = incoming.count() <= FEW_VERSIONS
    latest = latest_versions(incoming)
    version = lambda side: F.struct(*[F.col(f"{side}.{name}") for name in VERSIONED_COLUMNS[1:]])
    merged = state.alias("old").join(latest.alias("new"), "stay_id", "left" if few else "full")
    # A side without the stay has nulls there, which are lower than any version.
    winners = merged.select("stay_id", F.greatest(version("old"), version("new")).alias("w")).select("stay_id", "w.*")
    if not few:
        return winners
    known = state.select("stay_id").join(latest.select("stay_id"), "stay_id", "left_semi")
    return winners.unionByName(latest.join(known, "stay_id", "left_anti"))


def versions_by_day(versions: DataFrame) -> DataFrame:
    """The versions of each stay that count on some day, with the day on which that ends in ``until``.

    ``since`` tells from which day on a version is known.  It counts until a
    newer version is known too; ``until`` is null for the newest of all.
    Stays are shuffled once, however many days there are.
    """
    known = Window.partitionBy("stay_id").orderBy("since", "v_at", "v_change", "v_id")
    version = F.struct("v_at", "v_change", "v_id")
    best_before = F.max(version).over(known.rowsBetween(Window.unboundedPreceding, -1))
    winners = versions.withColumn("_best", best_before).where(F.col("_best").isNull() | (version > F.col("_best"))).drop("_best")
    until = F.lead("since").over(known)
    return winners.withColumn("until", until).where(F.col("until").isNull() | (F.col("until") > F.col("since")))


def current_rows(versioned: DataFrame) -> DataFrame:
    """Encounter rows of a versioned table: tombstones dropped, version as updated_at."""
    return versioned.where(~F.col("deleted")).select(
        "stay_id", *ROW_COLUMNS, F.col("v_at").alias("updated_at")
    ).select(*[f.name for f in ENCOUNTERS.fields])


def merge_changes(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Current encounters after applying the whole change feed to the snapshot."""
    return current_rows(apply_versions(snapshot_versions(encounters), change_versions(changes)))


def version_history(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Every recorded version of each stay with the period it was valid.

    Of versions with the same instant the winning one counts.  A delete ends the
    version before it and has no row.  Only stays that the feed knows are
    compared; when these are few, the others are never shuffled.
    """
    recorded, snapshot = change_versions(changes), snapshot_versions(encounters)
    changed = recorded.select("stay_id").distinct()
    versions = recorded.unionByName(snapshot.join(changed, "stay_id", "left_semi"))
    winner = F.max(F.struct("v_change", "v_id", "deleted", *ROW_COLUMNS)).alias("w")
    counted = versions.groupBy("stay_id", "v_at").agg(winner).select("stay_id", "v_at", "w.*")
    following = F.lead("v_at").over(Window.partitionBy("stay_id").orderBy("v_at"))
    columns = ["stay_id", F.col("v_at").alias("valid_from"), "valid_to", *ROW_COLUMNS]
    unchanged = snapshot.join(changed, "stay_id", "left_anti").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    return counted.withColumn("valid_to", following).where("not deleted").select(*columns).unionByName(unchanged.select(*columns))


def encounters_at(history: DataFrame, at: str | dt.datetime) -> DataFrame:
    """The encounters as the source held them at an instant, from their version history."""
    t = as_of_column(at)
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(valid).withColumnRenamed("valid_from", "updated_at").select(*ENCOUNTERS.names)
