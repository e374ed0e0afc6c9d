"""Loading encounter extracts: validation, quarantine and incremental loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.functions.time import ntz_literal, parse_instant
from staywatch.model import ENCOUNTERS
from staywatch.session import list_names, path_exists, write_text
from staywatch.sources.tables import read_table

#: Ingest rules in the order they are checked; the first broken one is reported.
REJECT_RULES = ("missing_admission", "discharged_before_admission", "discharge_date_before_admission")


def reject_reason() -> Column:
    """First rule an encounter breaks, or null when it is usable."""
    return (
        F.when(F.col("admitted_at").isNull(), F.lit(REJECT_RULES[0]))
        .when(F.col("discharged_at") < F.col("admitted_at"), F.lit(REJECT_RULES[1]))
        .when(F.col("discharge_date") < F.to_date("admitted_at"), F.lit(REJECT_RULES[2]))
    )


def encounter_quarantine(encounters: DataFrame) -> DataFrame:
    """Rejected encounters with the first rule each one breaks."""
    return encounters.select("stay_id", "patient_id", reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def encounter_ingest(encounters: DataFrame) -> DataFrame:
    """Accepted encounters, unchanged; together with the quarantine they are the input."""
    return encounters.where(reject_reason().isNull())


def ingest_encounters(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Read an extract with the declared schema and split it into stays and quarantine.

    A missing or mistyped column fails before any row is read.  The source
    is read once: every row is written under ``target`` partitioned by
    ``outcome`` (``accepted`` rows form the stays table, ``rejected`` rows
    keep all their columns plus ``reason``) and by ``discharge_date``.  Open
    stays share the null partition and each day's discharges their own, so
    the nightly run's scan of open and yesterday's stays prunes the whole
    discharge history by directory.  Returns (stays, quarantine).
    """
    encounters = read_table(spark, source, ENCOUNTERS)
    reason = reject_reason()
    (
        encounters.withColumn("reason", reason)
        .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
        .hint("rebalance", "outcome", "discharge_date")  # else every task writes a file for each day it holds
        .write.mode("errorifexists")
        .partitionBy("outcome", "discharge_date")
        .parquet(target)
    )
    return read_outcome(spark, target, "accepted").drop("reason"), read_outcome(spark, target, "rejected")


def read_outcome(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """Rows of one ingest outcome in the encounter layout (empty when there were none)."""
    schema = T.StructType([*ENCOUNTERS.fields, T.StructField("reason", T.StringType())])
    columns = [f.name for f in schema.fields]
    path = f"{target.rstrip('/')}/outcome={outcome}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


def changed_since(encounters: DataFrame, mark: str | dt.datetime) -> DataFrame:
    """Encounters whose last change is strictly after the high-water mark."""
    return encounters.where(F.col("updated_at") > ntz_literal(parse_instant(mark)))


def _committed(spark: SparkSession, marks: str) -> list[tuple[dt.datetime, str]]:
    """(mark, load id) of every committed load, oldest first."""
    out = []
    for name in list_names(spark, marks):
        if name.startswith("mark="):
            stamp, load_id = name[len("mark="):].split("_", 1)
            out.append((dt.datetime.strptime(stamp, "%Y%m%dT%H%M%S"), load_id))
    return sorted(out)


def current_mark(spark: SparkSession, marks: str, initial_mark: str | dt.datetime) -> dt.datetime:
    """The latest committed high-water mark, else ``initial_mark``."""
    committed = _committed(spark, marks)
    return committed[-1][0] if committed else parse_instant(initial_mark)


def read_staged(spark: SparkSession, staged: str, marks: str) -> DataFrame:
    """Rows of every committed load; loads that never committed are ignored."""
    paths = [f"{staged.rstrip('/')}/load={load_id}" for _, load_id in _committed(spark, marks)]
    if not paths:
        return spark.createDataFrame([], ENCOUNTERS)
    return spark.read.schema(ENCOUNTERS).parquet(*paths)


def incremental_load(
    spark: SparkSession,
    source: str,
    staged: str,
    marks: str,
    initial_mark: str | dt.datetime,
) -> tuple[DataFrame, dt.datetime]:
    """Append encounters changed since the last mark to ``staged``, then commit the new mark.

    Rows go to a new load folder; the load counts only once its mark file is
    written, after the rows.  A load that fails before the mark is saved is
    ignored and repeated from the old mark.  Returns this load's rows and the
    new mark (the old one when nothing changed).
    """
    mark = current_mark(spark, marks, initial_mark)
    encounters = read_table(spark, source, ENCOUNTERS)
    load_id = uuid.uuid4().hex
    load_dir = f"{staged.rstrip('/')}/load={load_id}"
    changed_since(encounters, mark).write.mode("errorifexists").parquet(load_dir)
    written = spark.read.schema(ENCOUNTERS).parquet(load_dir)
    latest = written.agg(F.max("updated_at")).first()[0]
    new_mark = max(mark, latest) if latest is not None else mark
    write_text(
        spark,
        f"{marks.rstrip('/')}/mark={new_mark.strftime('%Y%m%dT%H%M%S')}_{load_id}",
        new_mark.isoformat(sep=" "),
    )
    return written, new_mark
