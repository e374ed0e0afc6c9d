"""Parquet readers with declared schemas.

A reader checks the file schema against the declared one before any data is
read (only Parquet footers are touched), fails on a missing or mistyped
column, and projects the declared columns so later operators see a fixed
layout.  Filters and projections applied afterwards still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staywatch import model


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns, failing on missing or mistyped ones."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema, path)


def read_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "encounters"), model.ENCOUNTERS)


def read_encounter_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "encounter_changes"), model.ENCOUNTER_CHANGES)


def read_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "patient_tags"), model.TAGS)


def read_tag_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "tag_log"), model.TAG_LOG)


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "categories"), model.CATEGORIES)


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "run_history"), model.RUN_HISTORY)
