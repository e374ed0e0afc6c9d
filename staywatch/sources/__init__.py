"""Readers and writers: Parquet tables with declared schemas, JDBC, ingest."""

from staywatch.sources.tables import (
    read_categories,
    read_encounter_changes,
    read_encounters,
    read_run_history,
    read_table,
    read_tag_log,
    read_tags,
    table_path,
)

__all__ = [
    "read_categories",
    "read_encounter_changes",
    "read_encounters",
    "read_run_history",
    "read_table",
    "read_tag_log",
    "read_tags",
    "table_path",
]
