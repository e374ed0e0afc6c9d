"""Helpers to compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        for path in sorted(Path(folder).glob("*.parquet")):
            files = path / "*.parquet" if path.is_dir() else path
            con.execute(f'CREATE VIEW "{path.stem}" AS SELECT * FROM read_parquet(\'{files}\')')
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def bag(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(df: DataFrame, folder: str, sql: str) -> str | None:
    """None when the frame and the SQL give the same bag of rows, else a description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = bag(s_rows), bag(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{sum((a - b).values())} rows only in Spark, e.g. {only_s}; {sum((b - a).values())} only in SQL, e.g. {only_d}"
