"""Dense surrogate keys that continue after a high-water mark.

``row_number`` over an unpartitioned window runs in a single task, so rows
are spread over a fixed number of hash buckets of their sort key instead:
each bucket is numbered independently, and a bucket's offset is the total
size of the buckets before it.  The offsets table has one row per bucket,
so broadcasting it is bounded by the bucket count, not by the data.  Keys
depend only on row values, never on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(
    df: DataFrame,
    order_cols: list[str],
    high_water: int,
    id_col: str,
    buckets: int = 256,
    major: str | None = None,
    repeats: str | None = None,
) -> DataFrame:
    """Add ``id_col`` holding exactly ``high_water + 1 .. high_water + n``.

    ``order_cols`` should identify a row; ties are numbered in an unspecified
    order but keys stay unique.  With ``major`` (a small non-negative integer
    column such as a step number) keys increase with it: all rows of a lower
    ``major`` get lower keys.  With ``repeats`` (a positive count) a row stands
    for so many equal ones: it takes as many keys in a row and gets the first,
    and :func:`each_repeat` gives every one its own.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    if major is not None:
        bucket = F.col(major).cast("long") * F.lit(buckets) + bucket
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg((F.sum(repeats) if repeats else F.count(F.lit(1))).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    number = F.row_number().over(within)
    if repeats:
        number = F.sum(repeats).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(repeats) + 1
    numbered = keyed.join(F.broadcast(offsets), "_bucket").withColumn("_rn", number)
    return numbered.withColumn(
        id_col, (F.lit(int(high_water)) + F.col("_offset") + F.col("_rn")).cast("long")
    ).drop("_bucket", "_offset", "_rn")


def each_repeat(df: DataFrame, id_col: str, repeats: str = "repeats") -> DataFrame:
    """One row with its own key for each of the equal rows that a row of ``df`` stands for."""
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col(repeats) - 1)).alias("_number")
    return df.select("*", number).withColumn(id_col, F.col(id_col) + F.col("_number")).drop(repeats, "_number")


def high_water(df: DataFrame, column: str, floor: int = 0) -> int:
    """Largest value of ``column`` (or ``floor`` when larger or the frame is empty)."""
    value = df.agg(F.max(column)).first()[0]
    return max(int(value), floor) if value is not None else floor
