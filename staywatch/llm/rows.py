"""Identity of whole rows, for steps that drop or choose some rows of a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_rows(docs: DataFrame, id_column: str, text_column: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``find`` does not name.

    ``find`` gets the columns ``row`` and ``text`` (and ``host``, the column
    ``source``, where there is one) and returns the values of ``row`` to drop.
    A row is told by its identifier and text, so repeated and null identifiers
    don't draw other rows along.  Rows equal in both share their fate.
    """
    whole = docs.select(F.struct("*").alias("whole"), row_key(id_column, text_column).alias("row"))
    host = F.col("whole.source") if "source" in docs.columns else F.lit(None).cast("string")
    gone = find(whole.select("row", F.col(f"whole.`{text_column}`").alias("text"), host.alias("host")))
    return whole.join(gone.select("row").distinct(), "row", "left_anti").select("whole.*")


def row_key(id_column: str, text_column: str):
    """Sorts by identifier, null last."""
    one = F.col(id_column)
    return F.struct(one.isNull().alias("unnamed"), one.alias("id"), F.xxhash64(text_column).alias("digest"))


def in_sample(column: str, share: float):
    """True for about this share of the values, chosen by their hash."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 50)) < int(share * (1 << 50))
