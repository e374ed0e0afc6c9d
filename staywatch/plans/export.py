"""Tag changes of a run, for the source database's owner to apply.

Spark's JDBC writer can only append or overwrite, not delete selected rows,
so a run's effect is exported as two staging tables: tags removed and tags
added, compared by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tags present before and absent after ('removed'), and the reverse ('added')."""
    cols = ["tag_id", "patient_id", "category"]
    removed = before.select(*cols).join(after.select("tag_id"), "tag_id", "left_anti").withColumn("change", F.lit("removed"))
    added = after.select(*cols).join(before.select("tag_id"), "tag_id", "left_anti").withColumn("change", F.lit("added"))
    return removed.unionByName(added)


def export_tag_changes(
    changes: DataFrame,
    url: str,
    removed_table: str,
    added_table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> int:
    """Append removed and added tags to two staging tables; write nothing when empty.

    Returns the number of rows written.  ``numPartitions`` caps concurrent
    connections to the database.
    """
    changes = changes.persist()
    try:
        total = changes.count()
        if total == 0:
            return 0
        props = dict(properties or {})
        for kind, table in (("removed", removed_table), ("added", added_table)):
            part = changes.where(F.col("change") == kind).select("tag_id", "patient_id", "category")
            part.write.option("numPartitions", num_partitions).jdbc(url, table, mode="append", properties=props)
        return total
    finally:
        changes.unpersist()
