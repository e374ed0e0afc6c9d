"""Reading encounters from the source database.

The read is split into ``num_partitions`` ranges of ``stay_id`` so each task
opens its own connection; the stay-type filter is applied on the JDBC frame,
which Spark pushes into each range query's WHERE clause.  Date-times are
read as ``TIMESTAMP_NTZ`` (``preferTimestampNTZ``) so no session time zone
shifts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.model import STAYS


def read_inpatient_encounters(
    spark: SparkSession,
    url: str,
    table: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    stay_type: str = "I",
    properties: dict[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Inpatient encounters read in parallel key ranges from a JDBC source.

    The bounds only decide range widths; rows outside them land in the first
    or last range, so none is lost or read twice.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "stay_id")
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
        .option("pushDownPredicate", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load().where(F.col("stay_type") == F.lit(stay_type))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAYS.fields])
