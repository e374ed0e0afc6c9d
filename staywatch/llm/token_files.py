"""Token ids of a corpus as Parquet files that can be read in part.

A folder written here holds two tables.  ``tokens`` has one row per document,
in ascending order of the identifier over all files: the identifier, where the
document starts and ends among the tokens of its file, and the ids as a list.
``files`` has one row per file: its first identifier and how many tokens lie in
it and in the files before it.

Ids are dictionary encoded, which takes 16 bits for vocabularies of up to
65,536; rising numbers are stored as differences.  Row groups have a bounded
size and pages a bounded number of documents.  Spark's reader skips files, row
groups and pages by their smallest and greatest values, so a few documents or a
span of tokens cost a few pages, and positions are read without any ids.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from staywatch.llm.tokens import tokens_of

#: Texts that are encoded, and handed on, at a time.
TEXTS = 300


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    files: int | None = None,
    row_group_bytes: int = 64 << 20,
    page_rows: int = 500,
) -> None:
    """Encode every whole text, with ``end_id`` after it, into a new folder ``path``.

    The documents are dealt by identifier into about ``files`` ranges of similar
    size (by default the session's number of shuffle partitions), one file each.
    A null or empty text is the end token alone.  Rows with a null identifier
    come first; repeated rows are all written, one after the other.  Other
    columns are ignored.  An empty table gives tables without rows.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = end_id.to_bytes(4, "little")
    shape = docs.select(F.col(id_column).alias("id")).schema.add("file", "integer")
    shape = shape.add("start_in_file", "long").add("end_in_file", "long").add("ids", ArrayType(IntegerType()))

    def encode(batches):
        tokens, file, before = tokens_of(model), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                encoded = [ids + end for ids in tokens.encode(some.column(1).to_pylist())]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(encoded), "<i4"))
                number = pa.array(np.full(len(encoded), file, np.int32))
                columns = [some.column(0), number, pa.array(before + ends[:-1]), pa.array(before + ends[1:]), ids]
                yield pa.RecordBatch.from_arrays(columns, shape.names)
                before += int(ends[-1])

    parts = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", F.xxhash64("text")]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    dealt = texts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    options = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
    } | {f"parquet.enable.dictionary#{name}": "false" for name in ("id", "start_in_file", "end_in_file")}
    dealt.mapInArrow(encode, shape).write.options(**options).parquet(f"{path}/tokens")

    positions = spark.read.parquet(f"{path}/tokens").groupBy("file")
    sizes = positions.agg(F.min("id").alias("first_id"), F.max("end_in_file").alias("n_tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("tokens_before")
    sizes.select("file", "first_id", "n_tokens", before).coalesce(1).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents: ``id``, ``start`` and ``end`` among the tokens of the corpus, and ``ids``.

    Only the columns that are used are read, and conditions on ``id`` skip what
    lies outside them.
    """
    files = spark.read.parquet(f"{path}/files").select("file", "tokens_before")
    return _placed(spark.read.parquet(f"{path}/tokens").join(files, "file"))


def read_span(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The tokens from position ``first`` to before ``last``, by document, as ``read_tokens`` gives them."""
    files = spark.read.parquet(f"{path}/files")
    touched = files.where((F.col("tokens_before") < last) & (F.col("tokens_before") + F.col("n_tokens") > first))
    low, high, before, after = touched.agg(
        F.min("file"), F.max("file"), F.min("tokens_before"), F.max("tokens_before")
    ).first()
    tokens = spark.read.parquet(f"{path}/tokens")
    if low is None or first >= last:
        return _placed(tokens.where("false").withColumn("tokens_before", F.lit(0)))
    begun = (F.col("file") > low) | (F.col("end_in_file") > first - before)
    ended = (F.col("file") < high) | (F.col("start_in_file") < last - after)
    found = tokens.where(F.col("file").between(low, high) & begun & ended)
    whole = _placed(found.join(touched.select("file", "tokens_before"), "file"))
    skipped = F.greatest(F.lit(0), F.lit(first) - F.col("start"))
    kept = F.least(F.col("end"), F.lit(last)) - F.col("start") - skipped
    ids = F.slice("ids", (skipped + 1).cast("int"), kept.cast("int")).alias("ids")
    return whole.select("id", (F.col("start") + skipped).alias("start"), F.least("end", F.lit(last)).alias("end"), ids)


def _placed(tokens: DataFrame) -> DataFrame:
    start, end = (F.col("tokens_before") + F.col(f"{side}_in_file") for side in ("start", "end"))
    return tokens.select("id", start.alias("start"), end.alias("end"), "ids")
