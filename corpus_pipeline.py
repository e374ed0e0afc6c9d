"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame, which is written before the next step reads it; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.llm import decontamination, line_quality, line_runs, packing, simhash
from staywatch.llm.jobs import default_tokenizer
from staywatch.llm.rows import drop_rows
from staywatch.llm.storage import stored

#: A document that loses lines must keep so many words, as many as the quality rules ask for.
LEAST_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""

    def rejected(rows: DataFrame) -> DataFrame:
        return line_quality.score_documents(rows, "row", "text", "host").where("not kept")

    return drop_rows(docs, "doc_id", "text", rejected)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which less than ``LEAST_WORDS`` words remain."""
    count = "n_lines_removed_by_this_stage"
    cut = line_runs.remove_repeated_runs(docs, count_column=count)
    short = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) < LEAST_WORDS
    left = cut.where(~(F.coalesce(short, F.lit(False)) & (F.col(count) > 0)))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(*[F.col(f"`{name}`") for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest identifier."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return drop_rows(docs, "doc_id", "text", lambda rows: decontamination.find_contamination(rows, benchmark, "row"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
