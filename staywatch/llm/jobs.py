"""The text operators at their production parameters, over the tables of a folder.

Every function takes ``(spark, folder)``, reads whole tables and returns the
full result.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.llm import (
    decontamination,
    html_wrappers,
    language_mixture,
    line_quality,
    line_runs,
    packing,
    simhash,
    token_files,
    toxicity,
)
from staywatch.session import workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out():
    """True for the fifth of the documents that no model learns from."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def near_duplicate_documents(spark, folder):
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark, folder):
    """Where each piece of every tokenised document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer())


def document_quality(spark, folder):
    """Quality measures of every document and whether to keep it."""
    return line_quality.score_documents(_table(spark, folder, "documents"))


def documents_without_repeated_runs(spark, folder):
    """All documents, without the later copies of line runs of 50 or more words."""
    return line_runs.remove_repeated_runs(_table(spark, folder, "documents"))


def contaminated_documents(spark, folder):
    """Documents that hold passages of the benchmark, with the items."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark, folder):
    """The main language of every document, learnt from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents")
    model = language_mixture.learn_languages(documents.where(~_held_out()))
    found = language_mixture.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(), "found.lang_pred", "found.score")


def page_articles(spark, folder):
    """The main text of every web page."""
    return html_wrappers.extract_articles(_table(spark, folder, "pages"))


def document_toxicity(spark, folder):
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labelled = toxicity.labelled_texts(documents, _table(spark, folder, "labels").where(~_held_out()))
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(labelled))
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out(), F.col("toxicity").alias("score"), predicted)


def document_token_files(spark, folder):
    """Where the token ids of every document lie in the files written for them, and their checksum."""
    path = workspace(spark, "token_files")
    token_files.write_tokens(_table(spark, folder, "documents"), path, default_tokenizer())
    shape = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def digest(batches):
        for batch in batches:
            doc_id, start, end, ids = batch.columns
            ends, values = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            columns = [doc_id, start, pc.subtract(end, start), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_tokens(spark, path).mapInArrow(digest, shape)
