"""Removal of passages that occur again, by a suffix array over lines.

Every line of the corpus gets the hash of its text as its identifier, and every
line starts a suffix: the identifiers from there to the end of its document.
Suffixes are ranked by their first line, then by two, four, eight lines, each
rank being the order of a pair of earlier ranks (prefix doubling).  A suffix
whose beginning occurs nowhere else leaves the table at once, so what is ranked
are the repeated parts only.

Suffixes with a common prefix lie side by side in that order and form an
interval.  Where the common prefix reaches ``min_words`` words, its lines are a
repeated run; the first occurrence stays and the lines of the others go, as far
as they lie outside the first.
Overlapping runs add up to the longest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.llm.storage import stored

DOC = ["id", "digest"]


def remove_repeated_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Delete later copies of line runs of ``min_words`` or more words from the texts.

    Returns all columns of ``docs`` with the new text, and ``count_column`` in
    addition.  "First" is by identifier, then by line.  Lines count as equal
    when they differ only in white space around words; lines without a word
    never matter and go with the run around them.  A text of which nothing
    remains becomes empty.  Null texts stay null.  Rows equal in identifier and
    text count as one document.
    """
    whole = docs.select(
        F.struct("*").alias("whole"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
        F.col(text_column).alias("text"),
    )
    cuts = (
        repeated_runs(whole.select(*DOC, "text"), min_words)
        .groupBy(F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest"))
        .agg(F.collect_list("first_line").alias("firsts"), F.collect_list("last_line").alias("lasts"))
    )
    same = F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("digest") == F.col("cut_digest"))
    cut_lines = F.pandas_udf(_cut_lines, "text string, removed long")
    joined = whole.join(cuts, same, "left").withColumn("cut", cut_lines("text", "firsts", "lasts"))
    return joined.select(F.col("whole").withField(f"`{text_column}`", F.col("cut.text")).alias("whole"), "cut").select(
        "whole.*", F.col("cut.removed").alias(count_column)
    )


def _cut_lines(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, last in zip(texts, firsts, lasts):
        if text is None or first is None:
            rows.append((text, 0))
            continue
        lines = text.split("\n")
        steps = np.zeros(len(lines) + 1, np.int64)
        np.add.at(steps, first, 1)
        np.add.at(steps, np.asarray(last) + 1, -1)
        gone = np.cumsum(steps[:-1]) > 0
        rows.append(("\n".join(line for line, cut in zip(lines, gone) if not cut), int(gone.sum())))
    return pd.DataFrame(rows, columns=["text", "removed"])


def repeated_runs(texts: DataFrame, min_words: int = 50) -> DataFrame:
    """The later copies of repeated runs: ``id, digest, first_line, last_line``, from ``id, digest, text``."""
    suffixes = stored(text_lines(texts, min_words), "lines")
    longest = suffixes.agg(F.max("depth")).first()[0] or 0
    ranked = stored(_rank(suffixes, ["line"]), "ranks")
    found, size = [], 1
    while True:
        found.append(_intervals(ranked, size))
        size *= 2
        if size > longest or ranked.isEmpty():
            break
        ahead = Window.partitionBy(*DOC).orderBy("at").rangeBetween(size // 2, size // 2)
        pairs = ranked.withColumn("next", F.max("rank").over(ahead)).where("next is not null")
        ranked = stored(_rank(pairs, ["rank", "next"]), "ranks")
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    return runs


def text_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """A row per line with a word, numbered by ``at`` in its text.

    ``depth`` is how many lines it takes from here to ``min_words`` words, the
    last of which is ``last_line`` of the text; 0 when the text ends before.
    """
    shape = texts.select(*DOC).schema.add("at", "long").add("line", "long").add("depth", "long")
    shape = shape.add("first_line", "long").add("last_line", "long")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, columns = [], []
            for at, text in enumerate(batch.column(2)):
                rows = _parse(text.as_py() or "", min_words)
                owners.append(np.full(rows.shape[1], at))
                columns.append(rows)
            if columns:
                owner = pa.array(np.concatenate(owners), pa.int64())
                values = [pa.array(column) for column in np.concatenate(columns, axis=1)]
                yield pa.RecordBatch.from_arrays([batch.column(i).take(owner) for i in (0, 1)] + values, shape.names)

    return texts.select(*DOC, "text").mapInArrow(parse, shape)


def _parse(text: str, min_words: int) -> np.ndarray:
    lines = [line.split() for line in text.encode("utf-8", "replace").split(b"\n")]
    numbers = np.array([number for number, words in enumerate(lines) if words], np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words)) for words in lines if words], np.uint64)
    before = np.concatenate(([0], np.cumsum([len(words) for words in lines if words], dtype=np.int64)))
    ends = np.searchsorted(before, before[:-1] + min_words)
    reached = ends < len(before)
    at = np.arange(len(numbers))
    last = numbers[np.minimum(ends, len(numbers)) - 1] if len(numbers) else numbers
    return np.stack([at, hashes.view(np.int64), np.where(reached, ends - at, 0), numbers, last])


def _rank(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Rank suffixes by the keys and keep those that share theirs with another one.

    The order is that of the different keys, so a key that very many suffixes
    share is one row in the sort.
    """
    shared = suffixes.groupBy(*keys).count().where("count > 1")
    order = stored(shared.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("new_rank")), "rank-order")
    kept = ["at", "depth", "first_line", "last_line"]
    return suffixes.join(order, keys).select(*DOC, *kept, F.col("new_rank").alias("rank"))


def _intervals(ranked: DataFrame, size: int) -> DataFrame:
    """Later members of the intervals whose common prefix of ``size`` to ``2 * size - 1`` lines has enough words.

    Two overlapping prefixes of ``size`` lines cover any such length.
    """
    starts = ranked.where(f"depth >= {size} and depth < {2 * size}")
    tails = ranked.select(*DOC, F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
    if size == 1:
        whole = starts.withColumn("tail", F.col("rank"))
    else:
        whole = starts.withColumn("tail_at", F.col("at") + F.col("depth") - size).join(
            tails.withColumnsRenamed({"id": "tail_id", "digest": "tail_digest", "tail_at": "tail_place"}),
            F.col("id").eqNullSafe(F.col("tail_id"))
            & (F.col("digest") == F.col("tail_digest"))
            & (F.col("tail_at") == F.col("tail_place")),
        )
    key = ["depth", "rank", "tail"]
    firsts = whole.groupBy(*key).agg(F.min(F.struct(*DOC, "at", "last_line")).alias("original"), F.count("*").alias("copies"))
    # Stored, so that the join can split a run with very many copies.
    originals = stored(firsts.where("copies > 1").drop("copies"), "originals")
    same = F.col("id").eqNullSafe(F.col("original.id")) & (F.col("digest") == F.col("original.digest"))
    later = whole.join(originals, key).where(~(same & (F.col("at") == F.col("original.at"))))
    # A copy may begin inside the original, which stays whole.
    first = F.when(same, F.greatest("first_line", F.col("original.last_line") + 1)).otherwise(F.col("first_line"))
    return later.select(*DOC, first.alias("first_line"), "last_line").where("first_line <= last_line")
