"""Packing of tokenised documents into sequences of fixed length.

Documents are tokenised and cut every ``capacity`` tokens; what remains of each
is shorter than a sequence.  The remainders are packed by minimum bin slack:
for one window after another, a subset-sum table over the lengths that are left
finds the set that comes closest to the capacity.  The table works on how many
pieces there are of each length, so its cost does not grow with the documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.llm.storage import stored
from staywatch.llm.tokens import tokens_of

CAPACITY = 4096
END_ID = 2


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the identifier, ``start`` (tokens of its
    document before it), ``length``, ``ids_crc32`` of its token ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is the end token alone.  Repeated rows are packed each; other
    columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, id_column, text_column, capacity, end_id), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    return _place(pieces, id_column, seats(fill_windows(counts, capacity), capacity))


# -- tokens ----------------------------------------------------------------------


def token_pieces(docs, tokenizer_file, id_column="doc_id", text_column="text", capacity=CAPACITY, end_id=END_ID):
    """Tokenise each document and cut it every ``capacity`` tokens; one row per piece."""
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = end_id.to_bytes(4, "little")
    shape = docs.select(F.col(id_column)).schema.add("start", "long").add("length", "long")
    shape = shape.add("ids_crc32", "long").add("doc_tokens", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(model)
        for batch in batches:
            texts = iter(batch.column(1).to_pylist())
            owners, rows, at = [], [], 0
            while some := list(islice(texts, 300)):
                for ids in tokens.encode(some):
                    ids = memoryview(ids + end)
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        owners.append(at)
                        rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    at += 1
            columns = np.array(rows, np.int64).reshape(-1, 4)
            owner = batch.column(0).take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays([owner, *(pa.array(columns[:, i]) for i in range(4))], shape.names)

    return docs.select(id_column, text_column).mapInArrow(cut, shape)


# -- windows ---------------------------------------------------------------------


def fill_windows(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Minimum bin slack: the lengths in each kind of window, and how many windows there are of it.

    Every window takes the longest piece that is left and the pieces that fill
    the rest best.  ``reach`` has a bit for every sum that the lengths seen so
    far can make; going back through its states gives the count of each length.
    The same window is repeated as often as the pieces allow.
    """
    left = {length: n for length, n in counts.items() if n}
    order = sorted(left, reverse=True)
    windows = []
    while order:
        longest = order[0]
        room = capacity - longest
        within = (1 << (room + 1)) - 1
        reach, states = 1, []
        for length in order:
            free, share = min(left[length] - (length == longest), room // length), 1
            while free > 0:
                taken = min(share, free)
                states.append((length, taken, reach))
                reach |= (reach << (taken * length)) & within
                free, share = free - taken, 2 * share
            if reach >> room:
                break
        fill = reach.bit_length() - 1
        window = Counter({longest: 1})
        for length, taken, before in reversed(states):
            if not before >> fill & 1:
                window[length] += taken
                fill -= taken * length
        times = min(left[length] // n for length, n in window.items())
        for length, n in window.items():
            left[length] -= times * n
        order = [length for length in order if left[length]]
        windows.append((window, times))
    return windows


def seats(windows: list[tuple[Counter, int]], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, by their number among those of this length.

    Rows of length, first number, pieces per window, first sequence and offset,
    sorted by length and first number.
    """
    rows, sequence, numbered = [], 0, Counter()
    for window, times in windows:
        offset = 0
        for length, n in window.items():
            rows.append((length, numbered[length], n, sequence, offset))
            numbered[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(pieces: DataFrame, id_column: str, table: np.ndarray) -> DataFrame:
    """Number the pieces of each length without gaps, in salted groups, and look up their seats."""
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(id_column, "start"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    order = Window.partitionBy("length", "salt").orderBy(id_column, "start", "ids_crc32")
    numbered = salted.withColumn("place", F.row_number().over(order)).join(offsets, ["length", "salt"])
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        rules = shared.value
        span = int(rules[:, 1].max()) + int(number.max()) + 1 if len(number) else 1
        if span > 1 << 50:
            raise OverflowError("too many pieces of one length")
        at = np.searchsorted((rules[:, 0] << 50) + rules[:, 1], (length.to_numpy() << 50) + number.to_numpy(), "right") - 1
        _, first, per_window, sequence, offset = rules[at].T
        window, nth = np.divmod(number.to_numpy() - first, per_window)
        return pd.DataFrame({"sequence_id": sequence + window, "offset": offset + nth * length.to_numpy()})

    seated = numbered.withColumn("seat", seat("length", F.col("place") - 1 + F.col("before")))
    return seated.select(
        id_column, "start", "length", "ids_crc32", "doc_tokens", "seat.sequence_id", "seat.offset"
    )
