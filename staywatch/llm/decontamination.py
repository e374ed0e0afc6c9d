"""Find benchmark passages in training documents, also when some words were replaced.

Words are hashed, and spaced seeds combine the hashes of some positions of a
window while others are ignored.  Seeds of documents and of the benchmark are
joined; around each hit the two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.rows import row_key
from staywatch.llm.storage import stored

#: Positions that each seed reads. Whichever two of OVERLAP successive words are
#: replaced, one of these seeds still fits somewhere among them.
SEEDS = ((0, 1, 2, 3, 5, 6), (0, 2, 6, 8, 9, 10))
#: A passage counts when so many successive words agree in this share or more.
OVERLAP = 13
AGREEMENT = 0.8
#: Size of the table of benchmark seeds that documents are screened with.
SCREEN_BITS = 24

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = int(_MIX) | 1
#: Lower-cased letters and digits; 0 for what separates words. Bytes beyond ASCII belong to words.
_LETTERS = np.array([ord(c.lower()) if (c := chr(b)).isascii() and c.isalnum() else b * (b > 127) for b in range(256)], np.uint8)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of.

    Returns the two identifiers and ``matched_words``, the words of the item
    that agree with the document's at the best place.  A passage is
    :data:`OVERLAP` successive words of which :data:`AGREEMENT` or more agree,
    without regard to case and punctuation.  Shorter items can't be told from
    common phrases and match nothing, nor do null and empty texts.  Rows equal
    in identifier count as one, also those without; other columns are ignored.
    """
    keyed = lambda rows, name, text, owner: rows.select(row_key(name, text).alias(owner), F.col(text).alias("text"))
    items = stored(word_seeds(keyed(benchmark, item_column, item_text_column, "item"), "item"), "benchmark-seeds")
    index = _hits(items, "item").distinct()
    screened = word_seeds(keyed(docs, id_column, text_column, "doc"), "doc", _screen(index))
    candidates = stored(screened, "screened-documents")
    pairs = (
        _hits(candidates, "doc")
        .withColumnRenamed("at", "doc_at")
        .join(index, "seed")
        .select("doc", "item", (F.col("doc_at") - F.col("at")).alias("shift"))
        .distinct()
    )
    own = items.select("item", F.col("words").alias("item_words"))
    aligned = pairs.join(own, "item").join(candidates.select("doc", "words"), "doc")
    start = F.greatest(F.col("shift"), F.lit(0))
    beside = aligned.select(
        "doc",
        "item",
        F.slice("words", start + 1, F.size("item_words")).alias("there"),
        F.slice("item_words", start - F.col("shift") + 1, F.size("item_words")).alias("here"),
    )
    agreed = beside.select("doc", "item", F.pandas_udf(agreement, "long")("there", "here").alias("matched_words")).where("matched_words > 0")
    return agreed.groupBy(F.col("doc.id").alias(id_column), F.col("item.id").alias(item_column)).agg(
        F.max("matched_words").alias("matched_words")
    )


def agreement(there: pd.Series, here: pd.Series) -> pd.Series:
    """How many words agree, or 0 if no :data:`OVERLAP` successive ones do well enough."""
    counts = []
    for a, b in zip(there, here):
        size = min(len(a), len(b))
        same = np.concatenate(([0], np.cumsum(np.asarray(a[:size]) == np.asarray(b[:size]))))
        best = (same[OVERLAP:] - same[:-OVERLAP]).max() if size >= OVERLAP else 0
        counts.append(int(same[-1]) if best >= AGREEMENT * OVERLAP else 0)
    return pd.Series(counts, dtype="int64")


def _hits(texts: DataFrame, owner: str) -> DataFrame:
    return texts.select(owner, F.explode("seeds").alias("hit")).select(owner, "hit.seed", "hit.at")


# -- seeds -----------------------------------------------------------------------


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, computed for all bytes at once.

    A word's hash is the sum of its letters times powers of an odd number, as
    64-bit numbers; dividing by the power at its start makes it independent of
    where the word stands.
    """
    letters = _LETTERS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    starts = np.flatnonzero((letters > 0) & (np.concatenate(([0], letters[:-1])) == 0))
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _powers(len(letters))
    sums = np.add.reduceat(letters * powers[: len(letters)], starts) * inverses[starts]
    return (sums ^ (sums >> np.uint64(31))) * _MIX


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def seed_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each seed its hash at every position where it fits."""
    for number, seed in enumerate(SEEDS):
        fits = max(len(words) - seed[-1], 0)
        mixed = np.full(fits, number + 1, np.uint64)
        for place in seed:
            mixed = (mixed ^ words[place : place + fits]) * _MIX
            mixed ^= mixed >> np.uint64(29)
        yield mixed


def word_seeds(texts: DataFrame, owner: str, screen: np.ndarray | None = None) -> DataFrame:
    """Word hashes and seeds of every text; with a screen, only of texts that have seeds passing it."""
    shape = f"{texts.select(owner).schema.simpleString()[7:-1]}, words array<int>, seeds array<struct<seed:long,at:int>>"
    shared = None if screen is None else texts.sparkSession.sparkContext.broadcast(screen)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, all_words, all_seeds, all_places = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = word_hashes(text.as_py() or "")
                found = [(seed, np.arange(len(seed), dtype=np.int32)) for seed in seed_hashes(words)]
                if shared is not None:
                    found = [(seed[passed], at[passed]) for seed, at in found for passed in [passes(shared.value, seed)]]
                if shared is None or any(len(seed) for seed, _ in found):
                    rows.append(row)
                    all_words.append(words.astype(np.uint32).view(np.int32))
                    all_seeds.append(np.concatenate([seed for seed, _ in found]).view(np.int64))
                    all_places.append(np.concatenate([at for _, at in found]))
            pairs = pa.StructArray.from_arrays([_flat(all_seeds, np.int64), _flat(all_places, np.int32)], ["seed", "at"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.ListArray.from_arrays(_ends(all_words), _flat(all_words, np.int32)),
                    pa.ListArray.from_arrays(_ends(all_seeds), pairs),
                ],
                [owner, "words", "seeds"],
            )

    return texts.select(owner, "text").mapInArrow(seeds, shape)


def _flat(parts: list[np.ndarray], kind: type) -> pa.Array:
    return pa.array(np.concatenate([np.empty(0, kind), *parts]).astype(kind))


def _ends(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum([len(part) for part in parts]))).astype(np.int32))


# -- screen ----------------------------------------------------------------------


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of the screen for each seed, taken from different bits of it."""
    low = np.uint64((1 << SCREEN_BITS) - 1)
    return (seeds >> np.uint64(64 - SCREEN_BITS)).astype(np.int64), (seeds & low).astype(np.int64)


def passes(screen: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    first, second = _slots(seeds)
    return screen[first] & screen[second]


def _screen(index: DataFrame) -> np.ndarray:
    """A table with a mark for every benchmark seed.

    Documents are screened with it before anything is shuffled.  Its size is
    fixed: a larger benchmark lets more through, which the join then sorts out.
    """
    seed = F.col("seed")
    high = F.shiftrightunsigned(seed, 64 - SCREEN_BITS)
    slots = index.select(F.explode(F.array(high, seed.bitwiseAND(F.lit((1 << SCREEN_BITS) - 1)))).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    )
    packed = np.zeros(1 << (SCREEN_BITS - 6), np.int64)
    for row in words.collect():
        packed[row["word"]] = row["bits"]
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)
