"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
hashes of the document's word shingles.  Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.

The links are found by the general pigeonhole principle.  The bits are dealt
into parts, and every part gets a threshold of its own; the thresholds are such
that two fingerprints within the whole distance are within the threshold of at
least one part.  Bits that agree or disagree together go into the same part,
and the thresholds are those with the fewest keys and expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.components import connected_components
from staywatch.llm.rows import row_key
from staywatch.llm.storage import stored

BITS = 64
SEED = 42
#: Fingerprints that share a key are compared in one task up to this number;
#: a larger crowd is linked through common centres instead.
CROWD = 32_768


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are connected by links of ``max_bits`` or fewer bits.

    Returns one row per input row: the identifier, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest identifier of the
    group.  Null and empty texts have no words and fingerprint zero; they are
    linked like any other.  Rows with a null identifier are kept and never name
    a group, unless all its identifiers are null.  Other columns are ignored.
    """
    prints = stored(
        docs.select(
            F.col(id_column).alias("id"), fingerprint_udf(shingle)(F.col(text_column)).alias("fingerprint")
        ),
        "fingerprints",
    )
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(firsts.select("fingerprint"), max_bits))
    members = groups.withColumnRenamed("node", "fingerprint").join(firsts, "fingerprint")
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = members.join(named, "root").select("fingerprint", "component_id")
    labels = stored(
        firsts.join(linked, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest identifier, nulls last.

    All columns stay.  Of rows equal in identifier and text one stays.
    """
    whole = docs.select(
        F.struct("*").alias("whole"), row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text")
    )
    groups = near_duplicates(whole, "row", "text").groupBy("row", "component_id").count()
    copies = groups.where("row != component_id")
    repeated = groups.where("row = component_id and count > 1")
    single = whole.join(copies.unionByName(repeated).select("row"), "row", "left_anti")
    first = whole.join(repeated.select("row"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(first).select("whole.*")


# -- fingerprints ----------------------------------------------------------------


def simhash(text: str | None, shingle: int = 4) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)].tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], SEED) for i, j in zip(starts, stops)]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_udf(shingle: int):
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return fingerprint


# -- parts and thresholds --------------------------------------------------------


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            total += len(bits)
            both += (bits.T @ bits).astype(np.int64)
        cells = np.append(both.ravel(), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    rows = prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in rows:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown from the bits that correlate most with it."""
    share = both / max(total, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - part)
        group = [max(left, key=lambda bit: related[bit, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda bit: related[bit, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def expected_within(ones: np.ndarray, distance: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1 ... ``distance`` of the bits with these shares of ones."""
    chance = np.zeros(distance + 1)
    chance[0] = 1
    for differ in 2 * ones * (1 - ones):
        chance = chance * (1 - differ) + np.concatenate(([0], chance[:-1])) * differ
    return np.cumsum(chance)


def allot_thresholds(total: int, shares: list[np.ndarray], max_bits: int) -> list[int]:
    """The threshold of each part, -1 for a part that is not probed.

    Thresholds plus one must add up to ``max_bits + 1``.  Dynamic programming
    over the parts finds the split with the least cost, which is the number of
    keys per fingerprint plus the candidates expected under these keys.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for ones in shares:
        within = total * expected_within(ones, max_bits)
        costs = {-1: 0.0} | {t: _keys(len(ones), t) + within[t] for t in range(min(max_bits, len(ones)) + 1)}
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in costs.items():
                now = min(spent + threshold + 1, max_bits + 1)
                if now not in following or cost + more < following[now][0]:
                    following[now] = (cost + more, [*chosen, threshold])
        best = following
    return best[max_bits + 1][1]


def _radius(threshold: int) -> int:
    """Both fingerprints of a pair are changed in so many bits to meet in a key."""
    return (threshold + 1) // 2


def _keys(width: int, threshold: int) -> int:
    return sum(comb(width, flips) for flips in range(_radius(threshold) + 1))


# -- links -----------------------------------------------------------------------


def near_links(prints: DataFrame, max_bits: int = 4, parts: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every close pair is listed: among the fingerprints that share a key,
    only as many links are given as it takes to connect them, so thousands of
    near copies don't give millions of pairs.
    """
    total, both = bit_counts(prints)
    ones = np.diag(both) / max(total, 1)
    groups = group_bits(total, both, parts)
    thresholds = allot_thresholds(total, [ones[group] for group in groups], max_bits)
    probes = [(bits, _radius(t)) for bits, t in zip(groups, thresholds) if t >= 0]
    found = stored(_compare(_probe(prints, probes), max_bits, crowd), "near-fingerprints")
    # Two fingerprints within max_bits have a centre within half of that of both, and those around a centre are few.
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    if not crowded.isEmpty():
        centres = _probe(crowded, [(list(range(BITS)), _radius(max_bits))])
        found = found.unionByName(_compare(centres, max_bits, 1 << 62))
    return found.where("b is not null")


def _probe(prints: DataFrame, probes: list[tuple[list[int], int]]) -> DataFrame:
    """Every fingerprint under the keys of each part: the part's bits, with up to ``radius`` of them flipped."""
    sides = []
    for part, (bits, radius) in enumerate(probes):
        flips = [_signed(sum(1 << bit for bit in some)) for n in range(radius + 1) for some in combinations(bits, n)]
        mask = _signed(sum(1 << bit for bit in bits))
        flip = F.explode(F.from_json(F.lit(str(flips)), "array<long>")).alias("flip")
        sides.append(
            prints.select("fingerprint", flip).select(
                F.lit(part).cast("byte").alias("part"),
                F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("key"),
                "fingerprint",
            )
        )
    keyed = sides[0]
    for side in sides[1:]:
        keyed = keyed.unionByName(side)
    return keyed


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _compare(keyed: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """Links among the fingerprints of each key; a fingerprint of a crowded key comes with a null ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = np.empty((0, 3), np.int64), None
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            if crowded is not None:
                same = (rows[:, :2] == crowded).all(axis=1)
                yield _pairs(rows[same, 2], None)
                rows = rows[~same]
                if not len(rows):
                    continue
                crowded = None
            rows = np.concatenate((held, rows))
            if not len(rows):
                continue
            last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
            yield _pairs(*_near(rows[:last], max_bits))
            held = rows[last:]
            if len(held) > crowd:
                yield _pairs(held[:, 2], None)
                held, crowded = held[:0], held[0, :2].copy()
        yield _pairs(*_near(held, max_bits))

    dealt = keyed.repartition("part", "key").sortWithinPartitions("part", "key")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _pairs(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), other], ["a", "b"])


def _near(rows: np.ndarray, max_bits: int, short: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys: all close pairs of short runs, a spanning set of long ones."""
    prints = rows[:, 2]
    starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))) if len(rows) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(rows)))
    links = [(prints[:0], prints[:0])]
    for size in range(2, short + 1):
        runs = prints[starts[sizes == size][:, None] + np.arange(size)]
        for i, j in combinations(range(size), 2) if len(runs) else ():
            close = np.bitwise_count((runs[:, i] ^ runs[:, j]).view(np.uint64)) <= max_bits
            links.append((runs[close, i], runs[close, j]))
    for at in np.flatnonzero(sizes > short):
        links += _spanning(prints[starts[at] : starts[at] + sizes[at]], max_bits)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def _spanning(rest: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
        one = waiting.pop()
        close = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_bits
        if close.any():
            yield np.full(int(close.sum()), one), rest[close]
            waiting += rest[close].tolist()
            rest = rest[~close]
