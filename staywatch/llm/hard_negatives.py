"""Hard negatives for contrastive training, from exact inner products.

Vectors become integers.  A candidate is kept as its bits: for each bit of its
components and each group of eight dimensions one byte.  For each anchor and
group, the sums of all 256 subsets of the anchor's eight components are laid
out in a table, so that a candidate's byte looks up what its bits contribute.
The lookups of a bit are added, shifted to the bit's weight and added up: the
whole inner product, without rounding.

Anchors and rows meet in blocks of bounded size, spread evenly by identifier,
so that no label or vector that many rows share lands in one task.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Most anchors and rows, on average, that one task compares.
ANCHOR_BLOCK, ROW_BLOCK = 1 << 16, 1 << 18
#: Anchors whose tables fit a processor's cache, and rows scored with them at a time.
TABLES, STEP = 64, 2048


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """The best negatives of each anchor that are clearly worse than a positive.

    ``anchors`` is a condition on ``rows``.  An anchor's positives are the
    ``positives`` rows of its label with the highest scores.  The negatives of a
    positive are the ``negatives`` best rows of other labels that score from
    ``least_percent`` to ``most_percent`` of what the positive scores.  Equal
    scores go by identifier.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without identifier, label or vector, or with a null, infinite or
    undefined component take no part, nor do vectors whose scores could exceed
    64 bits.  Of rows with the same identifier one takes part.  Where vectors
    differ in length, the shorter counts as zero beyond its end.
    """
    packed = stored(_packed(rows, anchors, id_column, vector_column, label_column), "vectors")
    counts = packed.agg(F.count("*"), F.count_if("anchor")).first()
    chosen = packed.where("anchor").select(F.col("id").alias("anchor_id"), "label", "bits", "planes")
    id_type, pair = packed.schema["id"].dataType, ["anchor_id", "positive_id"]

    shape = chosen.select("anchor_id").schema.add("positive_id", id_type).add("positive_score", "long")
    found = _in_blocks(chosen, packed, counts, _positives_in(positives, [*shape.names]), shape)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    wanted = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted"))
    wanted = stored(chosen.join(wanted, "anchor_id"), "positives")

    shape = shape.add("negative_id", id_type).add("negative_score", "long")
    found = _in_blocks(wanted, packed, counts, _negatives_in(negatives, least_percent, most_percent, [*shape.names]), shape)
    best = Window.partitionBy(*pair).orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select(*pair, "rank", "negative_id", "positive_score", "negative_score")


# -- vectors as bits ---------------------------------------------------------------


def _packed(rows, anchors, id_column, vector_column, label_column) -> DataFrame:
    """One row per identifier: ``id``, ``label``, ``anchor``, ``bits`` per component and ``planes``."""
    plain = rows.select(
        F.col(id_column).alias("id"),
        F.col(label_column).alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).where("id is not null and label is not null and vector is not null")
    shape = plain.select("id", "label", "anchor").schema.add("bits", "integer").add("planes", "binary")

    def pack(batches):
        for batch in batches:
            values, whole = whole_numbers(batch.column(3))
            bits, planes = bit_planes(values)
            blobs = pa.array([row.tobytes() for row in planes], pa.binary())
            columns = [*batch.columns[:3], pa.array(np.full(len(values), bits, np.int32)), blobs]
            yield pa.RecordBatch.from_arrays(columns, shape.names).filter(pa.array(whole))

    kept = plain.mapInArrow(pack, shape).groupBy("id").agg(F.min(F.struct("label", "planes", "bits", "anchor")).alias("row"))
    return kept.select("id", "row.*")


def whole_numbers(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The scaled vectors as an integer matrix, and which of them can be scored."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), -(-int(max(lengths, default=0)) // 8) * 8 or 8))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        matrix = np.floor(SCALE * matrix)
    whole = (np.abs(matrix) <= isqrt((2**63 - 1) // matrix.shape[1])).all(1)
    matrix[~whole] = 0
    return matrix.astype(np.int64), whole


def bit_planes(values: np.ndarray) -> tuple[int, np.ndarray]:
    """How many bits the components need, sign included, and the bytes by row, bit and group of dimensions."""
    bits = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    planes = [np.packbits((values >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)]
    return bits, np.stack(planes, 1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors behind their bytes."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(bits.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("nbd,b->nd", bits, weights)


def _planes_of(table: pa.Table):
    """Row numbers and bytes of the rows packed alike."""
    bits, blobs = table["bits"].to_numpy(), table["planes"].to_pylist()
    sizes = np.fromiter(map(len, blobs), np.int64, len(blobs))
    for kind in np.unique(np.stack([bits, sizes]), axis=1).T:
        at = np.flatnonzero((bits == kind[0]) & (sizes == kind[1]))
        yield at, np.frombuffer(b"".join(blobs[i] for i in at), np.uint8).reshape(len(at), kind[0], -1)


# -- scores ------------------------------------------------------------------------


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of eight components: by group of dimensions, subset and anchor."""
    bound = int(np.abs(anchors).max(initial=0)) * anchors.shape[1]
    kind = np.int16 if bound < 1 << 15 else np.int32 if bound < 1 << 31 else np.int64
    groups = anchors.astype(kind).reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit : bit + 1]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of the anchors behind ``sums`` with packed rows; one line per anchor."""
    total = np.empty((sums.shape[2], len(planes)), np.int64)
    groups = min(len(sums), planes.shape[2])
    for start in range(0, len(planes), STEP):
        some = planes[start : start + STEP]
        score = np.zeros((len(some), sums.shape[2]), np.int64)
        for bit in range(planes.shape[1]):
            part = sums[0][some[:, bit, 0]]
            for group in range(1, groups):
                part += sums[group][some[:, bit, group]]
            weighted = part.astype(np.int64) << bit
            score += -weighted if bit == planes.shape[1] - 1 else weighted
        total[:, start : start + STEP] = score.T
    return total


def _best(score: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, best first; equal ones in their order."""
    if len(score) > count:
        least = np.partition(score, len(score) - count)[len(score) - count]
        places = np.flatnonzero(score >= least)
    else:
        places = np.arange(len(score))
    return places[np.argsort(-score[places], kind="stable")[:count]]


# -- blocks ------------------------------------------------------------------------


def _in_blocks(anchors: DataFrame, rows: DataFrame, counts, find, shape) -> DataFrame:
    """Apply ``find`` to every block of anchors with every block of rows."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down, across = max(parts, -(-counts[0] // ROW_BLOCK)), max(1, -(-counts[1] // ANCHOR_BLOCK))
    block = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.withColumn("across", block("anchor_id", across)).withColumn("down", every(down))
    right = rows.drop("anchor").withColumn("down", block("id", down)).withColumn("across", every(across))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(find, shape)


def _table(names, columns, like: pa.Table, right: pa.Table) -> pa.Table:
    """Columns of row numbers become identifiers: of ``like`` for the first, else of ``right``."""
    ids = {"anchor_id": like["anchor_id"], "negative_id": right["id"]}
    ids |= {} if "negative_id" in names else {"positive_id": right["id"]}
    return pa.table([ids[n].take(pa.array(c, pa.int64())) if n in ids else c for n, c in zip(names, columns)], list(names))


def _positives_in(count: int, names: list[str]):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("id", "ascending")])
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        anchor_labels, anchor_ids = anchors["label"].to_numpy(), anchors["anchor_id"].to_numpy()
        packed, found = list(_planes_of(rows)), [[], [], []]
        for at, planes in _planes_of(anchors):
            at, vectors = at[order := np.argsort(anchor_labels[at], kind="stable")], from_planes(planes)[order]
            edges = np.flatnonzero(anchor_labels[at][1:] != anchor_labels[at][:-1]) + 1
            for own, of_label in zip(np.split(at, edges), np.split(vectors, edges)):
                if not len(own):
                    continue
                first, last = (np.searchsorted(labels, anchor_labels[own[0]], side) for side in ("left", "right"))
                for start in range(0, len(own), TABLES):
                    score = _all_scores(of_label[start : start + TABLES], packed, first, last)
                    for anchor, line in zip(own[start : start + TABLES], score):
                        best = _best(line, count + 1)
                        best = best[ids[first + best] != anchor_ids[anchor]][:count]
                        found[0].append(np.full(len(best), anchor))
                        found[1].append(first + best)
                        found[2].append(line[best])
        return _table(names, [np.concatenate([*c, np.empty(0, np.int64)]) for c in found], anchors, rows)

    return find


def _all_scores(vectors: np.ndarray, packed, first: int, last: int) -> np.ndarray:
    """Scores of the rows from ``first`` to before ``last``, whatever way they are packed."""
    sums = subset_sums(vectors)
    total = np.zeros((len(vectors), last - first), np.int64)
    for at, planes in packed:
        low, high = np.searchsorted(at, [first, last])
        total[:, at[low:high] - first] = scores(sums, planes[low:high])
    return total


def _negatives_in(count: int, least_percent: int, most_percent: int, names: list[str]):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending")])
        labels, anchor_labels, wanted = rows["label"].to_numpy(), anchors["label"].to_numpy(), anchors["wanted"].to_pylist()
        packed, found = list(_planes_of(rows)), []
        for at, planes in _planes_of(anchors):
            vectors = from_planes(planes)
            for start in range(0, len(at), TABLES):
                score = _all_scores(vectors[start : start + TABLES], packed, 0, len(labels))
                for anchor, line in zip(at[start : start + TABLES], score):
                    bounds = [
                        (p["positive_id"], s, -(-least_percent * s // 100), most_percent * s // 100)
                        for p in wanted[anchor]
                        if (s := p["positive_score"]) >= 0
                    ]
                    if not bounds:
                        continue
                    near = (line >= min(b[2] for b in bounds)) & (line <= max(b[3] for b in bounds))
                    near = np.flatnonzero(near & (labels != anchor_labels[anchor]))
                    near = near[np.argsort(-line[near], kind="stable")]
                    for positive, own, least, most in bounds:
                        first = np.searchsorted(-line[near], -most)
                        for place in near[first : first + count]:
                            if line[place] >= least:
                                found.append((anchor, positive, own, place, line[place]))
        columns = [list(c) for c in zip(*found)] or [[]] * 5
        columns[1] = pa.array(columns[1], rows["id"].type)
        columns[2], columns[4] = (pa.array(columns[i], pa.int64()) for i in (2, 4))
        return _table(names, columns, anchors, rows)

    return find
