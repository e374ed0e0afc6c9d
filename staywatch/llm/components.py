"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns, one node each; their order does not matter.
    Returns ``node, root`` for every node that has a link to another one.

    Each round hangs the larger neighbours of every node on the smallest node
    of its neighbourhood, then does the same with the smaller neighbours, so
    that chains shrink by half and end as stars.  A node with very many links
    only costs a partial minimum and a join that can be split, as the minima are
    stored before it.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("root").alias("node"), "root").distinct()
            return edges.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    near = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = stored(near.groupBy("node").agg(F.min("root").alias("least")), "least")
    return (
        near.where("root > node")
        .join(least, "node")
        .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = stored(edges.groupBy("node").agg(F.min("root").alias("least")), "least")
    moved = edges.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
