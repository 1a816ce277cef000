"""Connected components of a large graph with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` has two BIGINT columns ``a`` and ``b``; order, repeats and loops
    do not matter. Each step connects every node's larger neighbours, then its
    smaller ones, to the smallest neighbour, until each component is a star
    around its smallest node; the steps grow with the logarithm of the longest
    path. Only narrow link rows are shuffled, and every step is written to the
    shared folder, so a lost executor never repeats earlier steps.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = stored(small.select("e.u", "e.v").where("u <> v").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksums of the links; equal states mean that a step changed nothing."""
    hashed = edges.select(F.xxhash64("u", "v").alias("h"))
    return tuple(hashed.agg(F.count("h"), F.sum(F.shiftright("h", 20)), F.bit_xor("h")).first())
