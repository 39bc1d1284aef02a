"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest
    node of its component.

    Each round links a node's larger neighbours to its smallest one, then a
    node's smaller neighbours to the smallest of them.  Both steps keep the
    components and shorten all paths, so the rounds grow with the logarithm of
    the longest path.  Only counts and minima are gathered for a node, so one
    with many neighbours does no harm.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        links = stored(links, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            return links.select("node", F.col("low").alias("root")).union(links.select("low", "low")).distinct()
        before = state
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        links = small.select("node", "least").union(small.where("low != least").select("low", "least")).toDF("node", "low").distinct()
