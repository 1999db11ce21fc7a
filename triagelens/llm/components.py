"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelens.llm.batches import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours, or the node and its smaller ones, to the smallest of them."""
    if larger_only:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    tied = around.join(smallest, "a")
    if larger_only:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", F.col("root").alias("b"))
        )
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for nodes of ``edges`` (``a``, ``b``).

    Each pass is stored, so a lost executor costs one pass at most.  Smallest
    nodes themselves are not listed.
    """
    current = stored(edges.select("a", "b").where("a <> b").distinct(), "components")
    before = None
    while True:
        size = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = size
        current = stored(_to_smallest(_to_smallest(current, True), False), "components")
