"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import cut_lineage


def _toward_least(edges: DataFrame, from_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and the node itself.

    ``from_larger``: a node re-links its larger neighbours, else its smaller ones and itself.
    """
    if from_larger:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            edges.select(F.col("b"), F.col("a")))
    else:
        around = edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    if from_larger:
        moved = moved.where("near > node").select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("near").alias("b")).union(
            least.select(F.col("least"), F.col("node")))
    return moved.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` (the least node reachable) for every node with a link, roots included.

    ``edges`` has the columns ``a`` and ``b``; order, repeats and self-links don't matter.
    The number of passes grows with the logarithm of the longest chain.  Each pass is
    written to the shared checkpoint folder, so a lost executor costs one pass at most.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = cut_lineage(_toward_least(_toward_least(edges, from_larger=True), from_larger=False))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        edges.select("a", "a").distinct())
