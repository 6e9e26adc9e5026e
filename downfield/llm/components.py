"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.frames import written


def _to_lowest(links: DataFrame, path: str) -> DataFrame:
    """Each `u` with the smallest of its `v`, written so that the join with it can be split."""
    return written(links.groupBy("u").agg(F.min("v").alias("low")), path)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """`node, component` for every id in `links` (`a`, `b`); the component is its smallest id.

    Two steps alternate until nothing changes: every node hands its larger neighbours to the
    smallest id it knows, then its smaller ones. The graph ends as stars around the smallest
    ids, after a number of passes that grows with the logarithm of the graph. Each pass is
    written under `folder`, so a lost executor repeats one pass at most. Links with a null end
    or from a node to itself are ignored.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u > v").distinct(), f"{folder}/links")
    seen, step = None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen, step = state, step + 1
        both = edges.union(edges.select("v", "u"))
        low = _to_lowest(both, f"{folder}/low-{step}-a")
        spread = (both.join(low, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        spread = written(spread, f"{folder}/spread-{step}")
        low = _to_lowest(spread, f"{folder}/low-{step}-b")
        met = spread.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(met.union(low).distinct(), f"{folder}/links-{step}")
