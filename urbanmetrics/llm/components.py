"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmetrics.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for links with the long columns ``a`` and ``b``.

    The root is the smallest node of the component.  Large-star and small-star
    steps alternate until the links stop changing: each step joins neighbours
    to the smallest one known, so long chains shrink by a factor each time.
    Nodes without links don't appear; an empty table gives an empty result.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("hub"), F.least("a", "low").alias("low"))
        lowest = materialise(lowest, "components-low")
        moved = both.join(lowest, both.a == lowest.hub)
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                lowest.select(F.col("hub").alias("a"), F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialise(edges, "components")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or not found[0]:
            break
        mark = tuple(found)
        edges = materialise(star(star(edges, True), False), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
