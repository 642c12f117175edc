"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm.windows import write_and_read


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for each vertex in ``edges`` (columns a and b).

    In each round every vertex joins its smallest neighbour, and the graph of what is left between
    the joined groups goes on. Its size at least halves, so few rounds are needed. Nulls are left out.
    """
    edges = write_and_read(edges.select("a", "b").where("a <> b").distinct(), "edges")
    found = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
        nearest = write_and_read(nearest, "nearest")
        if found is None:
            found = nearest
        else:
            further = nearest.select(F.col("id").alias("component"), F.col("component").alias("next"))
            found = found.join(further, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
            found = write_and_read(found, "components")
        to = lambda side: nearest.select(F.col("id").alias(side), F.col("component").alias(f"{side}_next"))
        edges = edges.join(to("a"), "a").join(to("b"), "b").where("a_next <> b_next").select(F.col("a_next").alias("a"), F.col("b_next").alias("b"))
        edges = write_and_read(edges.distinct(), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) if found is None else found
