"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.saved import saved


def components(edges: DataFrame) -> DataFrame:
    """Map every vertex ``u`` to ``v``, the smallest vertex that it is connected to.

    ``edges`` has two columns ``u`` and ``v`` of one type; direction, repeats and loops do not
    matter.  Vertices that are the smallest of their component are not listed.  Works in rounds:
    each vertex first hands its larger neighbours, then its smaller ones, to the smallest vertex
    next to it, until every component is a star around its smallest vertex.
    """
    edges = saved(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = saved(smaller.select("e.*").where("u <> v").distinct())
