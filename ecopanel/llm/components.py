"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a and b, long) with its component.

    Returns node and component, the smallest node that can be reached from it.  Alternating
    star contraction: links are turned towards the smallest neighbour until each component
    is a star around its smallest node.  A step keeps at most as many links as it got and
    the number of steps grows with the logarithm of the longest path; minima are
    pre-aggregated, and each step's links are written before the next reads them.
    """

    def turned(pairs: DataFrame, wanted) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u").filter(wanted)

    pairs = written(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter("u <> v")
        .distinct(),
        "links",
    )
    mark = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = turned(both, "v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(
                F.array(
                    F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                    F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                )
            ).alias("p")
        )
        pairs = written(small.select("p.u", "p.v").filter("u <> v").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
