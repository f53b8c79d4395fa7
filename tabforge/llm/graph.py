"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.store import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Edges
    end as stars around the smallest node after a logarithmic number of steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond").  Minima
    are combined before each shuffle and every step is written out.  Rows with
    a null end or equal ends are ignored.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = written(links.where("a <> b").select(high, low).distinct(), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != state:
        state = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.where("other > node").join(least, "node").select("other", F.least("node", "least")).distinct()
        down = larger.toDF("high", "low")
        down = written(down, "links")
        least = down.groupBy("high").agg(F.min("low").alias("least"))
        smaller = down.join(least, "high").where("low <> least").select("low", "least")
        edges = written(smaller.union(least).distinct().toDF("high", "low"), "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
