"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for all
    ids in ``links`` (``a``, ``b``) that aren't themselves the smallest.

    Each round hangs the neighbours of every id below the smallest of them,
    first the larger ones and then the smaller ones, until only stars are left.
    That takes few rounds even for long chains, and the number of links never
    grows.  Each round is stored, so that it isn't computed again.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "component-links")
    state = None
    while True:
        print_of = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if print_of == state or not print_of[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = print_of
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        # A link whose smaller end moved leaves its larger end linked as well.
        edges = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(),
                       "component-links")
