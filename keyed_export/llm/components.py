"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_export.session import RunFolder


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Each round hooks every node's neighbours to the smallest node it knows.
    The number of rounds grows with the logarithm of the longest path.  Rounds
    aggregate and join by node, so a node with very many links is combined
    before the shuffle and never gathered, and each is written to the shared
    folder, which cuts the lineage.
    """
    spark = links.sparkSession
    run = RunFolder(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(run.path(f"round-{step}"))
        edges = spark.read.parquet(run.path(f"round-{step}"))
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before, step = state, step + 1
        # Large star: hook every larger neighbour to the smallest node around.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hooked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Small star: hook every node, and those below it, to the smallest of them.
        hooked = hooked.distinct()
        lowest = hooked.groupBy("a").agg(F.min("b").alias("least"))
        below = hooked.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = below.union(lowest).distinct()
