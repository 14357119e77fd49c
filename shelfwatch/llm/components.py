"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``: bigint ids) the smallest id it can reach.

    Alternating star contraction: larger neighbours, then smaller ones, are linked anew to the
    smallest neighbour, until each component is a star around its smallest node.  That takes a
    number of passes that grows with the logarithm of the longest chain.  Each pass is stored in
    ``spark.checkpoint.dir``, so a lost executor repeats one pass and not all.

    Returns ``node``, ``component``, one row per node.  Links with a null end and links of a node
    to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a <> b").distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours of every node go to the smallest neighbour ...
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... and then the smaller ones and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("least", F.explode(F.array("a", "b")).alias("node"))
        links = small.where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
