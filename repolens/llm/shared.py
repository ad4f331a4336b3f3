"""Steps that several corpus operators share."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, functions as F


def saved(df: DataFrame) -> DataFrame:
    """Store a DataFrame in the cluster's checkpoint folder and cut its lineage.

    The folder is the one that ``spark.checkpoint.dir`` names; only a session without one, such as a
    local test, gets a new temporary folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            df.sparkSession.conf.get("spark.checkpoint.dir", None)
            or os.path.join(tempfile.mkdtemp(prefix="corpus-"), "checkpoints")
        )
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (id, component) per linked id.

    ``component`` is the smallest id that links reach. Each round points every neighbour of an id
    at the smallest id next to it, first towards larger ids and then towards smaller ones; links
    never grow in number, and rounds grow with the logarithm of the longest chain. Ids with very
    many links are reduced with map-side minima and joins that adaptive execution can split.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    state = None
    while state != (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(lowest.filter("low < a").select("a", "low")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(lowest.select("a", "low")).distinct())
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
