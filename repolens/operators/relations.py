"""What repositories have in common: topics that occur together, domains that list the same ones.

Pairs are formed within each repository's own short list and counted per pair, so that Spark adds up
counts before the shuffle and a frequent topic or domain is spread over all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions import element_pairs, null_if_missing, strip_unicode
from repolens.operators.cleaning import clean_listing

SALTS = 16  # parts over which the pairs of one topic are spread when they meet its count


def topic_pairs(processed: DataFrame) -> DataFrame:
    """Each two topics that a repository has together, with how often, and how much more than by chance.

    ``lift`` is 1 when the topics are independent. Repeats within a list count once.
    """
    topics = F.array_distinct("topics_list")
    pairs = (
        processed.select(F.explode(element_pairs(topics, "topic_a", "topic_b")).alias("pair"))
        .groupBy("pair.topic_a", "pair.topic_b")
        .agg(F.count(F.lit(1)).alias("nb_repos"))
    )
    counts = processed.select(F.explode(topics).alias("topic")).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    for side, other in (("a", "b"), ("b", "a")):
        salted = pairs.withColumn("salt", F.pmod(F.xxhash64(f"topic_{other}"), F.lit(SALTS)).cast("int"))
        named = counts.withColumnsRenamed({"topic": f"topic_{side}", "n": f"nb_{side}"})
        pairs = salted.join(named, [f"topic_{side}", "salt"]).drop("salt")
    total = processed.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("nb_repos") * total / (F.col("nb_a").cast("double") * F.col("nb_b"))
    return pairs.select("topic_a", "topic_b", "nb_repos", "nb_a", "nb_b", lift.alias("lift"))


def domain_overlap(raw: DataFrame) -> DataFrame:
    """Each two domains that list the same repositories, and which of them the first-row rule credits.

    All delivered rows count, repeats and invalid ones included. ``credited_a`` and ``credited_b`` count
    the shared repositories whose cleaned row has that domain; the others went to a third domain or were
    dropped, and add no stars.
    """
    listed = raw.select(null_if_missing(F.col("full_name")).alias("full_name"), strip_unicode(null_if_missing(F.col("domain"))).alias("domain"))
    shared = (
        listed.dropna()
        .distinct()  # first within each task, so that a repository listed over and over costs few rows
        .groupBy("full_name")
        .agg(F.collect_set("domain").alias("domains"))
        .filter(F.size("domains") > 1)
    )
    credited = clean_listing(raw).select("full_name", F.col("domain").alias("credited"), "stars")
    pairs = shared.join(credited, "full_name", "left").select("credited", "stars", F.explode(element_pairs("domains")).alias("pair"))
    return pairs.groupBy(F.col("pair.a").alias("domain_a"), F.col("pair.b").alias("domain_b")).agg(
        F.count(F.lit(1)).alias("nb_shared"),
        F.count_if(F.col("credited") == F.col("pair.a")).alias("credited_a"),
        F.count_if(F.col("credited") == F.col("pair.b")).alias("credited_b"),
        F.coalesce(F.sum("stars"), F.lit(0)).cast("bigint").alias("shared_stars"),
    )
