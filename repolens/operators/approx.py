"""Approximate statistics for very large catalogues.

Each uses a mergeable sketch that Spark combines map-side, so the shuffle
carries one small sketch per task and group instead of the values:
``percentile_approx`` (a Greenwald-Khanna summary) for quantiles,
HyperLogLog++ for distinct counts.  Topic frequencies are counted exactly
with a map-side combine, which costs no more than a sketch here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.marts import topic_occurrences

# percentile_approx accuracy: relative rank error is 1 / accuracy.
CAPS_ACCURACY = 10_000
MEDIAN_ACCURACY = 1_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_score_caps(cleaned_with_topics: DataFrame) -> DataFrame:
    """Approximate 99th-percentile caps of stars and forks, exact topic maximum (1 if 0)."""
    agg = cleaned_with_topics.agg(
        F.percentile_approx("stars", 0.99, CAPS_ACCURACY).alias("p99_stars"),
        F.percentile_approx("forks", 0.99, CAPS_ACCURACY).alias("p99_forks"),
        F.max("topics_count").alias("__mt"),
    )
    return agg.select(
        F.col("p99_stars").cast("bigint").alias("p99_stars"),
        F.col("p99_forks").cast("bigint").alias("p99_forks"),
        F.when(F.col("__mt") == 0, F.lit(1)).otherwise(F.col("__mt")).cast("int").alias("max_topics"),
    )


def approx_language_medians(df: DataFrame) -> DataFrame:
    """Exact repository counts and approximate median stars per language."""
    return (df.groupBy("language")
              .agg(F.count(F.lit(1)).alias("nb_repos"),
                   F.percentile_approx("stars", 0.5, MEDIAN_ACCURACY).cast("bigint").alias("approx_median_stars")))


def approx_distinct_counts(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Approximate distinct raw full names and owners, and distinct processed topics and languages."""
    raw_part = raw.agg(
        F.approx_count_distinct("full_name", DISTINCT_RSD).alias("approx_full_names"),
        F.approx_count_distinct("owner_login", DISTINCT_RSD).alias("approx_owners"),
    )
    topics = topic_occurrences(processed).agg(
        F.approx_count_distinct("topic", DISTINCT_RSD).alias("approx_topics"))
    langs = processed.agg(F.approx_count_distinct("language", DISTINCT_RSD).alias("approx_languages"))
    spark = raw.sparkSession
    return spark.range(1).select(
        raw_part.select("approx_full_names").scalar().alias("approx_full_names"),
        raw_part.select("approx_owners").scalar().alias("approx_owners"),
        topics.select("approx_topics").scalar().alias("approx_topics"),
        langs.select("approx_languages").scalar().alias("approx_languages"),
    )


def approx_top_topics(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent topics with their occurrence counts.

    Topic counts are combined map-side (one partial row per task and
    distinct topic) and cut with a distributed top-k, so the frequencies
    are exact, which is within any error bound a sketch would give, and
    the shuffle grows with the number of distinct topics, not with the
    number of occurrences.  Ties at the cut go to the smaller topic text.
    """
    counts = topic_occurrences(df).groupBy("topic").agg(F.count(F.lit(1)).alias("approx_frequency"))
    top = counts.orderBy(F.desc("approx_frequency"), "topic").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("approx_frequency"), "topic")).cast("int")
    return top.withColumn("rank", rank).select("rank", "topic", "approx_frequency")
