"""Profiling queries and chart data over the processed table.

These return the small tables behind a profile printout or a chart; only
the aggregated result ever leaves the cluster.  Nothing here is rounded
unless stated, because rounding belongs to the display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import rnd
from repolens.operators.marts import mart_activity_by_domain, mart_top_repos, topic_frequency
from repolens.operators.metrics import FEATURE_SCALE, share_pct
from repolens.functions import exact_mean
from repolens.schema import STAR_TIER_LABELS

HISTOGRAM_BINS = 50
TREND_SINCE = 2010
HEATMAP_LANGUAGES = 8


def overview(df: DataFrame) -> DataFrame:
    """One row: row count, sorted distinct domains, language count, star and creation-year ranges."""
    return df.agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.sort_array(F.collect_set("domain")).alias("domains"),
        F.count_distinct("language").alias("nb_languages"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.min("created_year").alias("min_created_year"),
        F.max("created_year").alias("max_created_year"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, listing only columns that have some (one pass, then unpivot)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (counts.unpivot([], df.columns, "column_name", "null_count")
                  .filter(F.col("null_count") > 0))


def stars_by_domain(df: DataFrame) -> DataFrame:
    """Total stars per domain, also in millions, smallest first."""
    return (df.groupBy("domain").agg(F.sum("stars").alias("total_stars"))
              .withColumn("stars_millions", F.col("total_stars") / F.lit(1e6))
              .orderBy("total_stars", "domain"))


def yearly_trend(df: DataFrame, since: int = TREND_SINCE) -> DataFrame:
    """Repositories created and their mean stars per creation year from ``since`` on."""
    return (df.filter(F.col("created_year") >= since)
              .groupBy("created_year")
              .agg(F.count(F.lit(1)).alias("nb_repos"), F.avg("stars").alias("avg_stars"))
              .orderBy("created_year"))


def histogram(df: DataFrame, value, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest value.

    Bins are left-closed, the last one closed at both ends; empty bins are
    kept; when all values are equal the range is widened by 0.5 each side.
    The range comes from scalar subqueries (one value each), the counts from
    a grouped count, and the bin list from ``spark.range``.
    """
    vals = df.select(value.cast("double").alias("v"))
    stats = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count("v").alias("n"))
    stats = stats.filter(F.col("n") > 0).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    # Multiplied before it is divided, a value on an edge falls into the bin that starts there.
    idx = F.least(F.floor((F.col("v") - lo) * F.lit(float(bins)) / (hi - lo)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("nb_repos"))
    spark = df.sparkSession
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
                 .filter(lo.isNotNull()))
    return (grid.join(counts, "bin", "left")
                .select("bin",
                        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
                        (lo + F.col("bin") * width).alias("bin_end"),
                        F.coalesce("nb_repos", F.lit(0).cast("bigint")).alias("nb_repos"))
                .orderBy("bin"))


def stars_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Star counts in equal-width bins."""
    return histogram(df, F.col("stars"), bins)


def log_stars_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in equal-width bins of ln(1 + stars)."""
    return histogram(df, F.log(F.lit(1.0) + F.col("stars").cast("double")), bins)


def top_languages(df: DataFrame, k: int = 15, exclude: tuple[str, ...] = ("Unknown",)) -> DataFrame:
    """The ``k`` most frequent languages, leaving out ``exclude``; ties at the cut by name."""
    src = df.filter(~F.col("language").isin(list(exclude))) if exclude else df
    return (src.groupBy("language").agg(F.count(F.lit(1)).alias("nb_repos"))
               .orderBy(F.desc("nb_repos"), "language").limit(k))


def top_language_heatmap(df: DataFrame, k: int = HEATMAP_LANGUAGES) -> DataFrame:
    """Stars in thousands per domain for the ``k`` most frequent known languages, 0 when empty.

    The top languages (at most ``k`` rows, so a bounded broadcast) each get
    a slot number.  Sums per (domain, language) are aggregated first; the
    per-domain slot sums then come from one conditional aggregate over that
    small table, and ``posexplode`` turns the slots back into rows, which
    yields the full domain-by-language grid without a cross join.
    """
    top = (df.filter(F.col("language") != "Unknown")
             .groupBy("language").agg(F.count(F.lit(1)).alias("nb"))
             .orderBy(F.desc("nb"), "language").limit(k)
             .withColumn("slot", F.row_number().over(Window.orderBy(F.desc("nb"), "language")) - 1)
             .select("language", "slot"))
    pairs = df.groupBy("domain", "language").agg(F.sum("stars").alias("__stars"))
    sel = pairs.join(F.broadcast(top), "language", "inner")
    slots = [F.coalesce(F.sum(F.when(F.col("slot") == i, F.col("__stars"))), F.lit(0).cast("bigint"))
             for i in range(k)]
    wide = sel.groupBy("domain").agg(F.array(*slots).alias("sums"))
    long = wide.select("domain", F.posexplode("sums").alias("slot", "total"))
    return (long.join(F.broadcast(top), "slot", "inner")
                .select("domain", "language",
                        (F.col("total").cast("double") / F.lit(1000.0)).alias("stars_thousands")))


def owner_split(df: DataFrame) -> DataFrame:
    """Per non-NULL owner type: count, percent of typed rows, mean stars."""
    agg = (df.filter(F.col("owner_type").isNotNull())
             .groupBy("owner_type")
             .agg(F.count(F.lit(1)).alias("nb_repos"), F.avg("stars").alias("avg_stars")))
    grand = F.sum("nb_repos").over(Window.partitionBy())
    return (agg.withColumn("pct_repos", F.col("nb_repos") * F.lit(100.0) / grand)
               .select("owner_type", "nb_repos", "pct_repos", "avg_stars")
               .orderBy("owner_type"))


def tier_counts(df: DataFrame) -> DataFrame:
    """Count per star tier in tier order, 0 for empty tiers; always five rows."""
    spark = df.sparkSession
    labels = spark.createDataFrame(list(enumerate(STAR_TIER_LABELS, start=1)),
                                   "tier_order int, star_tier string")
    counts = (df.filter(F.col("star_tier").isNotNull())
                .groupBy("star_tier").agg(F.count(F.lit(1)).alias("nb_repos")))
    return (labels.join(counts, "star_tier", "left")
                  .select("tier_order", "star_tier",
                          F.coalesce("nb_repos", F.lit(0).cast("bigint")).alias("nb_repos"))
                  .orderBy("tier_order"))


def activity_rates(df: DataFrame) -> DataFrame:
    """Percent active and percent stale per domain, most active first (unrounded)."""
    return (df.groupBy("domain")
              .agg(share_pct(F.col("is_active")).alias("pct_active"),
                   share_pct(F.col("is_stale")).alias("pct_stale"))
              .orderBy(F.desc("pct_active"), "domain"))


def activity_breakdown(df: DataFrame) -> DataFrame:
    """Active, stale and in-between percentages per domain from the rounded activity mart."""
    m = mart_activity_by_domain(df)
    between = rnd(F.greatest(F.lit(0.0), F.lit(100.0) - F.col("pct_active") - F.col("pct_stale")), 1)
    return (m.select("domain", "pct_active", "pct_stale", between.alias("pct_between"))
             .orderBy(F.desc("pct_active"), "domain"))


def headline_rates(df: DataFrame) -> DataFrame:
    """One row: percent active, stale and organisation-owned; mean stars, fork ratio and age."""
    return df.agg(
        share_pct(F.col("is_active")).alias("pct_active"),
        share_pct(F.col("is_stale")).alias("pct_stale"),
        share_pct(F.col("is_org")).alias("pct_org"),
        F.avg("stars").alias("avg_stars"),
        exact_mean(F.col("fork_ratio"), FEATURE_SCALE["fork_ratio"]).alias("avg_fork_ratio"),
        exact_mean(F.col("age_years"), FEATURE_SCALE["age_years"]).alias("avg_age_years"),
    )


def top_topics(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent topics for the topics chart."""
    return topic_frequency(df, k, "count").select("rank", "topic", "count").orderBy("rank")


def leaders(df: DataFrame) -> DataFrame:
    """One row: most-starred repository (earliest on a tie), domain with most stars
    (first by name on a tie), most frequent language other than Unknown."""
    top_repo = df.agg(F.min_by(F.struct("full_name", "stars"),
                               F.struct((-F.col("stars")).alias("s"), F.col("src_row").alias("r"))).alias("t"))
    by_domain = df.groupBy("domain").agg(F.sum("stars").alias("total"))
    top_domain = by_domain.agg(F.min_by("domain", F.struct((-F.col("total")).alias("t"), F.col("domain").alias("d"))).alias("d"))
    by_lang = df.filter(F.col("language") != "Unknown").groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    top_lang = by_lang.agg(F.min_by("language", F.struct((-F.col("n")).alias("n"), F.col("language").alias("l"))).alias("l"))
    spark = df.sparkSession
    return spark.range(1).select(
        top_repo.select("t.full_name").scalar().alias("top_repo"),
        top_repo.select("t.stars").scalar().alias("top_repo_stars"),
        top_domain.select("d").scalar().alias("top_domain"),
        top_lang.select("l").scalar().alias("top_language"),
    )


def domain_leaderboard(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` domains with most stars, with activity percentages, ordered by mean stars."""
    act = mart_activity_by_domain(df).select("domain", "pct_active", "pct_stale")
    top = (df.groupBy("domain")
             .agg(F.sum("stars").alias("total_stars"), F.avg("stars").alias("avg_stars"))
             .orderBy(F.desc("total_stars"), "domain").limit(k))
    return (top.join(act, "domain", "left")
               .select("domain", "total_stars", "avg_stars", "pct_active", "pct_stale")
               .orderBy(F.desc("avg_stars"), "domain"))


def repo_leaderboard(df: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` repositories with display fields: share of the maximum, short label,
    score band, activity word and domain group."""
    top = mart_top_repos(df, k)
    max_stars = df.agg(F.max("stars")).scalar()
    # NULL when no repository has a star.  Whole percent of the maximum, halves up, on integers: floor((200 s + m) / 2m).
    pct = F.floor(F.try_divide(F.col("stars") * F.lit(200) + max_stars, max_stars * F.lit(2))).cast("int")
    # Nearest tenth of a thousand, halves up, computed on integers to stay exact.
    tenths = F.floor((F.col("stars") + F.lit(50)) / F.lit(100)).cast("bigint")
    label = F.when(F.col("stars") < 1000, F.col("stars").cast("string")).otherwise(
        F.format_string("%d.%dK", (tenths / 10).cast("bigint"), tenths % 10))
    s = F.col("popularity_score")
    band = F.when(s >= 90, "high").when(s >= 70, "medium").otherwise("low")
    d = F.col("domain")
    group = (F.when(d == "Python", "python")
              .when(d.contains("Machine") | d.contains("Deep"), "ml")
              .when(d.isin("Go", "Rust"), "go_rust")
              .otherwise("other"))
    return top.select(
        "rank", "full_name", "domain", "language", "stars", "popularity_score",
        pct.alias("pct_of_max"), label.alias("stars_label"), band.alias("score_band"),
        F.when(F.col("is_active"), "active").otherwise("inactive").alias("activity"),
        group.alias("domain_group"),
    ).orderBy("rank")


def domain_language_long(df: DataFrame) -> DataFrame:
    """Summed stars for every domain and every language of the table, 0 for absent pairs.

    Every combination is part of the result, so the distinct domains are paired
    with the distinct languages and the sparse sums of existing pairs joined on.
    """
    sums = df.groupBy("domain", "language").agg(F.sum("stars").alias("total_stars"))
    languages = df.select("language").where(F.col("language").isNotNull()).distinct()
    grid = df.select("domain").distinct().crossJoin(languages)
    return (grid.join(sums, ["domain", "language"], "left")
                .select("domain", "language",
                        F.coalesce("total_stars", F.lit(0).cast("bigint")).alias("total_stars")))
