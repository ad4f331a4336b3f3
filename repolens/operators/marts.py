"""Published tables: staging, two intermediate tables and thirteen marts.

All of them read the processed table only, never each other.  Groupings
drop NULL keys where a report would (owner type, star tier, creation
quarter, default branch).  Every ordered output ends its sort with the group
key so that ties are deterministic; top-k cuts use ``orderBy().limit()``,
which Spark runs as a distributed ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import round_ratio
from repolens.operators.metrics import mean_rounded, nb_repos, share_rounded, total, with_median
from repolens.schema import STAGING_COLUMNS

# Limits of the top-k marts.
LICENSE_TOP = 20
TOP_REPOS = 200
TOPICS_TOP = 100
BRANCH_TOP = 10


def stg_repos(processed: DataFrame) -> DataFrame:
    """Staging table: the processed table without free text, raw topics, topic list and lineage."""
    return processed.select(*STAGING_COLUMNS)


def int_language_stats(df: DataFrame) -> DataFrame:
    """Per language: counts, sums, mean and median stars, mean ratios, age, activity, topics, score."""
    agg = (df.groupBy("language")
             .agg(nb_repos().alias("nb_repos"),
                  total("stars").alias("total_stars"),
                  total("forks").alias("total_forks"),
                  mean_rounded("stars", 2).alias("avg_stars"),
                  mean_rounded("fork_ratio", 2).alias("avg_fork_ratio"),
                  mean_rounded("age_years", 2).alias("avg_age_years"),
                  share_rounded("is_active", 2).alias("pct_active"),
                  mean_rounded("topics_count", 2).alias("avg_topics"),
                  mean_rounded("popularity_score", 2).alias("avg_score")))
    return (with_median(agg, df, ["language"], "stars", "median_stars", 2)
            .select("language", "nb_repos", "total_stars", "total_forks", "avg_stars", "median_stars",
                    "avg_fork_ratio", "avg_age_years", "pct_active", "avg_topics", "avg_score")
            .orderBy(F.desc("total_stars"), "language"))


def int_domain_language(df: DataFrame) -> DataFrame:
    """Per (domain, language) pair that occurs: repository count and mean stars (1 decimal)."""
    return (df.groupBy("domain", "language")
              .agg(nb_repos().alias("nb_repos"), mean_rounded("stars", 1).alias("avg_stars"))
              .orderBy("domain", F.desc("nb_repos"), "language"))


def mart_kpis(df: DataFrame) -> DataFrame:
    """One row of headline figures; with no rows, counts and sums are 0 and the rest NULL."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_repos"),
        total("stars").alias("total_stars"),
        total("forks").alias("total_forks"),
        mean_rounded("stars", 0).alias("avg_stars"),
        F.max("stars").alias("max_stars"),
        mean_rounded("age_years", 1).alias("avg_age_years"),
        share_rounded("is_active", 1, 100).alias("pct_active_repos"),
        share_rounded("is_org", 1, 100).alias("pct_org_repos"),
        share_rounded("has_license", 1, 100).alias("pct_with_license"),
        mean_rounded("fork_ratio", 4).alias("avg_fork_ratio"),
        total("open_issues").alias("total_open_issues"),
        F.count_distinct("language").alias("unique_languages"),
        F.count_distinct("domain").alias("unique_domains"),
        mean_rounded("popularity_score", 1).alias("avg_popularity_score"),
    )
    return with_median(agg, df, [], "stars", "median_stars", 0).select(
        "total_repos", "total_stars", "total_forks", "avg_stars", "median_stars", "max_stars", "avg_age_years",
        "pct_active_repos", "pct_org_repos", "pct_with_license", "avg_fork_ratio", "total_open_issues",
        "unique_languages", "unique_domains", "avg_popularity_score")


def share_of_total(df: DataFrame, col: str, digits: int = 2) -> DataFrame:
    """Each row's ``col`` as a percentage of the column total, rounded half to even.

    Meant for aggregated tables only: the total is an unpartitioned window.
    """
    grand = F.sum(col).over(Window.partitionBy())
    return df.withColumn(f"__{col}_total", grand).withColumn(
        "__share", round_ratio(F.col(col) * F.lit(100), F.col(f"__{col}_total"), digits)
    ).drop(f"__{col}_total")


def mart_domain(df: DataFrame) -> DataFrame:
    """Per domain: counts, sums, means, activity, score, topics, org share and share of all stars."""
    agg = (df.groupBy("domain")
             .agg(nb_repos().alias("nb_repos"),
                  total("stars").alias("total_stars"),
                  total("forks").alias("total_forks"),
                  mean_rounded("stars", 2).alias("avg_stars"),
                  F.max("stars").alias("max_stars"),
                  mean_rounded("age_years", 2).alias("avg_age_years"),
                  share_rounded("is_active", 2).alias("pct_active"),
                  mean_rounded("popularity_score", 2).alias("avg_score"),
                  mean_rounded("topics_count", 2).alias("avg_topics"),
                  share_rounded("is_org", 2).alias("pct_org")))
    return (share_of_total(agg, "total_stars")
            .withColumnRenamed("__share", "stars_share_pct")
            .orderBy(F.desc("total_stars"), "domain"))


def mart_language(df: DataFrame) -> DataFrame:
    """Per language (Unknown and empty text included): counts, stars, median, forks, ratio, activity, score."""
    agg = (df.groupBy("language")
             .agg(nb_repos().alias("nb_repos"),
                  total("stars").alias("total_stars"),
                  mean_rounded("stars", 2).alias("avg_stars"),
                  mean_rounded("forks", 2).alias("avg_forks"),
                  mean_rounded("fork_ratio", 2).alias("avg_fork_ratio"),
                  share_rounded("is_active", 2).alias("pct_active"),
                  mean_rounded("popularity_score", 2).alias("avg_score")))
    return (with_median(agg, df, ["language"], "stars", "median_stars", 2)
            .select("language", "nb_repos", "total_stars", "avg_stars", "median_stars", "avg_forks",
                    "avg_fork_ratio", "pct_active", "avg_score")
            .orderBy(F.desc("nb_repos"), "language"))


def mart_owner_type(df: DataFrame) -> DataFrame:
    """Per non-NULL owner type: counts, stars, score, activity and licence share."""
    return (df.filter(F.col("owner_type").isNotNull())
              .groupBy("owner_type")
              .agg(nb_repos().alias("nb_repos"),
                   total("stars").alias("total_stars"),
                   mean_rounded("stars", 2).alias("avg_stars"),
                   mean_rounded("popularity_score", 2).alias("avg_score"),
                   share_rounded("is_active", 2).alias("pct_active"),
                   share_rounded("has_license", 2).alias("pct_licensed"))
              .orderBy("owner_type"))


def mart_license(df: DataFrame, k: int = LICENSE_TOP) -> DataFrame:
    """The ``k`` most used licences; ``repos_share_pct`` is the share within those ``k``."""
    top = (df.groupBy("license")
             .agg(nb_repos().alias("nb_repos"),
                  total("stars").alias("total_stars"),
                  mean_rounded("stars", 2).alias("avg_stars"),
                  mean_rounded("popularity_score", 2).alias("avg_score"))
             .orderBy(F.desc("nb_repos"), "license")
             .limit(k))
    return (share_of_total(top, "nb_repos")
            .withColumnRenamed("__share", "repos_share_pct")
            .orderBy(F.desc("nb_repos"), "license"))


def mart_star_tier(df: DataFrame) -> DataFrame:
    """Per non-empty star tier (zero-star rows drop out), in label order."""
    return (df.filter(F.col("star_tier").isNotNull())
              .groupBy("star_tier")
              .agg(nb_repos().alias("nb_repos"),
                   total("stars").alias("total_stars"),
                   mean_rounded("stars", 2).alias("avg_stars"),
                   mean_rounded("forks", 2).alias("avg_forks"),
                   mean_rounded("fork_ratio", 2).alias("avg_fork_ratio"),
                   mean_rounded("popularity_score", 2).alias("avg_score"),
                   share_rounded("is_active", 2).alias("pct_active"),
                   share_rounded("is_org", 2).alias("pct_org"))
              .orderBy("star_tier"))


def mart_creation_trend(df: DataFrame) -> DataFrame:
    """Per creation (year, quarter) with rows: counts, means, shares and a ``2015 Q4`` label."""
    return (df.filter(F.col("created_at").isNotNull())
              .groupBy("created_year", "created_quarter")
              .agg(nb_repos().alias("nb_repos"),
                   mean_rounded("stars", 2).alias("avg_stars"),
                   mean_rounded("forks", 2).alias("avg_forks"),
                   mean_rounded("popularity_score", 2).alias("avg_score"),
                   share_rounded("is_org", 2).alias("pct_org"),
                   share_rounded("has_license", 2).alias("pct_licensed"))
              .withColumn("label", F.concat_ws(" ", F.col("created_year").cast("string"),
                                               F.col("created_quarter")))
              .orderBy("created_year", "created_quarter"))


def mart_activity_by_domain(df: DataFrame) -> DataFrame:
    """Per domain: active, stale and total counts, mean days since push, percentages (1 decimal)."""
    return (df.groupBy("domain")
              .agg(F.count_if(F.col("is_active")).alias("nb_active"),
                   F.count_if(F.col("is_stale")).alias("nb_stale"),
                   F.count(F.lit(1)).alias("nb_total"),
                   mean_rounded("days_since_push", 1).alias("avg_days_push"))
              .withColumns({
                  "pct_active": round_ratio(F.col("nb_active") * 100, F.col("nb_total"), 1),
                  "pct_stale": round_ratio(F.col("nb_stale") * 100, F.col("nb_total"), 1),
              })
              .orderBy("domain"))


def pivot_values(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-NULL values of ``col`` to use as pivot columns.

    Column names are part of a plan, so these names, and only they, reach the driver.
    """
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def pivot_column_names(values: list[str]) -> list[str]:
    """Column names for pivot values: the value itself, ``(blank)`` for empty text,
    and a `` (2)``, `` (3)``... suffix for values equal to an earlier one but for case,
    because Spark resolves column names without regard to case."""
    seen: dict[str, int] = {}
    names = []
    for v in values:
        base = v if v != "" else "(blank)"
        key = base.lower()
        seen[key] = seen.get(key, 0) + 1
        names.append(base if seen[key] == 1 else f"{base} ({seen[key]})")
    return names


def mart_domain_language_matrix(df: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """Wide matrix: one row per domain, one column per language (sorted), summed stars, 0 when empty.

    The (domain, language) sums are aggregated first and gathered into one map
    per domain, from which each column takes its value, so the work does not
    multiply with the number of languages; column names stay distinct when
    languages differ only in case.
    """
    values = languages if languages is not None else pivot_values(df, "language")
    if not values:
        return df.select("domain").distinct().orderBy("domain")
    pairs = df.groupBy("domain", "language").agg(F.sum("stars").alias("__stars"))
    entry = F.when(F.col("language").isNotNull(), F.struct("language", "__stars"))
    maps = pairs.groupBy("domain").agg(F.map_from_entries(F.collect_list(entry)).alias("__by_language"))
    cells = [F.coalesce(F.try_element_at("__by_language", F.lit(v)), F.lit(0).cast("bigint")).alias(name)
             for v, name in zip(values, pivot_column_names(values))]
    return maps.orderBy("domain").select("domain", *cells)


def mart_top_repos(df: DataFrame, k: int = TOP_REPOS) -> DataFrame:
    """The ``k`` most-starred repositories, input order on ties, ranked 1 to ``k``."""
    cols = ["full_name", "repo_name", "domain", "language", "stars", "forks", "open_issues",
            "license", "owner_type", "age_years", "days_since_push", "fork_ratio",
            "stars_per_day", "topics_count", "is_active", "popularity_score", "star_tier"]
    top = df.select("src_row", *cols).orderBy(F.desc("stars"), "src_row").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("stars"), "src_row"))
    return top.withColumn("rank", rank).select("rank", *cols).orderBy("rank")


def topic_occurrences(df: DataFrame) -> DataFrame:
    """One row per topic occurrence: ``topic``, ``src_row`` and position in the list."""
    return df.select("src_row", F.posexplode("topics_list").alias("pos", "topic"))


def topic_frequency(df: DataFrame, k: int, count_name: str = "frequency") -> DataFrame:
    """The ``k`` most frequent topics (repeats within a list count), ties by first appearance.

    Each list is first reduced in place to its distinct topics, in order of
    first appearance, with their number of occurrences, so (row, topic) is
    unique.  The global aggregate is then a sum, a ``min`` of the row and a
    ``min_by`` of the position at that row: fixed-width buffers that Spark
    combines map-side in a hash aggregate, so a very common topic costs one
    partial row per map task.
    """
    distinct = df.select(
        "src_row",
        F.posexplode(F.array_distinct("topics_list")).alias("pos", "topic"),
        "topics_list",
    ).select("src_row", "pos", "topic",
             F.size(F.filter("topics_list", lambda t: t == F.col("topic"))).alias("n"))
    counts = distinct.groupBy("topic").agg(
        F.sum("n").cast("bigint").alias(count_name),
        F.min("src_row").alias("__first_row"),
        F.min_by("pos", "src_row").alias("__first_pos"),
    )
    order = [F.desc(count_name), F.col("__first_row"), F.col("__first_pos")]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.withColumn("rank", rank).drop("__first_row", "__first_pos")


def mart_topics_frequency(df: DataFrame, k: int = TOPICS_TOP) -> DataFrame:
    """The ``k`` most frequent topics with counts and ranks."""
    return topic_frequency(df, k).select("topic", "frequency", "rank").orderBy("rank")


def mart_engagement(df: DataFrame) -> DataFrame:
    """Per domain: mean engagement ratios and topic count, shares with wiki, pages, projects (4 decimals)."""
    return (df.groupBy("domain")
              .agg(mean_rounded("fork_ratio", 4).alias("avg_fork_ratio"),
                   mean_rounded("issues_per_star", 4).alias("avg_issues_per_star"),
                   mean_rounded("stars_per_day", 4).alias("avg_stars_per_day"),
                   mean_rounded("topics_count", 4).alias("avg_topics_count"),
                   share_rounded("has_wiki", 4).alias("pct_has_wiki"),
                   share_rounded("has_pages", 4).alias("pct_has_pages"),
                   share_rounded("has_projects", 4).alias("pct_has_projects"))
              .orderBy("domain"))


def mart_default_branch(df: DataFrame, k: int = BRANCH_TOP) -> DataFrame:
    """The ``k`` most common non-NULL default branches with counts and mean stars (1 decimal)."""
    return (df.filter(F.col("default_branch").isNotNull())
              .groupBy("default_branch")
              .agg(nb_repos().alias("nb_repos"), mean_rounded("stars", 1).alias("avg_stars"))
              .orderBy(F.desc("nb_repos"), "default_branch")
              .limit(k))


# Published tables in the order the load stage writes them.
PUBLISHED = {
    "stg_repos": ("staging", stg_repos),
    "int_language_stats": ("intermediate", int_language_stats),
    "int_domain_language": ("intermediate", int_domain_language),
    "mart_kpis": ("mart", mart_kpis),
    "mart_domain": ("mart", mart_domain),
    "mart_language": ("mart", mart_language),
    "mart_owner_type": ("mart", mart_owner_type),
    "mart_license": ("mart", mart_license),
    "mart_star_tier": ("mart", mart_star_tier),
    "mart_creation_trend": ("mart", mart_creation_trend),
    "mart_activity_by_domain": ("mart", mart_activity_by_domain),
    "mart_domain_language_matrix": ("mart", mart_domain_language_matrix),
    "mart_top_repos": ("mart", mart_top_repos),
    "mart_engagement": ("mart", mart_engagement),
    "mart_topics_frequency": ("mart", mart_topics_frequency),
    "mart_default_branch": ("mart", mart_default_branch),
}
