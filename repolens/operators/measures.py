"""Report measures, drill-downs, rankings and the star-schema joins.

A report measure is evaluated under the grouping a visual applies (``by``)
and the slicer selections of a saved view.  Measures here are unrounded.
Rankings and running totals are windows over already aggregated tables
(one row per domain, year or quarter), never over repository rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import exact_mean
from repolens.operators import marts
from repolens.operators.metrics import FEATURE_SCALE, share_pct, with_median

# Factors whose values the key-influencer analysis compares.
INFLUENCE_FACTORS = (
    "domain", "language", "owner_type", "license", "size_tier", "default_branch",
    "created_quarter", "has_wiki", "has_pages", "has_projects", "has_topics", "is_org",
    "is_active", "is_stale",
)


def _mean_of(col: str) -> Column:
    """Unrounded mean from an exact integer-scaled sum, so partitioning cannot change it."""
    return exact_mean(F.col(col), FEATURE_SCALE[col])


def base_measure_columns() -> list[Column]:
    """Base measures except the median, which needs its own two-step plan."""
    return [
        F.count(F.lit(1)).alias("total_repos"),
        F.sum("stars").alias("total_stars"),
        F.avg("stars").alias("avg_stars"),
        _mean_of("fork_ratio").alias("avg_fork_ratio"),
        _mean_of("popularity_score").alias("avg_popularity_score"),
    ]


def activity_measure_columns() -> list[Column]:
    return [
        share_pct(F.col("is_active")).alias("pct_active"),
        share_pct(F.col("is_stale")).alias("pct_stale"),
        share_pct(F.col("is_recently_updated")).alias("pct_recently_updated"),
    ]


def org_text_flag() -> Column:
    """Owner type equal to Organization, compared without case as a report does."""
    return F.coalesce(F.lower(F.col("owner_type")) == "organization", F.lit(False))


def ownership_measure_columns() -> list[Column]:
    return [
        share_pct(org_text_flag()).alias("pct_org"),
        share_pct(F.col("has_license")).alias("pct_with_license"),
    ]


def base_measures(df: DataFrame, by: Sequence[str] = ("domain",)) -> DataFrame:
    """Total repos and stars, mean and median stars, mean fork ratio and score per group."""
    agg = df.groupBy(*by).agg(*base_measure_columns())
    return with_median(agg, df, list(by), "stars", "median_stars").select(
        *by, "total_repos", "total_stars", "avg_stars", "median_stars", "avg_fork_ratio", "avg_popularity_score")


def activity_measures(df: DataFrame, by: Sequence[str] = ("domain",)) -> DataFrame:
    """Percent active, stale and recently updated per group."""
    return df.groupBy(*by).agg(*activity_measure_columns())


def ownership_measures(df: DataFrame, by: Sequence[str] = ("domain",)) -> DataFrame:
    """Percent organisation-owned and percent licensed per group."""
    return df.groupBy(*by).agg(*ownership_measure_columns())


def star_decomposition(df: DataFrame) -> DataFrame:
    """Drill-down tree of stars: total, domain, (domain, language), repository.

    The three upper levels come from grouping sets over (domain, language),
    whose output is small; ``grouping_id`` tells them apart.  The total is an
    aggregate of its own, as it has a row even for an empty table.  Repositories
    are unique in the staging table, so the leaf level is the rows
    themselves and is appended without an aggregation or a shuffle.
    """
    gid = F.col("__gid")
    level = F.when(gid == 3, 0).when(gid == 1, 1).otherwise(2).cast("int")
    total = df.agg(F.sum("stars").alias("total_stars")).withColumns({
        "domain": F.lit(None).cast("string"), "language": F.lit(None).cast("string"), "__gid": F.lit(3).cast("bigint")})
    groups = df.groupingSets([["domain"], ["domain", "language"]], "domain", "language").agg(
        F.sum("stars").alias("total_stars"), F.grouping_id().alias("__gid"))
    upper = (groups.unionByName(total)
               .select(level.alias("level"), "domain", "language",
                       F.lit(None).cast("string").alias("full_name"), "total_stars"))
    leaves = df.select(F.lit(3).alias("level"), "domain", "language", "full_name",
                       F.col("stars").alias("total_stars"))
    return upper.unionByName(leaves)


def key_influencers(df: DataFrame, factors: Sequence[str] = INFLUENCE_FACTORS) -> DataFrame:
    """Per factor value: row count, mean stars, mean stars of all other rows and the difference,
    ranked within the factor by that difference (NULL last)."""
    cols = [F.col(f).cast("string").alias(f) for f in factors]
    long = df.select("stars", *cols).unpivot(["stars"], list(factors), "factor", "value")
    per_value = (long.filter(F.col("value").isNotNull())
                     .groupBy("factor", "value")
                     .agg(F.count(F.lit(1)).alias("nb_repos"), F.sum("stars").alias("__sum")))
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    n_all, s_all = totals.select("n").scalar(), totals.select("s").scalar()
    others_n = n_all - F.col("nb_repos")
    out = per_value.select(
        "factor", "value", "nb_repos",
        (F.col("__sum") / F.col("nb_repos")).alias("avg_stars"),
        F.when(others_n > 0, (s_all - F.col("__sum")) / others_n).alias("avg_stars_others"),
    ).withColumn("uplift", F.col("avg_stars") - F.col("avg_stars_others"))
    rank = F.rank().over(Window.partitionBy("factor").orderBy(F.desc_nulls_last("uplift")))
    return out.withColumn("rank", rank.cast("int"))


def domain_rank(df: DataFrame) -> DataFrame:
    """Domains ranked by total stars; ties share a rank and leave a gap."""
    agg = df.groupBy("domain").agg(F.sum("stars").alias("total_stars"))
    return agg.withColumn("rank", F.rank().over(Window.orderBy(F.desc("total_stars"))).cast("int"))


def top_n_dense(df: DataFrame, n: int = 10) -> DataFrame:
    """Repositories whose dense rank by stars is at most ``n``; ties can give more than ``n`` rows.

    The ``n`` largest distinct star values come from a distributed top-k
    (at most ``n`` rows), which is then broadcast to select the repositories.
    """
    values = (df.select("stars").distinct().orderBy(F.desc("stars")).limit(n)
                .withColumn("dense_rank", F.row_number().over(Window.orderBy(F.desc("stars"))).cast("int")))
    return df.join(F.broadcast(values), "stars", "inner").select("full_name", "stars", "dense_rank")


def yearly_counts(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("created_year").isNotNull())
              .groupBy("created_year").agg(F.count(F.lit(1)).alias("nb_repos")))


def growth_against_previous_year(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach the previous calendar year's count (0 if none) and the percentage change.

    An equi-join on ``year - 1`` compares calendar years, so a gap year gives
    NULL growth instead of comparing with the last year that had rows.
    """
    prev = counts.select(*keys, (F.col("created_year") + 1).alias("created_year"),
                         F.col("nb_repos").alias("prev_nb_repos"))
    joined = counts.join(prev, [*keys, "created_year"], "left")
    p = F.coalesce(F.col("prev_nb_repos"), F.lit(0).cast("bigint"))
    return joined.select(
        *keys, "created_year", "nb_repos", p.alias("prev_nb_repos"),
        F.when(p != 0, (F.col("nb_repos") - p).cast("double") / p * F.lit(100.0)).alias("yoy_pct"),
    )


def yoy_growth(df: DataFrame) -> DataFrame:
    """Repositories created per year and the change against the previous calendar year."""
    return growth_against_previous_year(yearly_counts(df)).orderBy("created_year")


def cumulative_repos(df: DataFrame) -> DataFrame:
    """Running total of repositories created, quarter by quarter (over the quarterly mart)."""
    trend = marts.mart_creation_trend(df).select("created_year", "created_quarter", "nb_repos")
    w = (Window.orderBy("created_year", "created_quarter")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return trend.withColumn("cumulative_repos", F.sum("nb_repos").over(w)).orderBy(
        "created_year", "created_quarter")


def stars_vs_forks(df: DataFrame) -> DataFrame:
    """Scatter data: every repository's stars and forks."""
    return df.select("full_name", "stars", "forks")


# Dimension tables of the star schema: join keys, the attribute taken from the table, its name beside a fact.
DIMENSIONS = {
    "mart_domain": (["domain"], "stars_share_pct", "domain_stars_share_pct"),
    "mart_language": (["language"], "avg_stars", "language_avg_stars"),
    "mart_owner_type": (["owner_type"], "pct_active", "owner_type_pct_active"),
    "mart_license": (["license"], "repos_share_pct", "license_repos_share_pct"),
    "mart_star_tier": (["star_tier"], "avg_stars", "star_tier_avg_stars"),
    "mart_creation_trend": (["created_year", "created_quarter"], "label", "trend_label"),
}


def fact_with_dimensions(stg: DataFrame, published: Mapping[str, DataFrame]) -> DataFrame:
    """Staging rows joined many-to-one to the published dimension tables.

    ``published`` holds the stored tables named in ``DIMENSIONS``.  Spark
    knows the size of a stored table when it plans, so it broadcasts the
    small ones and facts are not shuffled on their hot keys.  Left joins
    keep every fact row and a NULL key never matches.
    """
    out = stg.select("full_name", "domain", "language", "owner_type", "license", "star_tier",
                     "stars", "created_year", "created_quarter")
    for table, (keys, value, name) in DIMENSIONS.items():
        out = out.join(published[table].select(*keys, F.col(value).alias(name)), keys, "left")
    return out.select("full_name", "domain", "language", "owner_type", "license", "star_tier", "stars",
                      "domain_stars_share_pct", "language_avg_stars", "owner_type_pct_active",
                      "license_repos_share_pct", "star_tier_avg_stars", "trend_label")


def dimension_filter(fact: DataFrame, dim: DataFrame, keys: Sequence[str], predicate: Column) -> DataFrame:
    """Fact rows whose keys match a dimension row selected by ``predicate`` (the filter
    flows one way, from dimension to fact; no dimension column is added and no fact
    row repeats)."""
    return fact.join(dim.filter(predicate).select(*keys).distinct(), list(keys), "left_semi")


def repos_in_top_domains(stg: DataFrame, ranks: DataFrame, n: int = 3) -> DataFrame:
    """Staging rows whose domain ranks in the top ``n`` by stars (a one-way dimension filter).

    ``ranks`` is the result of ``domain_rank``, best read from a stored table,
    whose size Spark knows when it plans the join.
    """
    return dimension_filter(stg, ranks, ["domain"], F.col("rank") <= n).select("full_name", "domain", "stars")
