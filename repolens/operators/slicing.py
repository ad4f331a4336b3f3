"""Saved report views: slicer selections evaluated over the staging table.

A view holds optional value lists for domain, language, star tier and owner
type, an inclusive creation-year range, active and stale toggles and an
optional grouping.  Rows meet views through an equality join: a view is keyed
by each value of one of its lists, or by a common key when it has none, and
the remaining slicers are tested on the pairs that join.  Measures under a
view are computed from repository rows pre-aggregated by the seven slicer
attributes plus stars, which is the finest grain any view, grouping or
median can tell apart.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions import scaled_sum
from repolens.operators.measures import growth_against_previous_year

SLICER_ATTRIBUTES = ["domain", "language", "star_tier", "owner_type", "created_year", "is_active", "is_stale"]
GROUPINGS = ("domain", "language", "owner_type", "star_tier", "created_year")
# Attributes with a value list, and the list's column in a prepared view.
LISTS = {"language": "v_languages", "domain": "v_domains", "star_tier": "v_star_tiers", "owner_type": "v_owner_types"}


def _clean_list(c: Column) -> Column:
    """The non-NULL elements of a selection list; NULL for no condition."""
    kept = F.filter(c, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, kept)


def prepare_views(views: DataFrame) -> DataFrame:
    """Normalise slicer lists (NULL, empty or all-NULL lists place no condition)."""
    return views.select(
        "filter_id", "group_by",
        *[_clean_list(F.col(c)).alias(f"v_{c}") for c in ("domains", "languages", "star_tiers", "owner_types")],
        F.col("year_from").alias("v_year_from"), F.col("year_to").alias("v_year_to"),
        F.col("active").alias("v_active"), F.col("stale").alias("v_stale"),
    )


def view_predicate() -> Column:
    """True when a row (attribute columns) satisfies every slicer of a view (``v_`` columns)."""
    def in_list(list_col: str, value: str) -> Column:
        return F.col(list_col).isNull() | F.coalesce(F.array_contains(F.col(list_col), F.col(value)), F.lit(False))

    year = F.col("created_year")
    cond = ((F.col("v_year_from").isNull() | F.coalesce(year >= F.col("v_year_from"), F.lit(False)))
            & (F.col("v_year_to").isNull() | F.coalesce(year <= F.col("v_year_to"), F.lit(False)))
            & (F.col("v_active").isNull() | (F.col("is_active") == F.col("v_active")))
            & (F.col("v_stale").isNull() | (F.col("is_stale") == F.col("v_stale"))))
    for attribute, values in LISTS.items():
        cond = cond & in_list(values, attribute)
    return cond


def slice_repos(df: DataFrame, domains=None, languages=None, star_tiers=None, owner_types=None,
                year_from: int | None = None, year_to: int | None = None,
                active: bool | None = None, stale: bool | None = None) -> DataFrame:
    """Rows selected by one set of slicer values, with the same rules as a saved view:
    an empty or missing list places no condition, years are inclusive and a
    missing bound is open, and a toggle left as ``None`` accepts both values."""
    cond = F.lit(True)
    for col, values in (("domain", domains), ("language", languages), ("star_tier", star_tiers),
                        ("owner_type", owner_types)):
        kept = [v for v in (values or []) if v is not None]
        if kept:
            cond = cond & F.col(col).isin(kept)
    year = F.col("created_year")
    if year_from is not None:
        cond = cond & F.coalesce(year >= year_from, F.lit(False))
    if year_to is not None:
        cond = cond & F.coalesce(year <= year_to, F.lit(False))
    if active is not None:
        cond = cond & (F.col("is_active") == F.lit(active))
    if stale is not None:
        cond = cond & (F.col("is_stale") == F.lit(stale))
    return df.filter(cond)


def _key(attribute: str, value: Column) -> Column:
    return F.struct(F.lit(attribute).alias("key_attribute"), value.alias("key_value"))


def match_views(rows: DataFrame, views: DataFrame) -> DataFrame:
    """Every pair of a row (with the slicer attributes) and a view that selects it.

    Each row carries one key per listed attribute and the common one; each
    view has the keys of a single list, so a pair joins at most once.
    """
    common = F.array(_key("any", F.lit("")))
    wanted = [F.transform(F.array_distinct(F.col(values)), partial(_key, attribute))
              for attribute, values in LISTS.items()]
    keyed_views = prepare_views(views).select("*", F.inline(F.coalesce(*wanted, common)))
    own = F.array(*[_key(a, F.col(a)) for a in LISTS], _key("any", F.lit("")))
    keyed_rows = rows.select("*", F.inline(own))
    return (keyed_rows.join(keyed_views, ["key_attribute", "key_value"], "inner")
                      .filter(view_predicate())
                      .drop("key_attribute", "key_value"))


def slice_detail_rows(stg: DataFrame, views: DataFrame) -> DataFrame:
    """One row per (view, repository) that the view's slicers select."""
    return match_views(stg.select("full_name", *SLICER_ATTRIBUTES), views).select("filter_id", "full_name")


def _cells(stg: DataFrame) -> DataFrame:
    """Repository rows combined by the slicer attributes and stars, with the partial sums
    that measures need (integer-scaled sums for the unrounded means)."""
    org = F.coalesce(F.lower(F.col("owner_type")) == "organization", F.lit(False))
    return (stg.groupBy(*SLICER_ATTRIBUTES, "stars")
               .agg(F.count(F.lit(1)).alias("n"),
                    scaled_sum(F.col("fork_ratio"), 4).alias("fr_sum"),
                    F.count("fork_ratio").alias("fr_n"),
                    scaled_sum(F.col("popularity_score"), 1).alias("ps_sum"),
                    F.count("popularity_score").alias("ps_n"),
                    F.count_if(F.col("is_active")).alias("active_n"),
                    F.count_if(F.col("is_stale")).alias("stale_n"),
                    F.count_if(F.col("is_recently_updated")).alias("recent_n"),
                    F.count_if(org).alias("org_n"),
                    F.count_if(F.col("has_license")).alias("lic_n")))


def _scaled_mean(total: str, count: str, scale: int) -> Column:
    n = F.sum(count)
    return F.when(n > 0, F.sum(total).cast("double") / (n.cast("double") * F.lit(float(10**scale))))


def _group_value() -> Column:
    g = F.col("group_by")
    expr = F.lit(None).cast("string")
    for name in GROUPINGS:
        expr = F.when(g == name, F.col(name).cast("string")).otherwise(expr)
    return expr


def slice_measures(stg: DataFrame, views: DataFrame) -> DataFrame:
    """Report measures for every saved view, under its slicers and grouping.

    A view without grouping yields one row even when it selects nothing
    (``total_repos`` 0, other measures NULL).  Cells meet views once.  Their
    sums are then combined per (view, group, stars), so a view that selects
    most of the catalogue spreads over many reducers, and the last step takes
    the median from the star counts and every other measure from the sums.
    """
    cells = _cells(stg)
    sums = [c for c in cells.columns if c not in (*SLICER_ATTRIBUTES, "stars")]
    by_stars = (match_views(cells, views)
                .groupBy("filter_id", _group_value().alias("group_value"), "stars")
                .agg(*[F.sum(c).alias(c) for c in sums]))
    n, stars = F.sum("n"), F.sum(F.col("stars") * F.col("n"))

    def pct(count: str) -> Column:
        return F.sum(count).cast("double") * F.lit(100.0) / n.cast("double")

    measures = by_stars.groupBy("filter_id", "group_value").agg(
        n.alias("total_repos"),
        stars.alias("total_stars"),
        (stars.cast("double") / n.cast("double")).alias("avg_stars"),
        F.percentile(F.col("stars").cast("double"), F.lit(0.5), F.col("n")).alias("median_stars"),
        _scaled_mean("fr_sum", "fr_n", 4).alias("avg_fork_ratio"),
        _scaled_mean("ps_sum", "ps_n", 1).alias("avg_popularity_score"),
        pct("active_n").alias("pct_active"),
        pct("stale_n").alias("pct_stale"),
        pct("recent_n").alias("pct_recently_updated"),
        pct("org_n").alias("pct_org"),
        pct("lic_n").alias("pct_with_license"))
    ungrouped = views.filter(F.col("group_by").isNull()).select("filter_id").distinct()
    return measures.join(ungrouped, "filter_id", "full").withColumn(
        "total_repos", F.coalesce("total_repos", F.lit(0).cast("bigint")))


def slice_yoy_growth(stg: DataFrame, views: DataFrame) -> DataFrame:
    """Year-over-year growth of created repositories within each saved view."""
    cells = stg.filter(F.col("created_year").isNotNull()).groupBy(*SLICER_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n"))
    counts = match_views(cells, views).groupBy("filter_id", "created_year").agg(F.sum("n").alias("nb_repos"))
    return growth_against_previous_year(counts, ["filter_id"])
