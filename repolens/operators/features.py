"""Feature derivation: turns the cleaned listing into the processed table.

Each step is a ``DataFrame -> DataFrame`` function adding a few columns.  The
only step that looks across rows is the popularity score, whose caps are the
exact 99th percentiles of stars and forks over the whole cleaned table: they
come from one global aggregate read through scalar subqueries, so the score
is computed before any later slicing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions import floored_days, parse_instant, right_closed_bins, rnd, safe_ratio, strip_unicode
from repolens.operators.cleaning import clean_listing
from repolens.schema import (
    AS_OF_DEFAULT,
    DATE_COLUMNS,
    PROCESSED_COLUMNS,
    SIZE_TIER_EDGES,
    SIZE_TIER_LABELS,
    STAR_TIER_EDGES,
    STAR_TIER_LABELS,
)

# Weights of capped stars, capped forks and topic count in the popularity score.
SCORE_WEIGHTS = (0.60, 0.25, 0.15)
CAP_QUANTILE = 0.99


def _as_of(as_of: str | None):
    return F.to_timestamp(F.lit(as_of or AS_OF_DEFAULT))


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Parse the three repository dates as UTC instants; anything unparseable is NULL."""
    return df.withColumns({c: parse_instant(F.col(c)) for c in DATE_COLUMNS})


def calendar_parts(df: DataFrame) -> DataFrame:
    """Creation year, month and quarter label (Q1 to Q4)."""
    c = F.col("created_at")
    return df.withColumns({
        "created_year": F.year(c),
        "created_month": F.month(c),
        "created_quarter": F.concat(F.lit("Q"), F.quarter(c).cast("string")),
    })


def repo_age(df: DataFrame, as_of: str | None = None) -> DataFrame:
    """Age in floored whole days and in years (1 decimal), plus days since update and push."""
    t = _as_of(as_of)
    df = df.withColumn("age_days", floored_days(t, F.col("created_at")))
    return df.withColumns({
        "age_years": rnd(F.col("age_days") / F.lit(365.25), 1),
        "days_since_update": floored_days(t, F.col("updated_at")),
        "days_since_push": floored_days(t, F.col("pushed_at")),
    })


def engagement_ratios(df: DataFrame) -> DataFrame:
    """Fork ratio, issues per star, stars and forks per day; a zero divisor becomes 1."""
    return df.withColumns({
        "fork_ratio": rnd(safe_ratio(F.col("forks"), F.col("stars")), 4),
        "issues_per_star": rnd(safe_ratio(F.col("open_issues"), F.col("stars")), 6),
        "stars_per_day": rnd(safe_ratio(F.col("stars"), F.col("age_days")), 2),
        "forks_per_day": rnd(safe_ratio(F.col("forks"), F.col("age_days")), 4),
    })


def activity_flags(df: DataFrame) -> DataFrame:
    """Active (push within 90 days), recently updated (30 days), stale (push over 365 days).

    A missing date gives false.
    """
    push, upd = F.col("days_since_push"), F.col("days_since_update")
    return df.withColumns({
        "is_active": F.coalesce(push <= 90, F.lit(False)),
        "is_recently_updated": F.coalesce(upd <= 30, F.lit(False)),
        "is_stale": F.coalesce(push > 365, F.lit(False)),
    })


def tiers(df: DataFrame) -> DataFrame:
    """Star tier and size tier from right-closed bins; 0 stars and negative sizes give NULL."""
    return df.withColumns({
        "star_tier": right_closed_bins(F.col("stars"), STAR_TIER_EDGES, STAR_TIER_LABELS),
        "size_tier": right_closed_bins(F.col("size_kb"), SIZE_TIER_EDGES, SIZE_TIER_LABELS),
    })


def topic_list_column(topics):
    """Comma-separated text to a list: pieces stripped, empties dropped, order and repeats kept."""
    pieces = F.transform(F.split(F.coalesce(topics, F.lit("")), ",", -1), strip_unicode)
    return F.filter(pieces, lambda t: t != F.lit(""))


def split_topics(df: DataFrame) -> DataFrame:
    """Topic list, its length (repeats included) and whether it is non-empty."""
    df = df.withColumn("topics_list", topic_list_column(F.col("topics")))
    df = df.withColumn("topics_count", F.size("topics_list"))
    return df.withColumn("has_topics", F.col("topics_count") > 0)


def ownership_flags(df: DataFrame) -> DataFrame:
    """Organisation-owned, licensed, and licensed with a wiki."""
    df = df.withColumns({
        "is_org": F.coalesce(F.col("owner_type") == "Organization", F.lit(False)),
        "has_license": F.coalesce(F.col("license") != "No License", F.lit(False)),
    })
    return df.withColumn("is_open_source_friendly", F.col("has_license") & F.col("has_wiki"))


def score_values(df: DataFrame) -> DataFrame:
    """How often each value occurs (n) of stars (k = 0), forks (1) and topic counts (2)."""
    pairs = F.array(
        F.struct(F.lit(0).alias("k"), F.col("stars").alias("v")),
        F.struct(F.lit(1).alias("k"), F.col("forks").alias("v")),
        F.struct(F.lit(2).alias("k"), F.col("topics_count").cast("bigint").alias("v")),
    )
    return (df.select(F.explode(pairs).alias("p"))
              .groupBy(F.col("p.k").alias("k"), F.col("p.v").alias("v"))
              .agg(F.count(F.lit(1)).alias("n")))


def score_caps(values: DataFrame) -> DataFrame:
    """One row: exact 99th percentiles of stars and forks and the largest topic count (1 if 0).

    ``values`` are counts as ``score_values`` gives them; counts of several tables can be united.
    The percentiles interpolate linearly between order statistics.  As the
    counts come from a distributed aggregation, the single final step sees
    each distinct value once instead of every task's map of values.
    """
    k, v, n = F.col("k"), F.col("v"), F.col("n")
    caps = values.agg(
        F.percentile(F.when(k == 0, v.cast("double")), F.lit(CAP_QUANTILE), n).alias("p99_stars"),
        F.percentile(F.when(k == 1, v.cast("double")), F.lit(CAP_QUANTILE), n).alias("p99_forks"),
        F.max(F.when(k == 2, v)).cast("int").alias("__max_topics"),
    )
    return caps.select(
        "p99_stars", "p99_forks",
        F.when(F.col("__max_topics") == 0, F.lit(1)).otherwise(F.col("__max_topics")).alias("max_topics"),
    )


def popularity_score(df: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Score from 0 to 100 from capped stars, capped forks and topic count.

    The caps (see ``score_caps``) depend on the whole catalogue: without them
    ``df`` must be all of it, so call this before any slicing.  If
    either cap is 0 the score is NULL for every row.  The caps enter as
    scalar subqueries over one global aggregate, which Spark merges into a
    single aggregate and hands to every task as a value.
    """
    caps = score_caps(score_values(df)) if caps is None else caps
    ws, wf, wt = SCORE_WEIGHTS
    ps = caps.select("p99_stars").scalar()
    pf = caps.select("p99_forks").scalar()
    mt = caps.select("max_topics").scalar()
    raw = (F.lit(ws) * F.try_divide(F.least(F.col("stars").cast("double"), ps), ps)
           + F.lit(wf) * F.try_divide(F.least(F.col("forks").cast("double"), pf), pf)
           + F.lit(wt) * (F.col("topics_count").cast("double") / mt.cast("double")))
    score = F.when((ps != 0) & (pf != 0), rnd(raw * F.lit(100.0), 1))
    return df.withColumn("popularity_score", score)


def own_features(cleaned: DataFrame, as_of: str | None = None) -> DataFrame:
    """Add the features that depend on a repository's own row only: all but the score."""
    return (cleaned.transform(parse_timestamps)
                   .transform(calendar_parts)
                   .transform(repo_age, as_of)
                   .transform(engagement_ratios)
                   .transform(activity_flags)
                   .transform(tiers)
                   .transform(split_topics)
                   .transform(ownership_flags))


def enrich(cleaned: DataFrame, as_of: str | None = None) -> DataFrame:
    """Add the 23 features to a cleaned listing; stars and forks stay unclipped."""
    return popularity_score(own_features(cleaned, as_of)).select(*PROCESSED_COLUMNS)


def processed_repos(raw: DataFrame, as_of: str | None = None) -> DataFrame:
    """The processed table: clean, then enrich."""
    return enrich(clean_listing(raw), as_of)
