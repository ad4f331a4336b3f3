"""Data-quality report: the processed table checked against the project's invariants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def quality_rules() -> dict[str, Column]:
    """Rule name to the predicate a row breaks it with (NULL-safe)."""
    f = F.col
    return {
        "null_required": _any_null("repo_name", "domain", "stars", "full_name"),
        "null_language_or_license": _any_null("language", "license"),
        "null_flags": _any_null("has_wiki", "has_pages", "has_projects", "is_active"),
        "negative_counts": F.coalesce((f("stars") < 0) | (f("forks") < 0) | (f("open_issues") < 0), F.lit(False)),
        "age_not_positive": f("age_days").isNull() | (f("age_days") <= 0),
        "negative_fork_ratio": F.coalesce(f("fork_ratio") < 0, F.lit(False)),
        "score_out_of_range": f("popularity_score").isNull() | (f("popularity_score") < 0) | (f("popularity_score") > 100),
        "null_star_tier": f("star_tier").isNull(),
        "invalid_quarter": ~F.coalesce(f("created_quarter").isin("Q1", "Q2", "Q3", "Q4"), F.lit(False)),
        "negative_stars_per_day": f("stars_per_day").isNull() | (f("stars_per_day") < 0),
    }


def quality_report(df: DataFrame) -> DataFrame:
    """One row per rule with its violation count and whether it passed; one pass over the table."""
    rules = quality_rules()
    counts = df.agg(
        (F.count(F.lit(1)) - F.count_distinct("full_name")).alias("duplicate_full_name"),
        *[F.count_if(cond).alias(name) for name, cond in rules.items()],
    )
    names = ["duplicate_full_name", *rules]
    return (counts.unpivot([], names, "rule", "violations")
                  .withColumn("passed", F.col("violations") == 0))
