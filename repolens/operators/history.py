"""Past states of repositories, as versions with validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.cleaning import dedup_keep_first, normalize_missing, validate
from repolens.schema import RAW_COLUMNS

TRACKED = ["domain", "language", "stars", "forks", "license"]


def repo_states(raw: DataFrame) -> DataFrame:
    """The cleaned state of every repository in every extraction that holds it.

    Each extraction is cleaned on its own: a repository's first row in it counts, valid or not.
    """
    rows = normalize_missing(raw.select(*RAW_COLUMNS))
    return validate(dedup_keep_first(rows, ("extracted_at", "full_name"))).select("full_name", "extracted_at", *TRACKED)


def repo_history(raw: DataFrame) -> DataFrame:
    """One row per repository and version, valid from its first extraction until the next version.

    States are ordered by extraction time, not by arrival: a late delivery can split a version, start
    an earlier one or join two. Equal neighbouring states are one version; an extraction without the
    repository changes nothing. Each repository has exactly one current version.
    """
    states = repo_states(raw).withColumn("state", F.struct(*TRACKED))
    by_time = Window.partitionBy("full_name").orderBy("extracted_at")
    place = F.row_number().over(by_time)
    starts = states.withColumn("changed", (place == 1) | ~F.col("state").eqNullSafe(F.lag("state").over(by_time))).filter("changed")
    valid_to = F.lead("extracted_at").over(by_time)
    return starts.select(
        "full_name", F.col("extracted_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *TRACKED
    )


def trending_repos(raw: DataFrame, today: int, days: int = 7) -> DataFrame:
    """Repositories ranked by the stars gained in the last ``days`` days.

    ``raw`` has the extraction day of every row as a number in ``day``. Each day is cleaned on its own,
    without rows whose stars are not plain digits, as these would look like jumps. The latest state is
    compared with the latest one at least ``days`` days before ``today``, or else with the earliest.
    Ties share a rank and leave a gap. Ranks are found over the distinct gains, which are far fewer
    than the repositories.
    """
    rows = normalize_missing(raw.filter(F.col("stars").rlike(r"\A[0-9]+\z")).select(*RAW_COLUMNS, "day"))
    state = F.struct("day", "stars")
    gains = (
        validate(dedup_keep_first(rows, ("day", "full_name")))
        .groupBy("full_name")
        .agg(F.max(state).alias("now"), F.coalesce(F.max(F.when(F.col("day") <= today - days, state)), F.min(state)).alias("before"))
        .withColumn("stars_gained", F.col("now.stars") - F.col("before.stars"))
    )
    larger = Window.orderBy(F.desc("stars_gained")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = gains.groupBy("stars_gained").agg(F.count(F.lit(1)).alias("n")).select("stars_gained", (F.sum("n").over(larger) - F.col("n") + 1).alias("rank"))
    return gains.join(ranks, "stars_gained").select(
        "full_name", "rank", F.col("now.day").alias("day_now"), F.col("now.stars").alias("stars_now"),
        F.col("before.day").alias("day_before"), F.col("before.stars").alias("stars_before"), "stars_gained",
        F.try_divide(F.col("stars_gained") * F.lit(100.0), F.col("before.stars")).alias("growth_pct"),
    )
