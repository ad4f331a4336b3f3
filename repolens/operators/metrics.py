"""Named aggregate metrics shared by marts, charts and measures.

Each metric is defined once as a ``Column`` factory.  Means of features that
were rounded when derived (age in years, ratios, score) are taken exactly
from integer-scaled sums, so results do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions import exact_mean_rounded, rnd, round_ratio

# Decimals each derived feature carries, which makes its sum exact.
FEATURE_SCALE = {
    "stars": 0, "forks": 0, "open_issues": 0, "topics_count": 0, "days_since_push": 0,
    "age_years": 1, "popularity_score": 1, "stars_per_day": 2,
    "fork_ratio": 4, "forks_per_day": 4, "issues_per_star": 6,
}


def nb_repos() -> Column:
    return F.count(F.col("full_name"))


def total(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def mean_rounded(col: str, digits: int, times: int = 1) -> Column:
    """Exact mean of ``col`` (NULLs skipped) times ``times``, rounded half to even."""
    return exact_mean_rounded(F.col(col), FEATURE_SCALE[col], digits, times)


def share_rounded(flag: str, digits: int, times: int = 1) -> Column:
    """Share of rows with ``flag`` true (all rows in the denominator), rounded half to even."""
    return round_ratio(F.count_if(F.col(flag)) * F.lit(times), F.count(F.lit(1)), digits)


def exact_quantiles(df: DataFrame, keys: Sequence[str], col: str, quantiles: dict[str, float],
                    digits: int | None = None) -> DataFrame:
    """Exact quantiles of ``col`` per group, linearly interpolated between order statistics.

    Computed in two steps: a histogram of (group, value) counts, hash
    partitioned on both so that a group holding a large share of the rows
    spreads over many reducers, then ``percentile`` with the counts as
    frequencies over that histogram.  A single ``percentile`` would ship
    every task's map of distinct values for a group to one reducer.
    """
    hist = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n"))
    outs = []
    for name, q in quantiles.items():
        v = F.percentile(F.col(col).cast("double"), F.lit(q), F.col("__n"))
        outs.append((rnd(v, digits) if digits is not None else v).alias(name))
    return hist.groupBy(*keys).agg(*outs)


def with_median(agg: DataFrame, df: DataFrame, keys: Sequence[str], col: str, name: str,
                digits: int | None = None) -> DataFrame:
    """Attach the exact median of ``col`` per group of ``keys`` to an aggregated table."""
    med = exact_quantiles(df, keys, col, {name: 0.5}, digits)
    if not keys:
        return agg.withColumn(name, med.select(name).scalar())
    cond = None
    for k in keys:
        e = agg[k].eqNullSafe(med[k])
        cond = e if cond is None else cond & e
    return agg.join(med, cond, "left").select(agg["*"], med[name])


def share_pct(flag: Column) -> Column:
    """Unrounded percentage of rows with ``flag`` true; NULL without rows."""
    return F.try_divide(F.count_if(flag).cast("double") * F.lit(100.0), F.count(F.lit(1)).cast("double"))
