"""Delivery-quality reports over the raw listing.

The cleaning keeps the first delivered row of every repository, so the
order and content of deliveries decide what the published tables say.
These reports show where that rule matters: delivery batches that arrive
after newer ones, and repositories delivered several times with differing
content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import lenient_integer, null_if_missing, strip_unicode


def late_delivery_batches(raw: DataFrame) -> DataFrame:
    """One row per delivered source file, in input order, flagging late batches.

    ``is_late`` is true when the file's extraction time is older than the
    newest extraction time among files that come before it in input order:
    its rows win the first-row rule although fresher data had already been
    delivered.  The window runs over the file list (one row per file).
    """
    files = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("src_row").alias("first_src_row"),
        F.max("src_row").alias("last_src_row"),
        F.max("extracted_at").alias("extracted_at"),
    )
    before = Window.orderBy("first_src_row").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("extracted_at").over(before)
    return (files.withColumn("newest_before", prev)
                 .withColumn("is_late", F.coalesce(F.col("extracted_at") < F.col("newest_before"), F.lit(False)))
                 .select("source_file", "rows", "first_src_row", "last_src_row", "extracted_at",
                         "newest_before", "is_late"))


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Repositories delivered more than once, with how much their copies disagree.

    Per full name (exact text, missing tokens as NULL, NULL names left out)
    with at least two rows: number of copies, the first ``src_row``, the
    number of distinct stripped domains and of distinct star counts among
    the copies, and ``conflicting`` when either is above one.  Grouped
    with a map-side combine, so a name repeated across the whole listing
    costs one partial row per task.
    """
    norm = raw.select(
        "src_row",
        null_if_missing(F.col("full_name")).alias("full_name"),
        strip_unicode(null_if_missing(F.col("domain"))).alias("domain"),
        F.when(null_if_missing(F.col("stars")).isNotNull(), lenient_integer(F.col("stars"))).alias("stars"),
    ).filter(F.col("full_name").isNotNull())
    out = (norm.groupBy("full_name")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min("src_row").alias("first_src_row"),
                    F.count_distinct("domain").alias("n_domains"),
                    F.count_distinct("stars").alias("n_star_values"))
               .filter(F.col("copies") > 1))
    return out.withColumn("conflicting", (F.col("n_domains") > 1) | (F.col("n_star_values") > 1))


def owner_concentration(processed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` owners with most stars: repositories, stars, domains covered,
    share of all stars (percent) and rank (ties share a rank)."""
    owners = (processed.filter(F.col("owner_login").isNotNull())
                       .groupBy("owner_login")
                       .agg(F.count(F.lit(1)).alias("nb_repos"),
                            F.sum("stars").alias("total_stars"),
                            F.count_distinct("domain").alias("nb_domains")))
    grand = processed.agg(F.sum("stars")).scalar()
    top = owners.orderBy(F.desc("total_stars"), "owner_login").limit(k)
    rank = F.rank().over(Window.orderBy(F.desc("total_stars"))).cast("int")
    return (top.withColumn("stars_share_pct", F.col("total_stars") * F.lit(100.0) / grand)
               .withColumn("rank", rank)
               .select("rank", "owner_login", "nb_repos", "total_stars", "nb_domains", "stars_share_pct")
               .orderBy("rank", "owner_login"))


def owner_concentration_by_domain(processed: DataFrame) -> DataFrame:
    """Every owner's rank and share of a domain's stars, and the share held down to that rank.

    Tied owners share a rank and a cumulative share; shares are percentages
    of all stars of the domain, NULL if it has none.  Ranks are found over the
    distinct star totals of a domain, far fewer than its owners, so the
    window stays small where one domain holds much of the catalogue.
    """
    pairs = processed.groupBy("domain", "owner_login").agg(
        F.count(F.lit(1)).alias("nb_repos"), F.sum("stars").alias("total_stars"))
    domains = pairs.groupBy("domain").agg(F.sum("total_stars").alias("domain_stars"))
    owners = pairs.filter(F.col("owner_login").isNotNull())
    spread = owners.groupBy("owner_login").agg(F.count(F.lit(1)).alias("nb_domains"))
    totals = owners.groupBy("domain", "total_stars").agg(F.count(F.lit(1)).alias("n"))
    down_to = (Window.partitionBy("domain").orderBy(F.desc("total_stars"))
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = F.sum(F.col("n") * F.col("total_stars")).over(down_to)
    ranks = totals.join(domains, "domain").select(
        "domain", "total_stars",
        (F.sum("n").over(down_to) - F.col("n") + 1).cast("int").alias("rank"),
        F.try_divide(F.col("total_stars") * F.lit(100.0), F.col("domain_stars")).alias("stars_share_pct"),
        F.try_divide(held * F.lit(100.0), F.col("domain_stars")).alias("cumulative_share_pct"))
    return (owners.join(ranks, ["domain", "total_stars"]).join(spread, "owner_login")
                  .select("domain", "owner_login", "rank", "nb_repos", "nb_domains", "total_stars",
                          "stars_share_pct", "cumulative_share_pct"))


def repo_survival(processed: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per domain: percent of repositories maintained beyond each year of life.

    Life runs from creation to the last push, in whole years of 365.25 days.
    A stale repository has ended; any other is still maintained and only
    known to have lived that long.  Rows without both dates, or pushed before
    they were created, are left out.  Windows run over one row per domain and
    year of life.
    """
    born, pushed = F.unix_micros("created_at"), F.unix_micros("pushed_at")
    year = int(365.25 * 86400) * 1_000_000
    lives = (processed.filter(pushed >= born)
                      .select("domain", F.floor((pushed - born) / F.lit(year)).cast("int").alias("life_year"), "is_stale"))
    known = lives.groupBy("domain", "life_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_stale")).alias("ended"))
    longest = known.groupBy("domain").agg(F.max("life_year").alias("last"))
    years = longest.select("domain", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("life_year"))
    from_here = Window.partitionBy("domain").orderBy(F.desc("life_year"))
    grid = (years.join(known, ["domain", "life_year"], "left")
                 .na.fill(0, ["n", "ended"])
                 .withColumn("at_risk", F.sum("n").over(from_here)))
    so_far = Window.partitionBy("domain").orderBy("life_year")
    factors = F.collect_list(F.lit(1.0) - F.col("ended") / F.col("at_risk")).over(so_far)
    survival = F.aggregate(factors, F.lit(100.0), lambda share, factor: share * factor)
    return grid.select("domain", "life_year", "at_risk", "ended", survival.alias("survival_pct"))
