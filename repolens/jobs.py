"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``repo_crawl``, ``csv_drops``, ``report_filters`` as Parquet) and
returns a lazy DataFrame.  These are the entry points a scheduler or a
notebook calls; the operators they compose live in ``repolens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import approx, cleaning, delivery, explore, features, history, influence, marts, measures, quality, relations, slicing, suggestions
from repolens.plans import stages
from repolens.schema import STAGING_COLUMNS
from repolens.session import prepare, scratch_dir
from repolens.sources import export, extract
from repolens.sources.tables import read_table, write_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "repo_crawl")


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.processed_repos(_raw(spark, data_dir))


def _processed_shared(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The processed table, or some of its columns, for jobs that read it several times.

    It is written once as Parquet to a new folder under the session's
    checkpoint folder and read back, which cuts the lineage: the cleaning
    is computed once instead of once per consumer.  Columns that are not
    asked for are neither stored nor computed.
    """
    df = _processed(spark, data_dir)
    root = scratch_dir(spark, "processed")
    write_table(df.select(*columns) if columns else df, root, "processed_repos")
    return read_table(spark, root, "processed_repos")


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stg_repos(_processed(spark, data_dir))


# ---- cleaning -------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered row per exact full name, values untouched."""
    return cleaning.dedup_keep_first(_raw(spark, data_dir))


def clean_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listing, one row per surviving full name."""
    return cleaning.clean_listing(_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts removed by each cleaning rule."""
    return cleaning.cleaning_audit(_raw(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every removed raw row with the first rule that removed it, as stored beside the processed table."""
    root = scratch_dir(spark, "transform")
    stages.transform_table(spark, _raw(spark, data_dir), root)
    return stages.rejected_table(spark, root)


def audit_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning outcome per delivered source file."""
    return cleaning.audit_by_source_file(_raw(spark, data_dir))


# ---- processed table and published tables ---------------------------------

def transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the processed table (cleaned listing plus the 23 features) and return it."""
    return stages.transform_table(spark, _raw(spark, data_dir), scratch_dir(spark, "transform"))


def stg_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir)


def int_language_stats(spark, data_dir):
    return marts.int_language_stats(_processed_shared(
        spark, data_dir, "language", "full_name", "stars", "forks", "fork_ratio", "age_years", "is_active",
        "topics_count", "popularity_score"))


def int_domain_language(spark, data_dir):
    return marts.int_domain_language(_processed(spark, data_dir))


def mart_kpis(spark, data_dir):
    return marts.mart_kpis(_processed_shared(
        spark, data_dir, "domain", "language", "stars", "forks", "open_issues", "age_years", "fork_ratio",
        "is_active", "is_org", "has_license", "popularity_score"))


def mart_domain(spark, data_dir):
    return marts.mart_domain(_processed(spark, data_dir))


def mart_language(spark, data_dir):
    return marts.mart_language(_processed_shared(
        spark, data_dir, "language", "full_name", "stars", "forks", "fork_ratio", "is_active", "popularity_score"))


def mart_owner_type(spark, data_dir):
    return marts.mart_owner_type(_processed(spark, data_dir))


def mart_license(spark, data_dir):
    return marts.mart_license(_processed(spark, data_dir))


def mart_star_tier(spark, data_dir):
    return marts.mart_star_tier(_processed(spark, data_dir))


def mart_creation_trend(spark, data_dir):
    return marts.mart_creation_trend(_processed(spark, data_dir))


def mart_activity_by_domain(spark, data_dir):
    return marts.mart_activity_by_domain(_processed(spark, data_dir))


def mart_domain_language_matrix(spark, data_dir):
    return marts.mart_domain_language_matrix(_processed_shared(spark, data_dir, "domain", "language", "stars"))


def mart_top_repos(spark, data_dir):
    return marts.mart_top_repos(_processed(spark, data_dir))


def mart_engagement(spark, data_dir):
    return marts.mart_engagement(_processed(spark, data_dir))


def mart_topics_frequency(spark, data_dir):
    return marts.mart_topics_frequency(_processed(spark, data_dir))


def mart_default_branch(spark, data_dir):
    return marts.mart_default_branch(_processed(spark, data_dir))


# ---- features, one contract each -------------------------------------------

def _features(spark, data_dir):
    return _processed(spark, data_dir)


def repo_dates_and_age(spark, data_dir):
    """Parsed dates, calendar parts, age and recency per repository."""
    return _features(spark, data_dir).select(
        "full_name", "created_at", "updated_at", "pushed_at", "created_year", "created_month",
        "created_quarter", "age_days", "age_years", "days_since_update", "days_since_push")


def engagement_rates(spark, data_dir):
    return _features(spark, data_dir).select("full_name", "fork_ratio", "issues_per_star",
                                             "stars_per_day", "forks_per_day")


def activity_flags(spark, data_dir):
    return _features(spark, data_dir).select("full_name", "is_active", "is_recently_updated", "is_stale")


def star_and_size_tiers(spark, data_dir):
    return _features(spark, data_dir).select("full_name", "star_tier", "size_tier")


def topic_lists(spark, data_dir):
    return _features(spark, data_dir).select("full_name", "topics_list", "topics_count", "has_topics")


def ownership_flags(spark, data_dir):
    return _features(spark, data_dir).select("full_name", "is_org", "has_license", "is_open_source_friendly")


def popularity_score(spark, data_dir):
    return _features(spark, data_dir).select("full_name", "popularity_score")


def stars_vs_forks(spark, data_dir):
    return measures.stars_vs_forks(_processed(spark, data_dir))


# ---- exploration and chart data -------------------------------------------

def overview(spark, data_dir):
    return explore.overview(_processed(spark, data_dir))


def null_profile(spark, data_dir):
    return explore.null_profile(_processed(spark, data_dir))


def stars_by_domain(spark, data_dir):
    return explore.stars_by_domain(_processed(spark, data_dir))


def yearly_trend(spark, data_dir):
    return explore.yearly_trend(_processed(spark, data_dir))


def stars_histogram(spark, data_dir):
    return explore.stars_histogram(_processed_shared(spark, data_dir, "stars"))


def log_stars_histogram(spark, data_dir):
    return explore.log_stars_histogram(_processed_shared(spark, data_dir, "stars"))


def top_language_heatmap(spark, data_dir):
    return explore.top_language_heatmap(_processed_shared(spark, data_dir, "domain", "language", "stars"))


def owner_split(spark, data_dir):
    return explore.owner_split(_processed(spark, data_dir))


def tier_counts(spark, data_dir):
    return explore.tier_counts(_processed(spark, data_dir))


def activity_rates(spark, data_dir):
    return explore.activity_rates(_processed(spark, data_dir))


def activity_breakdown(spark, data_dir):
    return explore.activity_breakdown(_processed(spark, data_dir))


def headline_rates(spark, data_dir):
    return explore.headline_rates(_processed(spark, data_dir))


def top_languages(spark, data_dir):
    return explore.top_languages(_processed(spark, data_dir), 15, ("Unknown",))


def top_languages_web(spark, data_dir):
    """The web page's variant: ten languages, Unknown included."""
    return explore.top_languages(_processed(spark, data_dir), 10, ())


def top_topics(spark, data_dir):
    return explore.top_topics(_processed(spark, data_dir))


def leaders(spark, data_dir):
    return explore.leaders(_processed_shared(spark, data_dir, "src_row", "full_name", "domain", "language", "stars"))


def domain_leaderboard(spark, data_dir):
    return explore.domain_leaderboard(_processed_shared(
        spark, data_dir, "domain", "stars", "is_active", "is_stale", "days_since_push"))


def repo_leaderboard(spark, data_dir):
    return explore.repo_leaderboard(_processed_shared(spark, data_dir, "src_row", *STAGING_COLUMNS))


def domain_language_stars_long(spark, data_dir):
    """Long form of the domain-by-language star matrix over every domain and language."""
    return explore.domain_language_long(_processed_shared(spark, data_dir, "domain", "language", "stars"))


# ---- report measures and the star schema ------------------------------------

def base_measures_by_domain(spark, data_dir):
    return measures.base_measures(_processed_shared(spark, data_dir, *STAGING_COLUMNS))


def activity_measures_by_domain(spark, data_dir):
    return measures.activity_measures(_staging(spark, data_dir))


def ownership_measures_by_domain(spark, data_dir):
    return measures.ownership_measures(_staging(spark, data_dir))


def star_decomposition(spark, data_dir):
    return measures.star_decomposition(_processed_shared(spark, data_dir, *STAGING_COLUMNS))


def key_influencers(spark, data_dir):
    return measures.key_influencers(_processed_shared(spark, data_dir, *STAGING_COLUMNS))


def star_influencers_model(spark, data_dir):
    return influence.star_influencers_model(_processed_shared(spark, data_dir, *STAGING_COLUMNS))


def domain_rank(spark, data_dir):
    return measures.domain_rank(_staging(spark, data_dir))


def top_n_dense(spark, data_dir):
    return measures.top_n_dense(_processed_shared(spark, data_dir, *STAGING_COLUMNS))


def yoy_growth(spark, data_dir):
    return measures.yoy_growth(_processed_shared(spark, data_dir, *STAGING_COLUMNS))


def cumulative_repos(spark, data_dir):
    return measures.cumulative_repos(_processed(spark, data_dir))


def fact_with_dimensions(spark, data_dir):
    """Staging rows beside their rows of the dimension tables, which are published first."""
    stg = _processed_shared(spark, data_dir, *STAGING_COLUMNS)
    root = scratch_dir(spark, "dimensions")
    for name in measures.DIMENSIONS:
        write_table(marts.PUBLISHED[name][1](stg), root, name)
    return measures.fact_with_dimensions(stg, {name: read_table(spark, root, name) for name in measures.DIMENSIONS})


def repos_in_top_domains(spark, data_dir):
    """Repositories of the domains with most stars; the ranks are stored before they filter."""
    stg = _processed_shared(spark, data_dir, "full_name", "domain", "stars")
    root = scratch_dir(spark, "ranks")
    write_table(measures.domain_rank(stg), root, "domain_rank")
    return measures.repos_in_top_domains(stg, read_table(spark, root, "domain_rank"))


def quality_report(spark, data_dir):
    return quality.quality_report(_processed(spark, data_dir))


# ---- saved report views ------------------------------------------------------

def _views(spark, data_dir):
    return read_table(prepare(spark), data_dir, "report_filters")


def slice_detail_rows(spark, data_dir):
    return slicing.slice_detail_rows(_staging(spark, data_dir), _views(spark, data_dir))


def slice_measures(spark, data_dir):
    return slicing.slice_measures(_staging(spark, data_dir), _views(spark, data_dir))


def slice_yoy_growth(spark, data_dir):
    cells = _processed_shared(spark, data_dir, *slicing.SLICER_ATTRIBUTES)
    return slicing.slice_yoy_growth(cells, _views(spark, data_dir))


# ---- approximate statistics ---------------------------------------------------

def approx_score_caps(spark, data_dir):
    return approx.approx_score_caps(features.split_topics(clean_listing(spark, data_dir)))


def approx_language_medians(spark, data_dir):
    return approx.approx_language_medians(_processed(spark, data_dir))


def approx_distinct_counts(spark, data_dir):
    processed = _processed_shared(spark, data_dir, "src_row", "topics_list", "language")
    return approx.approx_distinct_counts(_raw(spark, data_dir), processed)


def approx_top_topics(spark, data_dir):
    return approx.approx_top_topics(_processed(spark, data_dir))


# ---- delivered files and stages ------------------------------------------------

def _drops(spark, data_dir):
    return read_table(prepare(spark), data_dir, "csv_drops")


def drop_file_checks(spark, data_dir):
    return extract.drop_file_checks(_drops(spark, data_dir))


def extract_stage_job(spark, data_dir, root: str | None = None):
    """Extract every delivered file into a fresh raw layer under ``root`` (default: a new
    folder under the checkpoint root) and return the stored rows."""
    root = root or scratch_dir(spark, "extract")
    return stages.extract_stage(spark, _drops(spark, data_dir), root)


def load_stage_job(spark, data_dir, root: str | None = None):
    """Store the processed listing, then run the load stage on it and return its row counts."""
    root = root or scratch_dir(spark, "load")
    stages.transform_table(spark, _raw(spark, data_dir), root)
    return stages.load_stage(spark, root, f"{root}/csv")


def refresh_all_layers_job(spark, data_dir, root: str | None = None):
    """Full refresh from the delivered files; returns the manifest of stored tables."""
    root = root or scratch_dir(spark, "refresh")
    return stages.refresh_all_layers(spark, _drops(spark, data_dir), root, csv_root=f"{root}/csv")


def export_csv_layers(spark, data_dir, root: str | None = None):
    """Export the processed table and the sixteen published tables as CSV and read the
    processed export back as text."""
    root = root or scratch_dir(spark, "export")
    processed = _processed(spark, data_dir)
    stages_root = f"{root}/tables"
    write_table(processed, stages_root, stages.PROCESSED)
    stored = read_table(spark, stages_root, stages.PROCESSED)
    export.export_csv(stored, f"{root}/csv/{stages.PROCESSED}")
    for name, (_layer, build) in marts.PUBLISHED.items():
        export.export_csv(build(stored), f"{root}/csv/{name}")
    back = export.read_exported(spark, f"{root}/csv/{stages.PROCESSED}")
    return back.select("full_name", *[F.coalesce(F.col(c), F.lit("")).alias(c)
                                      for c in ("created_at", "updated_at", "pushed_at", "topics_list")])


# ---- delivery quality and ownership -----------------------------------------

def late_delivery_batches(spark, data_dir):
    """Delivered files whose extraction is older than an earlier file's."""
    return delivery.late_delivery_batches(_raw(spark, data_dir))


def duplicate_conflicts(spark, data_dir):
    """Repositories delivered several times, with how much the copies disagree."""
    return delivery.duplicate_conflicts(_raw(spark, data_dir))


def owner_concentration(spark, data_dir):
    """The owners holding most stars and their share of the catalogue."""
    return delivery.owner_concentration(_processed_shared(spark, data_dir, "owner_login", "domain", "stars"))


def owner_concentration_by_domain(spark, data_dir):
    """How far each domain's stars are concentrated on few owners."""
    return delivery.owner_concentration_by_domain(
        _processed_shared(spark, data_dir, "owner_login", "domain", "stars"))


def repo_survival(spark, data_dir):
    """Share of each domain's repositories still maintained after each year of life."""
    return delivery.repo_survival(_processed(spark, data_dir))


# ---- history and relations ---------------------------------------------------

def repo_history(spark, data_dir, root: str | None = None):
    """Store every repository's versions with their validity periods, and return them."""
    root = root or scratch_dir(spark, "history")
    write_table(history.repo_history(_raw(spark, data_dir)), root, "repo_history")
    return read_table(spark, root, "repo_history")


def topic_pairs(spark, data_dir):
    """Topics that occur together in repositories, and how much more often than by chance."""
    return relations.topic_pairs(_processed_shared(spark, data_dir, "topics_list"))


def domain_overlap(spark, data_dir):
    """Domains that list the same repositories, and which of them is credited with them."""
    return relations.domain_overlap(_raw(spark, data_dir))


def suggest_topics(spark, data_dir):
    """Topics for repositories without any, found in their names and descriptions."""
    return suggestions.suggest_topics(_processed_shared(spark, data_dir, "full_name", "repo_name", "description", "topics_list"))
