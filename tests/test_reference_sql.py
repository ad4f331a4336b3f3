"""Every query with a reference statement returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from repolens import jobs
from repolens.operators import reference_sql as R
from tests.compare import assert_same_rows, duck

def _stream_domain_counts(spark, data_dir):
    """Feed the raw listing to the streaming cleaner in three batches of src_row ranges."""
    from pyspark.sql import functions as F

    from repolens.session import scratch_dir
    from repolens.streaming import listing

    out = scratch_dir(spark, "stream-test")
    raw = spark.read.parquet(f"{data_dir}/repo_crawl.parquet")
    lo, hi = raw.agg(F.min("src_row"), F.max("src_row")).first()
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    parts = [raw.filter(F.col("src_row") <= cut1),
             raw.filter((F.col("src_row") > cut1) & (F.col("src_row") <= cut2)),
             raw.filter(F.col("src_row") > cut2)]
    for i, part in enumerate(parts):
        listing.process_batch(part, i, out)
    return listing.read_domain_counts(spark, out)


STREAMING = {"stream_domain_repo_counts": _stream_domain_counts}

CASES = {
    "clean_listing": (jobs.clean_listing, R.CLEAN_LISTING),
    "dedup_keep_first": (jobs.dedup_keep_first, R.DEDUP_KEEP_FIRST),
    "rejected_rows": (jobs.rejected_rows, R.REJECTED_ROWS),
    "cleaning_audit": (jobs.cleaning_audit, R.CLEANING_AUDIT),
    "audit_by_source_file": (jobs.audit_by_source_file, R.AUDIT_BY_SOURCE_FILE),
    "repo_dates_and_age": (jobs.repo_dates_and_age, R.REPO_DATES_AND_AGE),
    "engagement_rates": (jobs.engagement_rates, R.ENGAGEMENT_RATES),
    "activity_flags": (jobs.activity_flags, R.ACTIVITY_FLAGS),
    "star_and_size_tiers": (jobs.star_and_size_tiers, R.STAR_AND_SIZE_TIERS),
    "topic_lists": (jobs.topic_lists, R.TOPIC_LISTS),
    "ownership_flags": (jobs.ownership_flags, R.OWNERSHIP_FLAGS),
    "popularity_score": (jobs.popularity_score, R.POPULARITY_SCORE),
    "stars_vs_forks": (jobs.stars_vs_forks, R.STARS_VS_FORKS),
    "transform_stage": (jobs.transform_stage, R.TRANSFORM_STAGE),
    "stg_repos": (jobs.stg_repos, R.STG_REPOS),
    "int_language_stats": (jobs.int_language_stats, R.INT_LANGUAGE_STATS),
    "int_domain_language": (jobs.int_domain_language, R.INT_DOMAIN_LANGUAGE),
    "mart_kpis": (jobs.mart_kpis, R.MART_KPIS),
    "mart_domain": (jobs.mart_domain, R.MART_DOMAIN),
    "mart_language": (jobs.mart_language, R.MART_LANGUAGE),
    "mart_owner_type": (jobs.mart_owner_type, R.MART_OWNER_TYPE),
    "mart_license": (jobs.mart_license, R.MART_LICENSE),
    "mart_star_tier": (jobs.mart_star_tier, R.MART_STAR_TIER),
    "mart_creation_trend": (jobs.mart_creation_trend, R.MART_CREATION_TREND),
    "mart_activity_by_domain": (jobs.mart_activity_by_domain, R.MART_ACTIVITY_BY_DOMAIN),
    "mart_top_repos": (jobs.mart_top_repos, R.MART_TOP_REPOS),
    "mart_engagement": (jobs.mart_engagement, R.MART_ENGAGEMENT),
    "mart_topics_frequency": (jobs.mart_topics_frequency, R.MART_TOPICS_FREQUENCY),
    "mart_default_branch": (jobs.mart_default_branch, R.MART_DEFAULT_BRANCH),
    "domain_language_stars_long": (jobs.domain_language_stars_long, R.DOMAIN_LANGUAGE_STARS_LONG),
    "stars_by_domain": (jobs.stars_by_domain, R.STARS_BY_DOMAIN),
    "yearly_trend": (jobs.yearly_trend, R.YEARLY_TREND),
    "base_measures_by_domain": (jobs.base_measures_by_domain, R.BASE_MEASURES_BY_DOMAIN),
    "activity_measures_by_domain": (jobs.activity_measures_by_domain, R.ACTIVITY_MEASURES_BY_DOMAIN),
    "ownership_measures_by_domain": (jobs.ownership_measures_by_domain, R.OWNERSHIP_MEASURES_BY_DOMAIN),
    "star_decomposition": (jobs.star_decomposition, R.STAR_DECOMPOSITION),
    "domain_rank": (jobs.domain_rank, R.DOMAIN_RANK),
    "top_n_dense": (jobs.top_n_dense, R.TOP_N_DENSE),
    "yoy_growth": (jobs.yoy_growth, R.YOY_GROWTH),
    "cumulative_repos": (jobs.cumulative_repos, R.CUMULATIVE_REPOS),
    "tier_counts": (jobs.tier_counts, R.TIER_COUNTS),
    "activity_rates": (jobs.activity_rates, R.ACTIVITY_RATES),
    "headline_rates": (jobs.headline_rates, R.HEADLINE_RATES),
    "owner_split": (jobs.owner_split, R.OWNER_SPLIT),
    "key_influencers": (jobs.key_influencers, R.KEY_INFLUENCERS),
    "leaders": (jobs.leaders, R.LEADERS),
    "quality_report": (jobs.quality_report, R.QUALITY_REPORT),
    "repos_in_top_domains": (jobs.repos_in_top_domains, R.REPOS_IN_TOP_DOMAINS),
    "top_topics": (jobs.top_topics, R.TOP_TOPICS),
    "slice_detail_rows": (jobs.slice_detail_rows, R.SLICE_DETAIL_ROWS),
    "slice_measures": (jobs.slice_measures, R.SLICE_MEASURES),
    "slice_yoy_growth": (jobs.slice_yoy_growth, R.SLICE_YOY_GROWTH),
    "overview": (jobs.overview, R.OVERVIEW),
    "null_profile": (jobs.null_profile, R.NULL_PROFILE),
    "stars_histogram": (jobs.stars_histogram, R.STARS_HISTOGRAM),
    "log_stars_histogram": (jobs.log_stars_histogram, R.LOG_STARS_HISTOGRAM),
    "top_languages": (jobs.top_languages, R.TOP_LANGUAGES),
    "top_languages_web": (jobs.top_languages_web, R.TOP_LANGUAGES_WEB),
    "top_language_heatmap": (jobs.top_language_heatmap, R.TOP_LANGUAGE_HEATMAP),
    "activity_breakdown": (jobs.activity_breakdown, R.ACTIVITY_BREAKDOWN),
    "domain_leaderboard": (jobs.domain_leaderboard, R.DOMAIN_LEADERBOARD),
    "repo_leaderboard": (jobs.repo_leaderboard, R.REPO_LEADERBOARD),
    "fact_with_dimensions": (jobs.fact_with_dimensions, R.FACT_WITH_DIMENSIONS),
    "export_csv_layers": (jobs.export_csv_layers, R.EXPORT_CSV_LAYERS),
    "stream_domain_repo_counts": (None, R.STREAM_DOMAIN_REPO_COUNTS),
    "drop_file_checks": (jobs.drop_file_checks, R.DROP_FILE_CHECKS),
    "load_stage": (jobs.load_stage_job, R.LOAD_STAGE),
    "refresh_all_layers": (jobs.refresh_all_layers_job, R.REFRESH_ALL_LAYERS),
    "late_delivery_batches": (jobs.late_delivery_batches, R.LATE_DELIVERY_BATCHES),
    "duplicate_conflicts": (jobs.duplicate_conflicts, R.DUPLICATE_CONFLICTS),
    "owner_concentration": (jobs.owner_concentration, R.OWNER_CONCENTRATION),
    "repo_history": (jobs.repo_history, R.REPO_HISTORY),
    "topic_pairs": (jobs.topic_pairs, R.TOPIC_PAIRS),
    "domain_overlap": (jobs.domain_overlap, R.DOMAIN_OVERLAP),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    if job is None:
        job = STREAMING[name]
    data_dir = os.path.join(data_root, scale)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)
