"""Approximate statistics stay within their error bounds; results do not depend on partitioning;
the model ranks every factor."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from repolens import jobs
from repolens.operators import marts


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_score_caps_rank_error(spark, sf):
    approx = jobs.approx_score_caps(spark, sf).collect()[0]
    clean = jobs.clean_listing(spark, sf)
    n = clean.count()
    for col, v in (("stars", approx.p99_stars), ("forks", approx.p99_forks)):
        below = clean.filter(F.col(col) < v).count()
        at_most = clean.filter(F.col(col) <= v).count()
        assert below <= 0.991 * n and at_most >= 0.989 * n, col
    exact_max = jobs.topic_lists(spark, sf).agg(F.max("topics_count")).collect()[0][0]
    assert approx.max_topics == max(exact_max, 1)


def test_language_medians_rank_error(spark, sf):
    p = jobs.transform_stage(spark, sf)
    approx = {r.language: r for r in jobs.approx_language_medians(spark, sf).collect()}
    for r in p.groupBy("language").agg(F.sort_array(F.collect_list("stars")).alias("v")).collect():
        a = approx[r.language]
        m = len(r.v)
        assert a.nb_repos == m
        below = sum(1 for x in r.v if x < a.approx_median_stars)
        at_most = sum(1 for x in r.v if x <= a.approx_median_stars)
        assert below <= 0.51 * m and at_most >= 0.49 * m


def test_distinct_counts_within_five_percent(spark, sf):
    a = jobs.approx_distinct_counts(spark, sf).collect()[0]
    raw = spark.read.parquet(f"{sf}/repo_crawl.parquet")
    p = jobs.transform_stage(spark, sf)
    exact = {
        "approx_full_names": raw.select("full_name").dropna().distinct().count(),
        "approx_owners": raw.select("owner_login").dropna().distinct().count(),
        "approx_topics": p.select(F.explode("topics_list")).distinct().count(),
        "approx_languages": p.select("language").distinct().count(),
    }
    for k, v in exact.items():
        assert abs(a[k] - v) <= 0.05 * v, k


def test_top_topics_are_the_true_top(spark, sf):
    approx = {r.topic: r.approx_frequency for r in jobs.approx_top_topics(spark, sf).collect()}
    exact = {r.topic: r.frequency for r in marts.mart_topics_frequency(jobs.transform_stage(spark, sf), 100).collect()}
    assert len(approx) == 20 and all(approx[t] == exact[t] for t in approx)


def test_results_do_not_depend_on_partitioning(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.mart_domain(spark, sf).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in jobs.mart_domain(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_influence_model_ranks_every_factor(spark, sf):
    out = jobs.star_influencers_model(spark, sf).collect()
    factors = {r.factor for r in out}
    assert len(factors) == 14
    assert sorted({r.factor_rank for r in out})[0] == 1
    assert all(r.nb_repos > 0 and 0.0 <= r.high_star_share <= 1.0 for r in out)


def test_heatmap_grid_and_long_form_laws(spark, sf):
    heat = jobs.top_language_heatmap(spark, sf)
    doms = heat.select("domain").distinct().count()
    assert heat.count() == doms * 8
    long = jobs.domain_language_stars_long(spark, sf)
    p = jobs.transform_stage(spark, sf)
    assert long.count() == p.select("domain").distinct().count() * p.select("language").distinct().count()
    assert long.agg(F.sum("total_stars")).collect()[0][0] == p.agg(F.sum("stars")).collect()[0][0]


def test_wide_matrix_matches_long_form(spark, sf):
    from repolens.operators.marts import pivot_column_names, pivot_values
    p = jobs.transform_stage(spark, sf)
    wide = {r["domain"]: r.asDict() for r in marts.mart_domain_language_matrix(p).collect()}
    values = pivot_values(p, "language")
    names = dict(zip(values, pivot_column_names(values)))
    long = jobs.domain_language_stars_long(spark, sf).collect()
    assert len(long) == len(wide) * len(values)
    for r in long:
        assert wide[r.domain][names[r.language]] == r.total_stars
