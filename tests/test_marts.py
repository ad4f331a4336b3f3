"""Marts, measures and quality rules against values worked out by hand on four made-up repositories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repolens.operators import features, marts, measures
from repolens.operators.quality import quality_report
from tests.rows import raw_rows

COLUMNS = """src_row bigint, full_name string, domain string, language string, stars bigint, forks bigint,
    fork_ratio double, age_years double, is_active boolean, is_stale boolean, is_recently_updated boolean,
    days_since_push int, topics_count int, popularity_score double, owner_type string, is_org boolean,
    has_license boolean"""
# Made-up repositories; both domains hold 600 stars.
ROWS = [
    (1, "a/1", "Data", "Go", 100, 10, 0.1, 1.0, True, False, True, 10, 1, 10.0, "Organization", True, True),
    (2, "a/2", "Data", "Go", 300, 60, 0.2, 2.0, False, True, False, 400, 3, 20.0, "User", False, True),
    (3, "a/3", "Data", "Rust", 200, 20, 0.1, 3.0, True, False, True, 20, 2, 30.0, "Organization", True, False),
    (4, "a/4", "Web", "Rust", 600, 60, 0.1, 4.0, True, False, False, 90, 0, 40.0, None, False, False),
]


@pytest.fixture(scope="module")
def repos(spark):
    return spark.createDataFrame(ROWS, COLUMNS).cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_language_statistics(repos):
    assert _rows(marts.int_language_stats(repos)) == [
        ("Rust", 2, 800, 80, 400.0, 400.0, 0.1, 3.5, 1.0, 1.0, 35.0),
        ("Go", 2, 400, 70, 200.0, 200.0, 0.15, 1.5, 0.5, 2.0, 15.0),
    ]


def test_domains_with_equal_stars_share_them_evenly(repos):
    assert _rows(marts.mart_domain(repos)) == [
        ("Data", 3, 600, 90, 200.0, 300, 2.0, 0.67, 20.0, 2.0, 0.67, 50.0),
        ("Web", 1, 600, 60, 600.0, 600, 4.0, 1.0, 40.0, 0.0, 0.0, 50.0),
    ]


def test_activity_by_domain(repos):
    assert _rows(marts.mart_activity_by_domain(repos)) == [
        ("Data", 2, 1, 3, 143.3, 66.7, 33.3), ("Web", 1, 0, 1, 90.0, 100.0, 0.0)]


def test_owner_types_leave_out_unknown_owners(repos):
    assert _rows(marts.mart_owner_type(repos)) == [
        ("Organization", 2, 300, 150.0, 20.0, 1.0, 0.5), ("User", 1, 300, 300.0, 20.0, 0.0, 1.0)]


def test_topics_of_equal_frequency_keep_their_first_appearance(spark):
    lists = spark.createDataFrame([(1, ["z", "a"]), (2, ["a", "z"]), (3, ["b"])], "src_row bigint, topics_list array<string>")
    assert _rows(marts.mart_topics_frequency(lists)) == [("z", 2, 1), ("a", 2, 2), ("b", 1, 3)]


def test_report_measures(repos):
    third = 100 / 3
    base = {r[0]: r[1:] for r in _rows(measures.base_measures(repos))}
    assert base["Data"] == pytest.approx((3, 600, 200.0, 200.0, 0.4 / 3, 20.0))
    activity = {r[0]: r[1:] for r in _rows(measures.activity_measures(repos))}
    assert activity["Data"] == pytest.approx((2 * third, third, 2 * third)) and activity["Web"] == (100.0, 0.0, 0.0)
    ownership = {r[0]: r[1:] for r in _rows(measures.ownership_measures(repos))}
    assert ownership["Data"] == pytest.approx((2 * third, 2 * third)) and ownership["Web"] == (0.0, 0.0)


def test_star_tree_and_influence(repos):
    tree = {tuple(r)[:4]: r.total_stars for r in measures.star_decomposition(repos).collect()}
    assert len(tree) == 1 + 2 + 3 + 4
    assert tree[0, None, None, None] == 1200 and tree[1, "Data", None, None] == 600 and tree[2, "Data", "Go", None] == 400
    factors = {r.value: tuple(r)[2:] for r in measures.key_influencers(repos, ["language"]).collect()}
    assert factors == {"Rust": (2, 400.0, 200.0, 200.0, 1), "Go": (2, 200.0, 400.0, -200.0, 2)}


def test_equal_domains_share_a_rank(spark):
    stars = spark.createDataFrame([("a", 5), ("b", 2), ("b", 3), ("c", 1)], "domain string, stars bigint")
    assert sorted(_rows(measures.domain_rank(stars))) == [("a", 5, 1), ("b", 5, 1), ("c", 1, 3)]


def test_every_quality_rule_fires_once(spark):
    broken = {
        "null_required": ("repo_name", None), "null_language_or_license": ("language", None), "null_flags": ("has_wiki", None),
        "negative_counts": ("open_issues", -1), "age_not_positive": ("age_days", 0), "negative_fork_ratio": ("fork_ratio", -0.1),
        "score_out_of_range": ("popularity_score", 101.0), "null_star_tier": ("star_tier", None),
        "invalid_quarter": ("created_quarter", "Q5"), "negative_stars_per_day": ("stars_per_day", -1.0),
    }
    good = features.processed_repos(raw_rows(spark, [{}])).cache()
    rows = good.union(good)  # the repeated name
    for rule, (column, value) in broken.items():
        kind = good.schema[column].dataType
        rows = rows.union(good.withColumns({"full_name": F.lit(rule), column: F.lit(value).cast(kind)}))
    report = {r.rule: (r.violations, r.passed) for r in quality_report(rows).collect()}
    assert report == {rule: (1, False) for rule in ("duplicate_full_name", *broken)}
