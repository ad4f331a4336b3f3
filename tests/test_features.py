"""Derived features on a small made-up listing and on edge values."""

from __future__ import annotations

import pytest

from repolens.operators import explore, features, marts, measures
from repolens.operators.quality import quality_report
from tests.rows import raw_rows

# Made-up repositories with round numbers, 100 and 450 days old at the reference date.
LISTING = [
    dict(full_name="lab/kite", domain="DevOps", stars="1000", forks="250", open_issues="10", license=None,
         created_at="2025-12-05T00:00:00Z", updated_at="2026-03-13T00:00:00Z", pushed_at="2026-03-05T00:00:00Z",
         owner_type="User", topics="solo"),
    dict(full_name="lab/moss", stars="60000", forks="6000", open_issues="600", language=None,
         created_at="2024-12-20T00:00:00Z", updated_at="2026-03-14T12:00:00Z", pushed_at="2025-01-14T00:00:00Z",
         topics="a,b,c,d"),
    dict(full_name="lab/kite", stars="7"),
]


@pytest.fixture(scope="module")
def listing(spark):
    return features.processed_repos(raw_rows(spark, LISTING)).cache()


def test_features_of_a_small_listing(listing):
    got = {r.full_name: r for r in listing.collect()}
    expect = {
        "lab/kite": ("Q4", 100, 0.3, 2, 10, 0.25, 0.01, 10.0, 2.5, True, False, "Rising (<5K)", 5.8, False, 1),
        "lab/moss": ("Q4", 450, 1.2, 0, 425, 0.1, 0.01, 133.33, 13.3333, False, True, "Hot (50K-100K)", 100.0, True, 4),
    }
    assert set(got) == set(expect)
    for name, e in expect.items():
        r = got[name]
        assert (r.created_quarter, r.age_days, r.age_years, r.days_since_update, r.days_since_push, r.fork_ratio,
                r.issues_per_star, r.stars_per_day, r.forks_per_day, r.is_active, r.is_stale, r.star_tier,
                r.popularity_score, r.is_org, r.topics_count) == e, name
    assert got["lab/moss"].language == "Unknown" and got["lab/kite"].license == "No License"


def test_score_caps_interpolate(listing):
    caps = features.score_caps(features.score_values(listing)).collect()[0]
    assert (round(caps.p99_stars, 6), round(caps.p99_forks, 6), caps.max_topics) == (59410.0, 5942.5, 4)


def test_kpis_of_a_small_listing(listing):
    k = marts.mart_kpis(listing).collect()[0]
    assert (k.total_repos, k.total_stars, k.total_forks, k.total_open_issues) == (2, 61000, 6250, 610)
    assert (k.avg_stars, k.median_stars) == (30500.0, 30500.0)


def test_clean_rows_break_no_quality_rule(listing):
    report = {r.rule: r.violations for r in quality_report(listing).collect()}
    assert len(report) == 11
    assert all(v == 0 for v in report.values()), report


def test_dates_followed_by_a_line_break_are_not_dates(spark):
    row = features.processed_repos(raw_rows(spark, [{"created_at": "2020-01-01\n"}])).first()
    assert row.created_at is None


def test_values_on_a_bin_edge_start_that_bin(spark):
    stars = spark.createDataFrame([(0,), (33,), (55,)], "stars bigint")
    bins = {r.bin: r.nb_repos for r in explore.stars_histogram(stars, 50).collect() if r.nb_repos}
    assert bins == {1: 1, 31: 1, 50: 1}


def test_leaderboard_without_any_star(spark):
    rows = features.processed_repos(raw_rows(spark, [{"stars": "0"}]))
    assert explore.repo_leaderboard(rows).first().pct_of_max is None


def test_more_than_ten_thousand_languages(spark):
    table = spark.range(10_001).selectExpr("'d' AS domain", "concat('l', id) AS language", "id AS stars")
    total = explore.domain_language_long(table).selectExpr("count(*)", "sum(total_stars)").first()
    assert tuple(total) == (10_001, 50_005_000)
    assert len(marts.pivot_values(table, "language")) == 10_001


def test_dates_and_ages(spark):
    raw = raw_rows(spark, [
        {"full_name": "a/1", "created_at": "2026-03-14T12:00:00Z"},
        {"full_name": "a/2", "created_at": "2026-03-15T00:30:00Z"},
        {"full_name": "a/3", "created_at": "2019-02-30T10:00:00Z"},
        {"full_name": "a/4", "created_at": "2020-01-01 10:00:00+02:00"},
        {"full_name": "a/5", "created_at": "2020-01-01"},
        {"full_name": "a/6", "created_at": "not-a-date"},
        {"full_name": "a/7", "created_at": "2020-01-01T10:00:00.5Z"},
    ])
    out = {r.full_name: r for r in features.processed_repos(raw).collect()}
    assert (out["a/1"].age_days, out["a/1"].stars_per_day) == (0, 100.0)
    assert (out["a/2"].age_days, out["a/2"].stars_per_day) == (-1, -100.0)
    assert out["a/3"].created_at is None and out["a/3"].age_days is None and out["a/3"].stars_per_day is None
    assert out["a/4"].created_at.hour == 8
    assert (out["a/5"].created_year, out["a/5"].created_quarter) == (2020, "Q1")
    assert out["a/6"].created_quarter is None


def test_activity_and_tiers(spark):
    pushes = {"a/90": "2025-12-15T00:00:00Z", "a/91": "2025-12-14T00:00:00Z", "a/365": "2025-03-15T00:00:00Z",
              "a/366": "2025-03-14T00:00:00Z", "a/null": None}
    rows = [{"full_name": k, "pushed_at": v} for k, v in pushes.items()]
    rows += [{"full_name": f"s/{s}", "stars": str(s)} for s in (0, 1, 5000, 5001, 100000, 100001)]
    rows += [{"full_name": f"z/{z}", "size_kb": str(z)} for z in (-1, 0, 1000, 1001)]
    out = {r.full_name: r for r in features.processed_repos(raw_rows(spark, rows)).collect()}
    flags = {k: (out[k].is_active, out[k].is_stale) for k in pushes}
    assert flags == {"a/90": (True, False), "a/91": (False, False), "a/365": (False, False),
                     "a/366": (False, True), "a/null": (False, False)}
    assert [out[f"s/{s}"].star_tier for s in (0, 1, 5000, 5001, 100000, 100001)] == [
        None, "Rising (<5K)", "Rising (<5K)", "Popular (5K-20K)", "Hot (50K-100K)", "Legendary (100K+)"]
    assert [out[f"z/{z}"].size_tier for z in (-1, 0, 1000, 1001)] == [None, "Tiny (<1MB)", "Tiny (<1MB)", "Small (1-10MB)"]


def test_topics(spark):
    raw = raw_rows(spark, [{"full_name": "a/1", "topics": "a, b,,a"}, {"full_name": "a/2", "topics": " , "},
                           {"full_name": "a/3", "topics": None}, {"full_name": "a/4", "topics": "rust,RUST"}])
    out = {r.full_name: (r.topics_list, r.topics_count, r.has_topics)
           for r in features.processed_repos(raw).collect()}
    assert out == {"a/1": (["a", "b", "a"], 3, True), "a/2": ([], 0, False), "a/3": ([], 0, False),
                   "a/4": (["rust", "RUST"], 2, True)}


def test_score_is_null_without_forks(spark):
    raw = raw_rows(spark, [{"full_name": f"a/{i}", "forks": "0", "topics": ""} for i in range(3)])
    out = features.processed_repos(raw).collect()
    assert all(r.popularity_score is None for r in out)


def test_license_top_twenty_shares(spark):
    raw = raw_rows(spark, [{"full_name": f"a/{i}", "license": f"L{i % 21:02d}"} for i in range(42)])
    m = marts.mart_license(features.processed_repos(raw)).collect()
    assert len(m) == 20 and abs(sum(r.repos_share_pct for r in m) - 100) < 0.1


def test_ties_at_the_cut(spark):
    raw = raw_rows(spark, [{"full_name": f"a/{i}", "stars": "500" if i < 3 else str(100 - i)} for i in range(12)])
    p = features.processed_repos(raw)
    top = marts.mart_top_repos(p, k=2).collect()
    assert [r.full_name for r in top] == ["a/0", "a/1"]
    dense = measures.top_n_dense(marts.stg_repos(p), n=1).collect()
    assert sorted(r.full_name for r in dense) == ["a/0", "a/1", "a/2"]


def test_empty_tier_and_equal_histogram(spark):
    raw = raw_rows(spark, [{"full_name": f"a/{i}", "stars": "7"} for i in range(4)])
    p = features.processed_repos(raw)
    tiers = explore.tier_counts(p).collect()
    assert [r.nb_repos for r in tiers] == [4, 0, 0, 0, 0]
    assert marts.mart_star_tier(p).count() == 1
    h = explore.stars_histogram(p).collect()
    assert len(h) == 50 and h[0].bin_start == 6.5 and h[-1].bin_end == 7.5
    assert sum(r.nb_repos for r in h) == 4


def test_yoy_across_a_gap(spark):
    raw = raw_rows(spark, [{"full_name": f"a/{y}/{i}", "created_at": f"{y}-06-01T00:00:00Z"}
                           for y, n in ((2010, 2), (2011, 3), (2013, 1)) for i in range(n)])
    out = {r.created_year: (r.prev_nb_repos, r.yoy_pct)
           for r in measures.yoy_growth(marts.stg_repos(features.processed_repos(raw))).collect()}
    assert out == {2010: (0, None), 2011: (2, 50.0), 2013: (0, None)}


def test_leaderboard_groups(spark):
    doms = ["Python", "Deep Learning", "Rust", "Java"]
    raw = raw_rows(spark, [{"full_name": f"a/{d}", "domain": d, "stars": str(409518 - i)} for i, d in enumerate(doms)])
    out = {r.domain: (r.domain_group, r.stars_label) for r in
           explore.repo_leaderboard(features.processed_repos(raw)).collect()}
    assert out["Python"] == ("python", "409.5K")
    assert [out[d][0] for d in doms] == ["python", "ml", "go_rust", "other"]


def test_no_python_in_plans(listing):
    plan = listing.transform(marts.mart_domain)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_slice_repos_parameters(listing):
    from repolens.operators.slicing import slice_repos
    assert slice_repos(listing, domains=["DevOps"]).count() == 1
    assert slice_repos(listing, domains=[], languages=[None]).count() == 2
    assert slice_repos(listing, year_from=2025, year_to=2025).count() == 1
    assert slice_repos(listing, year_from=2025, year_to=2013).count() == 0
    assert slice_repos(listing, active=False, stale=True).count() == 1
