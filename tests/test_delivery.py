"""Delivery-quality reports on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from repolens.operators import delivery, features
from tests.rows import raw_rows


def test_late_batch_is_flagged(spark):
    raw = raw_rows(spark, [{"full_name": f"a/{i}"} for i in range(6)])
    batch = F.when(F.col("src_row") <= 2, "b1.csv").when(F.col("src_row") <= 4, "b2.csv").otherwise("b3.csv")
    stamp = (F.when(F.col("src_row") <= 2, "2026-03-13T10:00:00")
              .when(F.col("src_row") <= 4, "2026-03-14T10:00:00").otherwise("2026-03-12T10:00:00"))
    raw = raw.withColumn("source_file", batch).withColumn("extracted_at", stamp)
    out = {r.source_file: r for r in delivery.late_delivery_batches(raw).collect()}
    assert [out[f].is_late for f in ("b1.csv", "b2.csv", "b3.csv")] == [False, False, True]
    assert (out["b3.csv"].rows, out["b3.csv"].first_src_row, out["b3.csv"].newest_before) == \
        (2, 5, "2026-03-14T10:00:00")


def test_duplicate_conflicts(spark):
    raw = raw_rows(spark, [
        {"full_name": "a/x", "domain": "Go", "stars": "10"},
        {"full_name": "a/x", "domain": " Go ", "stars": "10.0"},
        {"full_name": "a/y", "domain": "Go"},
        {"full_name": "a/y", "domain": "Rust"},
        {"full_name": "a/z"},
        {"full_name": "NA"},
        {"full_name": "None"},
    ])
    out = {r.full_name: r for r in delivery.duplicate_conflicts(raw).collect()}
    assert set(out) == {"a/x", "a/y"}
    assert (out["a/x"].copies, out["a/x"].n_domains, out["a/x"].n_star_values, out["a/x"].conflicting) == \
        (2, 1, 1, False)
    assert out["a/y"].conflicting is True


def test_owner_concentration_by_domain(spark):
    rows = [("Go", "a", 30), ("Go", "a", 20), ("Go", "b", 25), ("Go", "c", 25), ("Go", None, 60), ("Go", "d", 40),
            ("Rust", "a", 0), ("Rust", "e", 0)]
    table = spark.createDataFrame(rows, "domain string, owner_login string, stars bigint")
    out = {(r.domain, r.owner_login): tuple(r)[2:] for r in delivery.owner_concentration_by_domain(table).collect()}
    assert out == {
        ("Go", "a"): (1, 2, 2, 50, 25.0, 25.0),
        ("Go", "d"): (2, 1, 1, 40, 20.0, 45.0),
        ("Go", "b"): (3, 1, 1, 25, 12.5, 70.0),
        ("Go", "c"): (3, 1, 1, 25, 12.5, 70.0),
        ("Rust", "a"): (1, 1, 2, 0, None, None),
        ("Rust", "e"): (1, 1, 1, 0, None, None),
    }


def test_repo_survival(spark):
    lives = [("Go", "2021-01-01", False), ("Go", "2021-06-01", True), ("Go", "2022-02-01", True), ("Go", "2024-02-01", False),
             ("Go", "2019-01-01", True), ("Go", None, True), ("Rust", "2020-01-01", True)]
    table = spark.createDataFrame(lives, "domain string, pushed string, is_stale boolean").select(
        "domain", F.to_timestamp(F.lit("2020-01-01")).alias("created_at"), F.to_timestamp("pushed").alias("pushed_at"), "is_stale")
    out = [tuple(r) for r in delivery.repo_survival(table).orderBy("domain", "life_year").collect()]
    assert out == [("Go", 0, 4, 0, 100.0), ("Go", 1, 4, 1, 75.0), ("Go", 2, 2, 1, 37.5), ("Go", 3, 1, 0, 37.5),
                   ("Go", 4, 1, 0, 37.5), ("Rust", 0, 1, 1, 0.0)]


def test_owner_concentration_shares(spark):
    raw = raw_rows(spark, [{"full_name": f"o{i % 3}/r{i}", "owner_login": f"o{i % 3}", "stars": str(100 * (i + 1))}
                           for i in range(9)])
    out = delivery.owner_concentration(features.processed_repos(raw), k=2).collect()
    assert [r.owner_login for r in out] == ["o2", "o1"]
    assert abs(out[0].stars_share_pct - 1800 / 4500 * 100) < 1e-9
