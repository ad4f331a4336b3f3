"""Versions of repositories, topic pairs and shared domains on hand-worked rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from repolens.operators import features, history, relations
from tests.rows import raw_rows


def extracted(spark, rows):
    """Raw rows whose last item is the extraction time."""
    made = raw_rows(spark, [r for r, _ in rows])
    times = F.create_map(*[F.lit(x) for i, (_, t) in enumerate(rows, 1) for x in (i, t)])
    return made.withColumn("extracted_at", times[F.col("src_row").cast("int")])


def versions(df):
    return sorted((r["full_name"], r["valid_from"], r["valid_to"], r["is_current"], r["stars"], r["domain"]) for r in df.collect())


def test_history_merges_equal_states_and_keeps_returning_values(spark):
    a = lambda stars, t, **more: ({"full_name": "o/a", "stars": stars, **more}, t)
    rows = [a("5", "2026-01"), a("5", "2026-02"), a("7", "2026-03"), a("5", "2026-04"), ({"full_name": "o/b", "stars": "1"}, "2026-02")]
    assert versions(history.repo_history(extracted(spark, rows))) == [
        ("o/a", "2026-01", "2026-03", False, 5, "Web Development"),
        ("o/a", "2026-03", "2026-04", False, 7, "Web Development"),
        ("o/a", "2026-04", None, True, 5, "Web Development"),
        ("o/b", "2026-02", None, True, 1, "Web Development"),
    ]


def test_late_deliveries_split_and_join_versions(spark):
    a = lambda stars, t, **more: ({"full_name": "o/a", "stars": stars, **more}, t)
    rows = [a("5", "2026-01"), a("5", "2026-03"), a("9", "2026-02")]
    assert [v[1:5] for v in versions(history.repo_history(extracted(spark, rows)))] == [
        ("2026-01", "2026-02", False, 5), ("2026-02", "2026-03", False, 9), ("2026-03", None, True, 5)]
    # The first row of an extraction counts: an invalid one leaves the repository out of that extraction.
    rows += [a("-1", "2026-04"), a("8", "2026-04"), a(None, "2026-05"), a("5", "2026-00")]
    assert [v[1:5] for v in versions(history.repo_history(extracted(spark, rows)))] == [
        ("2026-00", "2026-02", False, 5), ("2026-02", "2026-03", False, 9), ("2026-03", None, True, 5)]


def test_topic_pairs_equal_a_plain_count(spark):
    rng = random.Random(2)
    topics = ["rust", "Rust", "cli", "go", "ünï", "db"] + [f"t{i}" for i in range(20)]
    lists = [rng.sample(topics, rng.randrange(7)) + ["cli"] * rng.randrange(3) for _ in range(150)]
    rows = raw_rows(spark, [{"full_name": f"o/{i}", "topics": ",".join(x)} for i, x in enumerate(lists)])
    sets = [set(x) for x in lists]
    single = Counter(t for x in sets for t in x)
    pairs = Counter(p for x in sets for p in itertools.combinations(sorted(x), 2))
    expected = {(a, b): (n, single[a], single[b], n * len(lists) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    found = relations.topic_pairs(features.processed_repos(rows)).collect()
    assert len(found) == len(expected)
    for a, b, *values in found:
        assert values[:3] == list(expected[a, b][:3]) and abs(values[3] - expected[a, b][3]) < 1e-12


def test_shared_domains_and_the_credited_one(spark):
    listed = lambda name, domain, stars="10": {"full_name": name, "domain": domain, "stars": stars}
    rows = [
        listed("o/1", "B"), listed("o/1", " A "), listed("o/1", "A"), listed("o/1", "C"),
        listed("o/2", "A", "3"), listed("o/2", "B"),
        listed("o/3", "A", "-5"), listed("o/3", "B"),  # dropped by the cleaning: credited to nobody
        listed("o/4", "A"), listed("o/4", "a"), listed("o/5", "B"), listed(None, "A"), listed(None, "B"), listed("o/5", "NA"),
    ]
    found = sorted(map(tuple, relations.domain_overlap(raw_rows(spark, rows)).collect()))
    assert found == [("A", "B", 3, 1, 1, 13), ("A", "C", 1, 0, 0, 10), ("A", "a", 1, 1, 0, 10), ("B", "C", 1, 1, 0, 10)]
