"""Rising repositories and suggested topics on hand-worked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from repolens.operators import features, history, suggestions
from tests.rows import raw_rows


def test_gains_compare_with_the_state_of_a_week_ago(spark):
    seen = [  # full name, day, stars
        ("o/a", 29, "150"), ("o/a", 22, "100"), ("o/a", 25, "140"), ("o/a", 3, "10"),
        ("o/b", 27, "60"), ("o/b", 24, "10"),  # nothing a week old: the earliest state counts
        ("o/c", 20, "0"), ("o/c", 28, "7"), ("o/c", 29, "~9k"), ("o/d", 5, "40"),
        ("o/e", 10, "9"), ("o/e", 29, "4"), ("o/e", 29, "900"), ("o/f", 29, None),
    ]
    raw = raw_rows(spark, [{"full_name": name, "stars": stars} for name, _, stars in seen])
    days = F.array(*[F.lit(day) for _, day, _ in seen])
    raw = raw.withColumn("day", F.get(days, F.col("src_row").cast("int") - 1))
    assert sorted(map(tuple, history.trending_repos(raw, today=29).collect())) == [
        ("o/a", 1, 29, 150, 22, 100, 50, 50.0),
        ("o/b", 1, 27, 60, 24, 10, 50, 500.0),
        ("o/c", 3, 28, 7, 20, 0, 7, None),
        ("o/d", 4, 5, 40, 5, 40, 0, 0.0),
        ("o/e", 5, 29, 4, 10, 9, -5, -5 * 100 / 9),
    ]


def test_topics_are_suggested_from_whole_words(spark):
    repo = lambda name, topics, text=None, title="x": {"full_name": name, "topics": topics, "description": text, "repo_name": title}
    rows = [
        repo("o/1", "Machine-Learning,machine learning,c++"), repo("o/2", "machine learning"), repo("o/3", "Machine-Learning,go"),
        repo("o/4", "--,Ünï"),
        repo("o/5", None, "MACHINE... learning in C++, machine learning"), repo("o/6", "", "learning machine", "go-Ünï"),
        repo("o/7", " , ", "learning", "machine"),  # never across name and description
        repo("o/8", "go", "c++"),
    ]
    found = suggestions.suggest_topics(features.processed_repos(raw_rows(spark, rows)))
    assert sorted(map(tuple, found.collect())) == [
        ("o/5", "Machine-Learning", 3), ("o/5", "c++", 1), ("o/6", "go", 2), ("o/6", "Ünï", 1)]
    assert suggestions.suggest_topics(features.processed_repos(raw_rows(spark, rows[4:7]))).count() == 0


def test_words_are_looked_for_once_per_text(spark):
    rows = [{"full_name": "o/1", "topics": "go,machine learning"}, {"full_name": "o/2", "topics": None, "description": "go " * 9}]
    found = suggestions.suggest_topics(features.processed_repos(raw_rows(spark, rows)))
    assert [tuple(r) for r in found.collect()] == [("o/2", "go", 1)]
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    runs = [step for step in steps if "slice(" in step]
    assert runs and not any("regexp_extract_all" in step for step in runs)
