"""Building small raw listings for tests: every field is text, as delivered."""

from __future__ import annotations

from repolens.schema import RAW_SCHEMA, SOURCE_COLUMNS

# Made-up repository used as the base of hand-written test rows.
BASE = {
    "domain": "Web Development", "repo_name": "repo", "full_name": "owner/repo", "description": "text",
    "language": "Go", "stars": "100", "forks": "10", "watchers": "100", "open_issues": "1",
    "has_wiki": "True", "has_pages": "False", "has_projects": "True", "size_kb": "500",
    "created_at": "2015-01-01T00:00:00Z", "updated_at": "2026-03-10T00:00:00Z", "pushed_at": "2026-03-10T00:00:00Z",
    "default_branch": "main", "owner_login": "owner", "owner_type": "Organization", "license": "MIT License",
    "topics": "a,b",
}


def raw_rows(spark, rows: list[dict]):
    """One raw row per dict (missing fields from ``BASE``); ``src_row`` follows list order."""
    data = []
    for i, r in enumerate(rows, start=1):
        full = {**BASE, **r}
        data.append((i, *[full[c] for c in SOURCE_COLUMNS], "2026-03-14T00:00:00", "drop_1.csv"))
    return spark.createDataFrame(data, RAW_SCHEMA)
