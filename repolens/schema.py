"""Column names, schemas and fixed label lists shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Reference time for ages and recency unless a caller passes another one.
AS_OF_DEFAULT = "2026-03-15 00:00:00"

# Header names of a delivered listing file mapped to the raw column names,
# in the order the raw layer stores them.
HEADER_TO_COLUMN = {
    "Domain": "domain",
    "Repository Name": "repo_name",
    "Full Name": "full_name",
    "Description": "description",
    "Primary Language": "language",
    "Stars Count": "stars",
    "Forks Count": "forks",
    "Watchers Count": "watchers",
    "Open Issues Count": "open_issues",
    "Has Wiki": "has_wiki",
    "Has Pages": "has_pages",
    "Has Projects": "has_projects",
    "Size (KB)": "size_kb",
    "Created At": "created_at",
    "Updated At": "updated_at",
    "Pushed At": "pushed_at",
    "Default Branch": "default_branch",
    "Owner Login": "owner_login",
    "Owner Type": "owner_type",
    "License": "license",
    "Topics": "topics",
}

SOURCE_COLUMNS = list(HEADER_TO_COLUMN.values())
LINEAGE_COLUMNS = ["extracted_at", "source_file"]
RAW_COLUMNS = ["src_row", *SOURCE_COLUMNS, *LINEAGE_COLUMNS]

RAW_SCHEMA = T.StructType(
    [T.StructField("src_row", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS + LINEAGE_COLUMNS]
)

# Text that a field may hold to mean "missing"; such a field becomes NULL.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

COUNT_COLUMNS = ["stars", "forks", "watchers", "open_issues", "size_kb"]
REQUIRED_COLUMNS = ["repo_name", "domain", "stars", "full_name"]
NON_NEGATIVE_COLUMNS = ["stars", "forks"]
TRIMMED_COLUMNS = ["domain", "owner_type", "language", "license"]
FLAG_COLUMNS = ["has_wiki", "has_pages", "has_projects"]
DATE_COLUMNS = ["created_at", "updated_at", "pushed_at"]
DEFAULTS = {"language": "Unknown", "license": "No License", "topics": ""}
TRUE_TOKENS = ("true", "1")

# Star tiers: right-closed bins on 0, 5000, 20000, 50000, 100000, infinity.
STAR_TIER_EDGES = (0, 5000, 20000, 50000, 100000)
STAR_TIER_LABELS = (
    "Rising (<5K)", "Popular (5K-20K)", "Trending (20K-50K)",
    "Hot (50K-100K)", "Legendary (100K+)",
)
# Size tiers: right-closed bins on -1, 1000, 10000, 100000, infinity (KB).
SIZE_TIER_EDGES = (-1, 1000, 10000, 100000)
SIZE_TIER_LABELS = ("Tiny (<1MB)", "Small (1-10MB)", "Medium (10-100MB)", "Large (100MB+)")

# Columns the processed table adds to the cleaned listing, in stored order.
FEATURE_COLUMNS = [
    "created_year", "created_month", "created_quarter", "age_days", "age_years",
    "days_since_update", "days_since_push", "fork_ratio", "issues_per_star",
    "stars_per_day", "forks_per_day", "is_active", "is_recently_updated", "is_stale",
    "star_tier", "size_tier", "topics_list", "topics_count", "has_topics", "is_org",
    "has_license", "is_open_source_friendly", "popularity_score",
]
PROCESSED_COLUMNS = RAW_COLUMNS + FEATURE_COLUMNS

# The staging table drops free text, raw topics, the topic list and lineage.
STAGING_DROPPED = ("src_row", "description", "topics", "topics_list", "extracted_at", "source_file")
STAGING_COLUMNS = [c for c in PROCESSED_COLUMNS if c not in STAGING_DROPPED]
