"""Pipeline stages: full refresh, rerun without appending, restart after a stop."""

from __future__ import annotations

import os

from repolens import jobs
from repolens.operators import features
from repolens.plans import stages
from repolens.sources.tables import read_table, write_table


def _manifest(df):
    return sorted((r.layer, r.table_name, r.row_count) for r in df.collect())


def test_refresh_rerun_and_restart(spark, data_root, scratch):
    drops = read_table(spark, os.path.join(data_root, "odd"), "csv_drops")
    first = _manifest(stages.refresh_all_layers(spark, drops, f"{scratch}/a", csv_root=f"{scratch}/a/csv"))
    assert len(first) == 18
    again = _manifest(stages.refresh_all_layers(spark, drops, f"{scratch}/a"))
    assert again == first
    raw = read_table(spark, f"{scratch}/a", stages.RAW)
    processed = read_table(spark, f"{scratch}/a", stages.PROCESSED)
    assert processed.count() == features.processed_repos(raw).count()
    assert os.path.isdir(f"{scratch}/a/csv/mart_domain")

    # Stop after the raw layer, leaving a half-written mart behind, then resume.
    stages.extract_stage(spark, drops, f"{scratch}/b")
    write_table(read_table(spark, f"{scratch}/b", stages.RAW).limit(3).select("full_name"), f"{scratch}/b", "mart_kpis")
    resumed = _manifest(stages.resume_refresh(spark, drops, f"{scratch}/b"))
    assert resumed == first
    a = sorted(tuple(r) for r in read_table(spark, f"{scratch}/a", "mart_domain").collect())
    b = sorted(tuple(r) for r in read_table(spark, f"{scratch}/b", "mart_domain").collect())
    assert a == b


def test_load_stage_counts(spark, data_root, scratch):
    drops = read_table(spark, os.path.join(data_root, "sf0.001"), "csv_drops")
    stages.extract_stage(spark, drops, scratch)
    stages.transform_stage(spark, scratch)
    counts = {r.table_name: r.row_count for r in stages.load_stage(spark, scratch).collect()}
    assert len(counts) == 16 and counts["mart_kpis"] == 1
    assert counts["stg_repos"] == read_table(spark, scratch, stages.PROCESSED).count()
    assert read_table(spark, scratch, stages.REJECTED).count() + counts["stg_repos"] == \
        read_table(spark, scratch, stages.RAW).count()


def test_resume_uses_the_latest_extraction(spark, data_root, scratch):
    drops = read_table(spark, os.path.join(data_root, "odd"), "csv_drops")
    stages.refresh_all_layers(spark, drops.limit(0), scratch)
    stages.extract_stage(spark, drops, scratch)  # the second refresh stops here
    stages.resume_refresh(spark, drops, scratch)
    raw = read_table(spark, scratch, stages.RAW)
    assert read_table(spark, scratch, "stg_repos").count() == features.processed_repos(raw).count() > 0


def test_load_job_publishes_the_cleaned_listing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.load_stage_job(spark, folder).collect()}
    assert counts["stg_repos"] == jobs.clean_listing(spark, folder).count()
