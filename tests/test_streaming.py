"""Streaming jobs end with the same rows as the batch jobs, also after a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from repolens.operators import cleaning
from repolens.sources.extract import raw_from_drops
from repolens.sources.seen_names import first_new_rows, store_seen
from repolens.sources.tables import read_table
from repolens.streaming import ingest, listing
from tests.rows import raw_rows


def _land_chunks(raw, landing: str, chunks: int) -> list[str]:
    """Write the raw rows as ``chunks`` files ordered by src_row, dated in that order."""
    raw.repartitionByRange(chunks, "src_row").sortWithinPartitions("src_row").write.parquet(landing)
    files = sorted(f for f in os.listdir(landing) if f.startswith("part-") and f.endswith(".parquet"))
    for i, name in enumerate(files):
        os.utime(os.path.join(landing, name), (1_700_000_000 + 60 * i,) * 2)
    return files


def _sort_key(t):
    return tuple((x is None, str(x)) for x in t)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def test_listing_stream_matches_batch_and_survives_restart(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "odd"), "repo_crawl")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land_chunks(raw, landing, 4)
    # The first run is stopped after its first micro-batch; the second resumes from the checkpoint.
    q = listing.start_listing_clean(listing.raw_stream(spark, landing), out, ckpt, available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    assert listing.read_clean(spark, out).count() > 0
    q = listing.start_listing_clean(listing.raw_stream(spark, landing), out, ckpt)
    q.awaitTermination()
    batch = cleaning.clean_listing(raw)
    cols = batch.columns
    assert _rows(listing.read_clean(spark, out).select(*cols)) == _rows(batch)
    audit = listing.read_audit(spark, out).collect()[0].asDict()
    expect = cleaning.cleaning_audit(raw).collect()[0].asDict()
    assert audit == expect
    counts = sorted(tuple(r) for r in listing.read_domain_counts(spark, out).select("domain", "nb_repos", "total_stars").collect())
    exp_counts = sorted(tuple(r) for r in batch.groupBy("domain").agg(F.count(F.lit(1)), F.sum("stars")).collect())
    assert counts == exp_counts


def test_replayed_batch_does_not_double_rows(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "repo_crawl")
    out = f"{scratch}/out"
    listing.process_batch(raw, 0, out)
    listing.process_batch(raw, 0, out)
    assert listing.read_clean(spark, out).count() == cleaning.clean_listing(raw).count()


def test_names_are_looked_up_without_another_shuffle_of_the_rows(spark, scratch):
    rows = raw_rows(spark, [{"full_name": name} for name in ("o/a", None, "o/b", "o/c", "o/b", "o/a", None, "o/c")])
    path, setting = f"{scratch}/seen", "spark.sql.autoBroadcastJoinThreshold"
    store_seen(first_new_rows(rows.filter("src_row > 5"), path, 0), path, 0)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with more names than can be broadcast
    try:
        new = first_new_rows(rows, path, 1)
        assert new.columns == rows.columns
        assert [(r["src_row"], r["full_name"]) for r in new.collect()] == [(3, "o/b")]
        assert new._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
        assert new._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.set(setting, before)
    assert first_new_rows(rows, f"{scratch}/none", 1).count() == 4


def test_drop_ingest_matches_batch_extract(spark, data_root, scratch):
    drops = read_table(spark, os.path.join(data_root, "sf0.01"), "csv_drops")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for r in drops.select("file_name", F.unix_timestamp("delivered_at").alias("t"), "body").collect():
        path = os.path.join(landing, r.file_name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(r.body)
        os.utime(path, (r.t, r.t))
    q = ingest.start_drop_ingest(ingest.drop_stream(spark, landing), f"{scratch}/raw", f"{scratch}/ckpt")
    q.awaitTermination()
    # A restart with nothing new loads nothing twice.
    q = ingest.start_drop_ingest(ingest.drop_stream(spark, landing), f"{scratch}/raw", f"{scratch}/ckpt")
    q.awaitTermination()
    got = ingest.read_ingested(spark, f"{scratch}/raw")
    want = raw_from_drops(drops)
    fixed = [c for c in want.columns if c not in ("src_row", "extracted_at")]
    assert _rows(got.select(*fixed)) == _rows(want.select(*fixed))
    assert got.select("src_row").distinct().count() == got.count()
