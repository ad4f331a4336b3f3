"""The three pipeline stages and the full refresh.

Each stage reads the previous stage's stored table and replaces its own
outputs in full, so a rerun never appends and a stage can run alone.  The
processed table is stored before the published tables are computed: the
popularity score depends on the whole cleaned table, and every published
table then reads the same stored rows instead of re-running the cleaning.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import cleaning, features, marts
from repolens.session import prepare
from repolens.sources.export import export_csv
from repolens.sources.extract import raw_from_drops
from repolens.sources.tables import read_table, table_exists, write_table, write_table_counted

log = logging.getLogger("repolens.stages")

RAW = "raw_repos"
PROCESSED = "processed_repos"
REJECTED = "rejected_repos"
# One-row tables naming the extraction that a stored layer comes from.
RAW_RUN = "raw_run"
PROCESSED_RUN = "processed_run"
LAYERS = [("raw", RAW), ("processed", PROCESSED)] + [(layer, name) for name, (layer, _) in marts.PUBLISHED.items()]
MANIFEST_SCHEMA = "layer string, table_name string, row_count bigint"


def _count(spark: SparkSession, root: str, name: str) -> int:
    return read_table(spark, root, name).count()


def extract_stage(spark: SparkSession, drops: DataFrame, root: str, extracted_at: str | None = None) -> DataFrame:
    """Parse every delivered file into ``raw_repos``, replacing it; returns the stored rows."""
    prepare(spark)
    write_table(spark.createDataFrame([(uuid.uuid4().hex,)], "run_id string"), root, RAW_RUN)
    n = write_table_counted(raw_from_drops(drops, extracted_at), root, RAW)
    log.info("extract: %d rows read into %s", n, RAW)
    return read_table(spark, root, RAW)


def transform_stage(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Clean and enrich the stored raw layer into ``processed_repos``, replacing it.

    Removed rows go to a quarantine table beside it, with the rule that removed them.
    """
    processed = transform_table(spark, read_table(spark, root, RAW), root, as_of)
    if table_exists(spark, root, RAW_RUN):
        write_table(read_table(spark, root, RAW_RUN), root, PROCESSED_RUN)
    return processed


def transform_table(spark: SparkSession, raw: DataFrame, root: str, as_of: str | None = None) -> DataFrame:
    """Store the processed rows of any raw listing under ``root``, and its removed rows beside them."""
    prepare(spark)
    kept = write_table_counted(features.processed_repos(raw, as_of), root, PROCESSED)
    removed = write_table_counted(cleaning.rejected_rows(raw), root, REJECTED)
    log.info("transform: %d rows kept, %d removed", kept, removed)
    return read_table(spark, root, PROCESSED)


# Independent published tables written at the same time; each is a separate Spark job.
PARALLEL_WRITES = 4


def load_stage(spark: SparkSession, root: str, csv_root: str | None = None,
               parallel: int = PARALLEL_WRITES) -> DataFrame:
    """Publish the sixteen tables from the stored processed table, each replaced in full,
    also as headered CSV; returns ``table_name`` and ``row_count`` per table.

    Every table reads only the stored processed table, so the writes are
    independent Spark jobs and are submitted a few at a time, which keeps
    the cluster busy while small marts finish.  Row counts are observed
    during the writes.
    """
    prepare(spark)
    processed = read_table(spark, root, PROCESSED)

    def publish(item):
        name, (_layer, build) = item
        n = write_table_counted(build(processed), root, name)
        if csv_root:
            export_csv(read_table(spark, root, name), f"{csv_root.rstrip('/')}/{name}")
        return name, n

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(publish, marts.PUBLISHED.items()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def manifest(spark: SparkSession, root: str, parallel: int = PARALLEL_WRITES) -> DataFrame:
    """Layer, name and stored row count of every stored table of a refresh."""
    def row(item):
        layer, name = item
        return (layer, name, _count(spark, root, name)) if table_exists(spark, root, name) else None

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = [r for r in pool.map(row, LAYERS) if r is not None]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def refresh_all_layers(spark: SparkSession, drops: DataFrame, root: str, as_of: str | None = None,
                       csv_root: str | None = None) -> DataFrame:
    """Full refresh: extract, transform, load in order; any failure stops the run with the error.

    Returns the manifest of the eighteen stored tables.
    """
    extract_stage(spark, drops, root)
    transform_stage(spark, root, as_of)
    load_stage(spark, root, csv_root)
    return manifest(spark, root)


def stored_layers(spark: SparkSession, root: str) -> dict[str, bool]:
    """Which stage outputs are completely stored (a folder without ``_SUCCESS`` does not count)."""
    return {
        "raw": table_exists(spark, root, RAW),
        "processed": table_exists(spark, root, PROCESSED),
        "published": all(table_exists(spark, root, n) for n in marts.PUBLISHED),
    }


def _processed_is_current(spark: SparkSession, root: str) -> bool:
    """Whether the stored processed table was made from the stored raw layer, not an earlier one."""
    if not all(table_exists(spark, root, n) for n in (RAW_RUN, PROCESSED_RUN)):
        return False
    return read_table(spark, root, RAW_RUN).first() == read_table(spark, root, PROCESSED_RUN).first()


def resume_refresh(spark: SparkSession, drops: DataFrame, root: str, as_of: str | None = None,
                   csv_root: str | None = None) -> DataFrame:
    """Resume a refresh that stopped: run only the stages after the last stored layer.

    The raw layer is re-extracted only if it is missing; the processed table
    is rebuilt when it is missing or comes from an earlier extraction;
    the published tables are always rewritten in full, which replaces any
    half-written output.
    """
    state = stored_layers(spark, root)
    if not state["raw"]:
        extract_stage(spark, drops, root)
        transform_stage(spark, root, as_of)
    elif not state["processed"] or not _processed_is_current(spark, root):
        transform_stage(spark, root, as_of)
    load_stage(spark, root, csv_root)
    return manifest(spark, root)


def rejected_table(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table written beside the processed table."""
    return read_table(spark, root, REJECTED).select("src_row", "full_name", "reason")



STAGES = ("extract", "transform", "load")


def run_pipeline(spark: SparkSession, source: str | list[str], root: str, as_of: str | None = None,
                 stages: tuple[str, ...] = STAGES, csv_root: str | None = None) -> DataFrame:
    """Run the chosen stages in order from CSV files at ``source`` into tables under ``root``.

    A stage left out is expected to find its input already stored, so
    ``stages=("load",)`` republishes from the stored processed table.
    Returns the manifest of the stored tables.
    """
    from repolens.sources.csv_files import listing_files

    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    if "extract" in stages:
        extract_stage(spark, listing_files(spark, source), root)
    if "transform" in stages:
        transform_stage(spark, root, as_of)
    if "load" in stages:
        load_stage(spark, root, csv_root)
    return manifest(spark, root)
