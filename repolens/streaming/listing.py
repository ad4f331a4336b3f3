"""Continuous cleaning of the raw listing, with running domain counts and audit counts.

Each micro-batch of raw rows is cleaned as the batch job does, with one
addition: a full name seen in any earlier batch removes every later row with
that name.  Names already seen lie in buckets of their hashes
(``sources.seen_names``); each batch compares its rows with them and then
stores its own names.  Outputs of batch ``N`` are written
to partitions ``batch_id=N`` with ``overwrite``, so replaying a batch after a
failure gives the same result and never doubles rows.

Running tables (domain counts, audit counts) are stored as one snapshot per
batch: the snapshot of batch ``N - 1`` plus the batch's own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from repolens.operators.cleaning import normalize_missing, validate
from repolens.functions import lenient_integer
from repolens.schema import RAW_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS
from repolens.sources.seen_names import first_new_rows, store_seen

AUDIT_COLUMNS = ["rows_read", "duplicates_removed", "missing_removed", "negative_removed", "rows_kept"]


def raw_stream(spark: SparkSession, raw_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The raw listing as a stream of Parquet files; without ``files_per_batch`` all that have arrived are one batch."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(raw_dir)


def _paths(out_dir: str) -> dict[str, str]:
    root = out_dir.rstrip("/")
    return {k: f"{root}/{k}" for k in ("clean", "seen", "domain_counts", "audit")}


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches stored; None before the first batch.

    Only a missing folder means that there is no history: any other read
    error stops the batch, which would otherwise let repeats in.
    """
    if batch_id == 0:
        return None
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df.filter(F.col("batch_id") < batch_id)


def _latest_snapshot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    earlier = _earlier(spark, path, batch_id)
    if earlier is None:
        return None
    last = earlier.agg(F.max("batch_id")).scalar()
    return earlier.filter(F.col("batch_id") == last).drop("batch_id")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Clean one micro-batch and update the running tables."""
    spark = batch.sparkSession
    p = _paths(out_dir)
    rows = normalize_missing(batch.select(*RAW_COLUMNS))
    firsts = first_new_rows(rows, p["seen"], batch_id).cache()
    kept = validate(firsts)
    kept.write.mode("overwrite").parquet(f"{p['clean']}/batch_id={batch_id}")

    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    negative = (lenient_integer(F.col("stars")) < 0) | (lenient_integer(F.col("forks")) < 0)
    firsts_counts = firsts.agg(F.count(F.lit(1)).alias("n_first"),
                               F.count_if(missing).alias("missing_removed"),
                               F.count_if(~missing & negative).alias("negative_removed"))
    n_read = batch.agg(F.count(F.lit(1))).scalar()
    delta = firsts_counts.select(
        n_read.alias("rows_read"),
        (n_read - F.col("n_first")).alias("duplicates_removed"),
        "missing_removed", "negative_removed",
        (F.col("n_first") - F.col("missing_removed") - F.col("negative_removed")).alias("rows_kept"))
    prev = _latest_snapshot(spark, p["audit"], batch_id)
    audit = delta if prev is None else delta.unionByName(prev.select(*AUDIT_COLUMNS)).agg(
        *[F.sum(c).alias(c) for c in AUDIT_COLUMNS])
    audit.write.mode("overwrite").parquet(f"{p['audit']}/batch_id={batch_id}")

    counts = kept.groupBy("domain").agg(F.count(F.lit(1)).alias("nb_repos"), F.sum("stars").alias("total_stars"))
    prev_counts = _latest_snapshot(spark, p["domain_counts"], batch_id)
    if prev_counts is not None:
        counts = counts.unionByName(prev_counts).groupBy("domain").agg(
            F.sum("nb_repos").alias("nb_repos"), F.sum("total_stars").alias("total_stars"))
    counts.write.mode("overwrite").parquet(f"{p['domain_counts']}/batch_id={batch_id}")
    store_seen(firsts, p["seen"], batch_id)  # last: writing where cached rows were read from drops them from the cache
    firsts.unpersist()


def start_listing_clean(stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start cleaning raw rows as they arrive; outputs go under ``out_dir``."""
    writer = (stream.writeStream
                    .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cleaned rows appended so far."""
    return spark.read.parquet(_paths(out_dir)["clean"]).drop("batch_id")


def _read_latest(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch_id")).scalar()
    return df.filter(F.col("batch_id") == last).drop("batch_id")


def read_domain_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest per-domain repository counts and star totals."""
    return _read_latest(spark, _paths(out_dir)["domain_counts"])


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest running audit counts, with rows removed in all."""
    return _read_latest(spark, _paths(out_dir)["audit"]).withColumn(
        "rows_removed", F.col("rows_read") - F.col("rows_kept"))
