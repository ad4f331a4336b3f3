"""Continuous ingestion of delivered CSV files into the raw layer.

Files landing in a folder are read as a stream of whole-text files, parsed
with the same Spark expressions as the batch extract, and appended to the
raw table one micro-batch at a time.  Progress lives in the query's
checkpoint, and each micro-batch writes its own partition of the raw table
with ``overwrite``, so a batch replayed after a failure replaces its earlier
partial output: no file is loaded twice and none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repolens.schema import RAW_COLUMNS
from repolens.sources.csv_drops import parse_records, records_to_columns
from repolens.sources.extract import file_ranks, run_timestamp

# src_row = batch number (high bits) | file rank within the batch | record number.
# A text value is shorter than 2^31 bytes and a record takes two at least, so a file's records fit.
FILE_BITS = 12
RECORD_BITS = 30


def drop_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered files as a stream: ``file_name``, ``delivered_at`` (arrival time) and ``body``."""
    if files_per_batch >= 1 << FILE_BITS:
        raise ValueError(f"files_per_batch must be below {1 << FILE_BITS}")
    return (spark.readStream.format("text")
                 .option("wholetext", "true")
                 .option("maxFilesPerTrigger", files_per_batch)
                 .load(landing_dir)
                 .select(F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_modification_time").alias("delivered_at"),
                         F.col("value").alias("body")))


def landed_drops(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered files that another job lands as rows of Parquet tables; all that have arrived are one batch."""
    return spark.readStream.schema("file_name string, delivered_at timestamp, body string").parquet(landing_dir)


def _batch_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    # Ranks meet whole files, one row each, so no parsed row is shuffled for them.
    ranked = batch.select("file_name", "body").join(file_ranks(batch, ["delivered_at", "file_name"]), "file_name", "inner")
    rows = records_to_columns(parse_records(ranked))
    src_row = (F.shiftleft(F.lit(batch_id + 1).cast("bigint"), FILE_BITS + RECORD_BITS)
               + F.shiftleft(F.col("file_rank"), RECORD_BITS) + F.col("record_no"))
    return rows.select(src_row.alias("src_row"), *RAW_COLUMNS[1:-2],
                       F.lit(run_timestamp()).alias("extracted_at"), F.col("file_name").alias("source_file"))


def start_drop_ingest(stream: DataFrame, raw_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start appending arriving files to ``raw_dir`` (one partition per micro-batch)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (_batch_rows(batch, batch_id).write.mode("overwrite")
            .parquet(f"{raw_dir.rstrip('/')}/batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw rows ingested so far."""
    return spark.read.parquet(raw_dir).select(*RAW_COLUMNS)
