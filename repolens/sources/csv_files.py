"""Reading delivered listing files straight from storage.

Each file is read whole (``wholetext``), which keeps records that span lines
intact, and then parsed by the same expressions as file bodies held in a
table, so byte-order marks, CRLF line ends, blank lines and files whose
columns come in another order are all handled.  A file is parsed by one
task, as Spark's own multi-line CSV reading does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.sources.extract import raw_from_drops


def listing_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per file: ``file_name`` (base name), ``delivered_at`` (modification time), ``body``."""
    return (spark.read.text(paths, wholetext=True)
                 .select(F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_modification_time").alias("delivered_at"),
                         F.col("value").alias("body")))


def read_listing_csv(spark: SparkSession, paths: str | list[str], extracted_at: str | None = None) -> DataFrame:
    """The raw layer from CSV files: 21 text fields renamed by header, missing tokens as NULL,
    ``src_row`` in file-name then record order, and lineage columns."""
    return raw_from_drops(listing_files(spark, paths), extracted_at)
