"""Reading plain CSV files, whose records never span lines, with many tasks per file.

Spark cuts such files into splits and reads each in a task of its own. Records still get their place in
the file: a first pass counts the lines of every split, the counts give each split the number of lines
before it, and the second pass adds a line's place within its split. Numbers therefore don't depend on
where the files are cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.schema import RAW_COLUMNS
from repolens.session import scratch_dir
from repolens.sources.csv_drops import header_fields, is_blank, record_fields, records_to_columns
from repolens.sources.extract import run_timestamp
from repolens.sources.tables import read_table, write_table

SPLIT = ["path", "start"]
_ROW_IN_TASK = (1 << 33) - 1  # monotonically_increasing_id keeps a row's place within its task in these bits


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep Spark from cutting the same files differently when the number of executors changes."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line with its file, the start of its split and its place within the task."""
    return spark.read.text(paths).select(
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_TASK)).alias("at"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def _splits(lines: DataFrame) -> DataFrame:
    """One row per split: its first line's place in the task, its length, the lines before it and its file's header.

    The windows run over splits, of which there is one per hundred megabytes or so.
    """
    filled = F.when(~is_blank(F.col("line")), F.col("at"))
    counts = lines.groupBy("source_file", *SPLIT).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("size"), F.min_by("line", filled).alias("head"), F.min(filled).alias("head_at")
    )
    before = F.sum("size").over(Window.orderBy("source_file", *SPLIT)) - F.col("size")
    header = F.first("head").over(Window.partitionBy("path").orderBy("start"))
    return counts.select(*SPLIT, "first", "size", before.alias("before"), F.when(F.col("start") == 0, F.col("head_at")).alias("head_at"), header_fields(header).alias("header"))


def load_plain_csv(spark: SparkSession, paths: str | list[str], root: str, name: str, extracted_at: str | None = None) -> DataFrame:
    """Replace the raw table ``name`` under ``root`` with the records of all files, and return it.

    ``src_row`` is a line's number over all files in name order, header and blank lines included, so it
    is unique and follows the input. Fields are matched to columns by each file's own header; missing
    tokens become NULL, and all other text stays exactly as it is. Lines end in LF or CRLF.
    """
    with steady_splits(spark):
        lines = _lines(spark, paths)
        scratch = scratch_dir(spark, "splits")
        write_table(_splits(lines), scratch, "splits")  # stored, so that Spark knows whether it can be broadcast
        place = F.col("at") - F.col("first")
        moved = F.raise_error(F.lit("the files changed while they were read"))
        rows = (
            lines.join(read_table(spark, scratch, "splits"), SPLIT, "left")
            .withColumn("src_row", F.when((place >= 0) & (place < F.col("size")), F.col("before") + place + 1).otherwise(moved))
            .filter(~F.col("at").eqNullSafe(F.col("head_at")) & ~is_blank(F.col("line")))
            .select("src_row", "source_file", "header", record_fields(F.col("line")).alias("fields"))
        )
        stamped = records_to_columns(rows).withColumn("extracted_at", F.lit(extracted_at or run_timestamp()))
        write_table(stamped.select(*RAW_COLUMNS), root, name)
    return read_table(spark, root, name)
