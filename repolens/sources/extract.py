"""Building the raw layer from delivered CSV files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.schema import HEADER_TO_COLUMN, RAW_COLUMNS
from repolens.sources.csv_drops import header_checks, parse_records, records_to_columns

# Records per file are numbered below this bound; the file's rank fills the high bits.
RECORD_BITS = 32


def run_timestamp() -> str:
    """One ISO time (UTC, no zone) shared by every row of a run."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


def file_ranks(drops: DataFrame, order: list[str]) -> DataFrame:
    """Rank of each delivered file in ``order``, from 1.

    Only the file list (names and arrival times, one row per file, never
    the bodies) is ordered, so this window grows with the number of files.
    """
    return drops.select("file_name", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("file_rank"))


def raw_from_drops(drops: DataFrame, extracted_at: str | None = None,
                   order: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Parse every file into raw rows: 21 text fields, missing tokens as NULL, plus lineage.

    ``src_row`` increases with the file order, then the record position:
    the file's rank shifted left by 32 bits plus the record number.
    """
    stamp = extracted_at or run_timestamp()
    # Ranks meet whole files, one row each, so no parsed row is shuffled for them.
    ranked = drops.select("file_name", "body").join(file_ranks(drops, list(order)), "file_name", "inner")
    rows = records_to_columns(parse_records(ranked))
    src_row = F.shiftleft(F.col("file_rank"), RECORD_BITS) + F.col("record_no")
    return (rows.withColumn("src_row", src_row)
                .withColumn("extracted_at", F.lit(stamp))
                .withColumn("source_file", F.col("file_name"))
                .select(*RAW_COLUMNS))


def drop_file_checks(drops: DataFrame) -> DataFrame:
    """Per delivered file: data record count, header completeness and whether it is a resend.

    A file is a resend when an identical body arrived earlier (smaller
    ``delivered_at``, or the same time and a smaller name).  Bodies are
    compared through a SHA-256 digest, then the earliest file per digest is
    found with a grouped ``min`` instead of comparing bodies pairwise.
    """
    expected = list(HEADER_TO_COLUMN)
    h = header_checks(drops.select("file_name", "body"))
    exp = F.array(*[F.lit(x) for x in expected])
    checks = h.select(
        "file_name", "n_records",
        F.array_sort(F.array_except(exp, F.col("header"))).alias("missing_headers"),
        F.array_sort(F.array_except(F.col("header"), exp)).alias("unexpected_headers"),
        (F.size(F.array_distinct("header")) == F.size("header")).alias("__unique"),
    ).withColumn("header_ok", (F.size("missing_headers") == 0) & (F.size("unexpected_headers") == 0)
                 & F.col("__unique"))
    keyed = drops.select("file_name", "delivered_at", F.sha2(F.col("body"), 256).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min(F.struct("delivered_at", "file_name")).alias("first"))
    resend = (keyed.join(first, "digest", "inner")
                   .select("file_name", (F.col("first.file_name") != F.col("file_name")).alias("is_resend")))
    return (checks.join(resend, "file_name", "inner")
                  .select("file_name", "n_records", "header_ok", "missing_headers",
                          "unexpected_headers", "is_resend"))
