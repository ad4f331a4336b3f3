"""CSV export of stored layers, with dates and lists flattened to text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are written in UTC as 2015-11-07 01:19:20+00:00.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ssxxx"
# Edge spaces are data (full names such as "owner/repo "), so the writer must not trim them.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Timestamps to text and every list column joined with commas.

    Timestamps are formatted in the session time zone, which the jobs pin
    to UTC, so the offset always reads ``+00:00``.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, TIMESTAMP_TEXT)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, ",")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> str:
    """Write one headered CSV folder, quoting fields with commas, quotes or line breaks.

    Mode ``overwrite`` replaces earlier files, so a rerun never appends.
    """
    flatten_for_csv(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_exported(spark, path: str) -> DataFrame:
    """Read an exported CSV folder back as text; empty fields stay empty text."""
    return (spark.read.options(**CSV_OPTIONS)
                 .option("multiLine", "true")
                 .option("nullValue", "\u0000")
                 .csv(path))
