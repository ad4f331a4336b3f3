"""Cleaning of the raw listing.

The order of the steps matters and follows the transform stage: missing-value
tokens become NULL, then the first delivered row per full name is kept, then
rows missing a required field are dropped, counts become integers, negative
star or fork counts are dropped, defaults are filled, text is stripped and
flags are parsed.  Dedup comes before validation, so an invalid first row
removes its repository even when a later copy is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import is_true_token, lenient_integer, null_if_missing, strip_unicode
from repolens.schema import (
    COUNT_COLUMNS,
    DEFAULTS,
    FLAG_COLUMNS,
    MISSING_TOKENS,
    NON_NEGATIVE_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
    TRIMMED_COLUMNS,
)


def normalize_missing(df: DataFrame, cols: Sequence[str] = SOURCE_COLUMNS,
                      tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn every field that is exactly a missing-value token into NULL."""
    return df.withColumns({c: null_if_missing(F.col(c), tokens) for c in cols})


def dedup_keep_first(df: DataFrame, keys: Sequence[str] = ("full_name",),
                     order: str = "src_row") -> DataFrame:
    """Keep the row with the smallest ``order`` per key, compared exactly; NULL keys form one group.

    Planned as ``row_number() = 1`` over a window, which Spark runs as a
    partial ``WindowGroupLimit`` before the shuffle and a final one after:
    every map task forwards at most one row per key, so a key that fills a
    large share of the table does not pile up in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (df.withColumn("__first", F.row_number().over(w))
              .filter(F.col("__first") == 1)
              .drop("__first"))


def first_row_marks(df: DataFrame, key: str = "full_name", order: str = "src_row") -> DataFrame:
    """One row per key with the smallest ``order``: ``(order)`` only.

    A grouped ``min`` is combined map-side, so a hot key costs one row per
    map task in the shuffle.
    """
    return df.groupBy(key).agg(F.min(order).alias(order)).select(order)


def drop_missing(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.na.drop(subset=list(cols))


def coerce_counts(df: DataFrame, cols: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Counts as integers: the number the text spells, truncated; junk and NULL give 0."""
    return df.withColumns({c: lenient_integer(F.col(c)) for c in cols})


def filter_non_negative(df: DataFrame, cols: Sequence[str] = NON_NEGATIVE_COLUMNS) -> DataFrame:
    """Keep rows whose ``cols`` are all at least 0."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) >= 0)
    return df.filter(cond)


def fill_defaults(df: DataFrame, defaults: dict[str, str] = DEFAULTS) -> DataFrame:
    """Replace NULL in the given columns with their defaults."""
    return df.na.fill(dict(defaults))


def trim_strings(df: DataFrame, cols: Sequence[str] = TRIMMED_COLUMNS) -> DataFrame:
    """Strip leading and trailing Unicode whitespace."""
    return df.withColumns({c: strip_unicode(F.col(c)) for c in cols})


def parse_flags(df: DataFrame, cols: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Flags: true only for the untrimmed, lower-cased text ``true`` or ``1``."""
    return df.withColumns({c: is_true_token(F.col(c)) for c in cols})


def validate(df: DataFrame) -> DataFrame:
    """Every cleaning step after dedup, in order."""
    return (df.transform(drop_missing)
              .transform(coerce_counts)
              .transform(filter_non_negative)
              .transform(fill_defaults)
              .transform(trim_strings)
              .transform(parse_flags))


def clean_listing(raw: DataFrame) -> DataFrame:
    """The cleaned listing: one row per surviving full name, raw columns retyped."""
    return (raw.select(*RAW_COLUMNS)
               .transform(normalize_missing)
               .transform(dedup_keep_first)
               .transform(validate))


_REASON = "reason"


def classify_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with the cleaning step that removes it, or NULL when it is kept.

    Columns: ``src_row``, the raw ``full_name``, ``source_file``,
    ``extracted_at`` and ``reason`` (``duplicate``, ``missing_required``,
    ``negative_count`` or NULL).  The first row per full name is found with a
    map-side-combined ``min`` and joined back on the unique ``src_row``, so
    the hot key never concentrates in a single task.
    """
    norm = raw.select(
        "src_row",
        F.col("full_name").alias("raw_full_name"),
        "source_file",
        "extracted_at",
        *[null_if_missing(F.col(c)).alias(c) for c in REQUIRED_COLUMNS + ["forks"]],
    )
    firsts = first_row_marks(norm).withColumn("__is_first", F.lit(True))
    marked = norm.join(firsts, "src_row", "left")
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    negative = (lenient_integer(F.col("stars")) < 0) | (lenient_integer(F.col("forks")) < 0)
    reason = (F.when(F.col("__is_first").isNull(), F.lit("duplicate"))
                .when(missing, F.lit("missing_required"))
                .when(negative, F.lit("negative_count")))
    return marked.select(
        "src_row",
        F.col("raw_full_name").alias("full_name"),
        "source_file",
        "extracted_at",
        reason.alias(_REASON),
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: each raw row the cleaning removes, with the first rule that removed it."""
    return (classify_rows(raw)
            .filter(F.col(_REASON).isNotNull())
            .select("src_row", "full_name", _REASON))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row of counts: rows read, removed per rule, kept and removed in all."""
    c = classify_rows(raw)
    r = F.col(_REASON)
    return c.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(r == "duplicate").alias("duplicates_removed"),
        F.count_if(r == "missing_required").alias("missing_removed"),
        F.count_if(r == "negative_count").alias("negative_removed"),
        F.count_if(r.isNull()).alias("rows_kept"),
    ).withColumn("rows_removed", F.col("rows_read") - F.col("rows_kept"))


def audit_by_source_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows read, kept, removed as repeats, otherwise removed,
    and the latest extraction time among its rows."""
    r = F.col(_REASON)
    return (classify_rows(raw)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(r.isNull()).alias("rows_kept"),
                 F.count_if(r == "duplicate").alias("rows_duplicate"),
                 F.count_if(r.isNotNull() & (r != "duplicate")).alias("rows_invalid"),
                 F.max("extracted_at").alias("latest_extracted_at")))
