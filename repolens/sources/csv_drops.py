"""Parsing delivered CSV files held as whole-text bodies.

A delivered file is one string: an optional byte-order mark, a header line,
then records.  Fields are comma separated; a field in double quotes may hold
commas, line breaks and doubled quotes; lines end in LF or CRLF and blank
lines may occur.  The parsing is done with Spark's regular-expression
functions, one file per row, so files are parsed in parallel and no row
passes through Python:

1. ``regexp_extract_all`` cuts the body into records, treating a quoted
   field as one token so that line breaks inside quotes stay in the record;
2. a second ``regexp_extract_all`` cuts each record into fields (a comma is
   put in front so that every field match starts with one);
3. quoted fields are unquoted and fields are matched to columns by header
   name, whatever the column order of the file.

The patterns use possessive quantifiers, so long quoted fields do not cause
deep backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions import null_if_missing
from repolens.schema import HEADER_TO_COLUMN, MISSING_TOKENS

# Text after a closing quote belongs to the field; a quote that is never closed runs to the end of the file.
_QUOTED = r'"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)'
_QUOTED_PARTS = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'
_PLAIN_IN_BODY = r'(?:[^,"\r\n][^,\r\n]*+)?'
_PLAIN_IN_RECORD = r'(?:[^,"][^,]*+)?'
_FIELD_IN_BODY = f"(?:{_QUOTED}|{_PLAIN_IN_BODY})"
# group 1: one record, ended by a line break or the end of the text
RECORD_PATTERN = f"({_FIELD_IN_BODY}(?:,{_FIELD_IN_BODY})*+)(?:\\r\\n|\\n|\\r|\\z)"
# group 1: one field; each match starts at the comma in front of its field
FIELD_PATTERN = f",({_QUOTED}|{_PLAIN_IN_RECORD})"
_BOM = "﻿"


def _records(body: Column) -> Column:
    text = F.regexp_replace(body, f"^{_BOM}", "")
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    inner, rest = (F.regexp_extract(field, _QUOTED_PARTS, part) for part in (1, 2))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def is_blank(record: Column) -> Column:
    return F.regexp_replace(record, r"(?U)\s", "") == ""


def record_fields(record: Column) -> Column:
    """The unquoted values of one record, in file column order."""
    return F.transform(_fields(record), _unquote)


def header_fields(line: Column) -> Column:
    """The column names of a header line, which may start with a byte-order mark."""
    return record_fields(F.regexp_replace(line, f"^{_BOM}", ""))


def parse_records(drops: DataFrame) -> DataFrame:
    """Split each file body into its header fields and its data records.

    Returns one row per data record: ``file_name``, the file's ``header``
    (list of names), ``record_no`` (position among the file's records, from
    1) and ``fields`` (unquoted values, in file column order).  Other
    columns of ``drops`` stay with the rows of their file.
    """
    kept = [c for c in drops.columns if c != "body"]
    recs = drops.select(*kept, F.filter(_records(F.col("body")), lambda r: ~is_blank(r)).alias("recs"))
    with_header = recs.select(
        *kept,
        F.coalesce(record_fields(F.try_element_at("recs", F.lit(1))),
                   F.array().cast("array<string>")).alias("header"),
        F.slice("recs", 2, F.greatest(F.size("recs") - 1, F.lit(0))).alias("data"),
    ).filter(F.col("header").isNotNull())
    rows = with_header.select(*kept, "header", F.posexplode("data").alias("pos", "record"))
    return rows.select(
        *kept, "header",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        record_fields(F.col("record")).alias("fields"),
    )


def header_checks(drops: DataFrame) -> DataFrame:
    """Per file: header names and number of data records."""
    recs = drops.select("file_name", F.filter(_records(F.col("body")), lambda r: ~is_blank(r)).alias("recs"))
    return recs.select(
        "file_name",
        F.coalesce(record_fields(F.try_element_at("recs", F.lit(1))),
                   F.array().cast("array<string>")).alias("header"),
        F.greatest(F.size("recs") - 1, F.lit(0)).cast("bigint").alias("n_records"),
    )


def records_to_columns(parsed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Match fields to the raw column names by header, missing tokens as NULL.

    A header absent from a file gives NULL for that column; a repeated
    header name takes its first position.
    """
    cols = []
    for header, name in HEADER_TO_COLUMN.items():
        idx = F.array_position(F.col("header"), F.lit(header))
        value = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
        cols.append(null_if_missing(value, tokens).alias(name))
    return parsed.select(*[c for c in parsed.columns if c not in ("header", "fields")], *cols)
