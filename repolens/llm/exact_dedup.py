"""Exact copies of texts, found by progressive refinement.

Documents are grouped by text length, then by length and a hash of the first characters; only
documents that still share a group have their whole text hashed. Null texts count as empty. Each
count is combined before it is shuffled, so a group that holds a third of all rows costs each task
one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from repolens.llm.shared import saved

PREFIX_CHARS = 256


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def suspects(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids (column ``id``) of documents that share length and first characters with another row."""
    text = _text(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text).alias("size"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("head"),
    )
    sizes = rows.groupBy("size").count().filter("count > 1")
    rows = rows.join(sizes, "size", "left_semi")
    heads = rows.groupBy("size", "head").count().filter("count > 1")
    return rows.join(heads, ["size", "head"], "left_semi").select("id").distinct()


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays. Rows that repeat both id and text count in
    ``group_size`` and share one decision. A row without an id is compared with none and stays.
    """
    docs = docs.select(F.col(id_col).alias("id"), _text(text_col).alias("text"))
    close = saved(suspects(docs, "id"))
    hashed = saved(docs.join(close, "id", "left_semi").select("id", F.sha2("text", 256).alias("digest")))
    groups = hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = hashed.join(groups.filter("group_size > 1"), "digest")
    found = copies.select("id", "keep_id", "group_size")
    alone = docs.select("id").join(copies.select("id").distinct(), "id", "left_anti")
    return found.union(alone.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long"))).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("keep_id"))
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, all columns unchanged.

    Of equal texts one row stays, with the largest id; of wholly repeated rows one stays as well. A
    row without an id is compared with none and stays.
    """
    key, rank = "copy digest", "copy rank"  # names with spaces do not clash with data columns
    close = saved(suspects(docs, id_col, text_col)).withColumnRenamed("id", key)
    same = docs[id_col] == close[key]
    first = Window.partitionBy(key).orderBy(F.col(id_col).desc_nulls_last())
    kept = (
        docs.join(close, same, "left_semi")
        .withColumn(key, F.sha2(_text(text_col), 256))
        .withColumn(rank, F.row_number().over(first))
        .filter(F.col(rank) == 1)
        .drop(key, rank)
    )
    return docs.join(close, same, "left_anti").union(kept)
