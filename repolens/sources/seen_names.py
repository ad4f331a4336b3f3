"""Full names that earlier batches have brought, kept in buckets of their hashes.

A batch looks its names up in the buckets that they fall into and in no others. Names of a batch lie in
partitions of their own, so that a batch that is repeated after a failure replaces them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.cleaning import dedup_keep_first

BUCKETS = 32


def _bucket() -> Column:
    return F.pmod(F.xxhash64("full_name"), F.lit(BUCKETS)).cast("int")


def first_new_rows(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The first row per full name, by ``src_row``, of the names that no earlier batch has stored under ``path``.

    NULL is a name like any other. Stored names compete with the rows as if they had come before them,
    so whole rows are shuffled once, and not once more to look their names up.

    Only a missing folder means that there is no history: any other read error stops the batch, which
    would otherwise let repeats in.
    """
    if batch_id == 0:
        return dedup_keep_first(rows)
    buckets = [r[0] for r in rows.select(_bucket()).distinct().collect()]
    try:
        seen = rows.sparkSession.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return dedup_keep_first(rows)
    names = seen.filter(F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id)).select("full_name")
    both = rows.withColumn("__place", F.struct(F.lit(1).alias("new"), "src_row")).unionByName(
        names.withColumn("__place", F.struct(F.lit(0).alias("new"), F.lit(None).cast(rows.schema["src_row"].dataType).alias("src_row"))),
        allowMissingColumns=True,
    )
    return dedup_keep_first(both, order="__place").filter("__place.new = 1").select(*rows.columns)


def store_seen(rows: DataFrame, path: str, batch_id: int) -> None:
    """Remember the full names of a batch, which must be new and distinct."""
    (rows.select("full_name", _bucket().alias("bucket"), F.lit(batch_id).alias("batch_id"))
         .repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(path))
