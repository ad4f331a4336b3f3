"""Vectors held in array columns, and query sets too large to be sent to every task at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", zero: bool = True) -> DataFrame:
    """(id, vector) of the rows whose vectors can be compared; ``vector`` is an array of doubles.

    Null and empty vectors and those with null or non-finite entries are left out, and all-zero ones
    unless ``zero``. So are vectors whose length is not the most frequent one (of two, the larger).
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter((F.size("vector") > 0) & F.forall("vector", lambda x: F.abs(x) < float("inf")))
    if not zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("vector") == (length["length"] if length else -1))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, all of one length, as the rows of a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def blocks(queries: DataFrame, size: int) -> Iterator[pa.Table]:
    """All rows of a query set in tables of about ``size`` rows, dealt by a hash of ``id``.

    Each block is small enough for the driver and for a broadcast, whatever the number of queries.
    """
    parts = -(-queries.count() // size)
    for part in range(parts):
        yield queries.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
