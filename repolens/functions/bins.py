"""Binning helper for right-closed, labelled intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bins(x: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the interval ``(edges[i], edges[i+1]]`` holding ``x``; the last
    interval is open above.  Values at or below ``edges[0]`` and NULLs give NULL.

    Spark's ``Bucketizer`` is left-closed, hence this ``CASE`` chain.
    """
    if len(labels) != len(edges):
        raise ValueError("one label per lower edge is required")
    expr = F.when(x.isNull() | (x <= F.lit(edges[0])), F.lit(None).cast("string"))
    for upper, label in zip(edges[1:], labels[:-1]):
        expr = expr.when(x <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
