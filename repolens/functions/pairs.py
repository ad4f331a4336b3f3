"""Pairs of list elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_pairs(items: Column, first: str = "a", second: str = "b") -> Column:
    """Every pair of different elements of a list of text, once, the smaller in code-point order first."""
    items = F.array_sort(F.array_distinct(F.array_compact(items)))
    with_later = lambda x, i: F.transform(
        F.slice(items, i + 2, F.size(items)), lambda y: F.struct(x.alias(first), y.alias(second))
    )
    return F.flatten(F.transform(items, with_later))
