"""Text helpers: missing-value tokens, Unicode-aware stripping, flag parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from repolens.schema import MISSING_TOKENS, TRUE_TOKENS

# Leading or trailing characters with the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def null_if_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text is exactly one of ``tokens``; the text unchanged otherwise."""
    return F.when(~c.isin(list(tokens)), c)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines, U+00A0, U+3000...).

    Spark's ``trim`` only removes the ASCII space, so a regular expression with
    Unicode character classes is used instead.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_true_token(c: Column, tokens: Iterable[str] = TRUE_TOKENS) -> Column:
    """True when the untrimmed, lower-cased text is one of ``tokens``; false otherwise, NULL included."""
    return F.coalesce(F.lower(c.cast("string")).isin(list(tokens)), F.lit(False))
