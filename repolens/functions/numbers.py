"""Numeric helpers: lenient integer parsing, NumPy-style rounding and exact means.

Rounding follows NumPy (scale, round half to even, unscale) for values that
are already doubles.  Means of values that were themselves rounded are taken
exactly, on integers scaled by a power of ten, and rounded half to even with
integer arithmetic, so the result does not depend on summation order or on
the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repolens.functions.text import strip_unicode

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WIDE = "decimal(38,0)"


def lenient_integer(c: Column) -> Column:
    """The integer a text spells, truncated toward zero; 0 for junk or NULL.

    Outer whitespace is ignored; decimals and exponents are allowed
    (``'12.9'`` gives 12, ``'1.5e3'`` gives 1500, ``'-0.5'`` gives 0).
    A number outside the 64-bit range counts as junk.
    Plain integers take the direct cast; only other text goes through the
    regular expressions (``coalesce`` stops at the first non-NULL value).
    """
    s = strip_unicode(c)
    slow = F.when(
        s.rlike(_NUMBER),
        F.coalesce(s.try_cast("bigint"), s.try_cast("double").try_cast("bigint")),
    )
    return F.coalesce(c.try_cast("bigint"), slow, F.lit(0).cast("bigint"))


def rnd(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as NumPy does, clearing -0.0."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, with a zero divisor replaced by 1 (NULL stays NULL)."""
    d = F.when(den == 0, F.lit(1)).otherwise(den)
    return num.cast("double") / d.cast("double")


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """Exact ``num / den`` rounded half to even at ``digits`` decimals, as a double.

    ``num`` and ``den`` are integer-valued (any width); ``den`` must be
    positive.  NULL when ``den`` is NULL or 0.
    """
    n = num.cast(_WIDE) * F.lit(10**digits).cast(_WIDE)
    d = den.cast(_WIDE)
    r = F.pmod(n, d)
    q = ((n - r) / d).cast(_WIDE)
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2).cast(_WIDE)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0)).cast(_WIDE)
    return F.when(d > 0, rounded.cast("double") / F.lit(float(10**digits)) + F.lit(0.0))


def scaled_sum(x: Column, scale: int) -> Column:
    """Aggregate: exact sum of ``x * 10**scale`` for values with ``scale`` decimals, as an integer."""
    return F.sum((x.cast("decimal(38,%d)" % scale) * F.lit(10**scale)).cast(_WIDE))


def exact_mean_rounded(x: Column, scale: int, digits: int, times: int = 1) -> Column:
    """Aggregate: exact mean of ``x`` (values with ``scale`` decimals) times ``times``,
    rounded half to even at ``digits``.  NULLs are skipped; NULL when all are NULL."""
    total = scaled_sum(x, scale) * F.lit(times)
    count = F.count(x) * F.lit(10**scale)
    return round_ratio(total, count, digits)


def exact_mean(x: Column, scale: int) -> Column:
    """Aggregate: mean of ``x`` (values with ``scale`` decimals) from an exact sum, unrounded."""
    total = scaled_sum(x, scale)
    n = F.count(x)
    return F.when(n > 0, total.cast("double") / (n.cast("double") * F.lit(float(10**scale))))
