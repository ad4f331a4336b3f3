"""Column-level helpers: every function returns a Spark ``Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from repolens.functions.bins import right_closed_bins
from repolens.functions.dates import floored_days, parse_instant
from repolens.functions.numbers import (
    exact_mean,
    exact_mean_rounded,
    lenient_integer,
    rnd,
    round_ratio,
    safe_ratio,
    scaled_sum,
)
from repolens.functions.pairs import element_pairs
from repolens.functions.text import is_true_token, null_if_missing, strip_unicode

__all__ = [
    "element_pairs",
    "exact_mean",
    "exact_mean_rounded",
    "floored_days",
    "is_true_token",
    "lenient_integer",
    "null_if_missing",
    "parse_instant",
    "right_closed_bins",
    "rnd",
    "round_ratio",
    "safe_ratio",
    "scaled_sum",
    "strip_unicode",
]
