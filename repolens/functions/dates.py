"""Date helpers: strict ISO-8601 parsing to UTC instants and floored day counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by T or a space and HH:MM:SS, an optional
# fraction and a zone of Z or +HH:MM / -HH:MM.  No zone means UTC.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(c: Column) -> Column:
    """The text as a timestamp when it has the accepted ISO shape; NULL otherwise.

    Impossible dates (``2019-02-30``) and times (``24:00:00``) are NULL.
    Text without a zone is read in the session time zone, which the entry
    points pin to UTC.
    """
    return F.when(c.rlike(_ISO), c.try_cast("timestamp"))


def floored_days(as_of: Column, ts: Column) -> Column:
    """Whole days elapsed from ``ts`` to ``as_of``, floored: 12 hours ago is 0,
    30 minutes ahead is -1.  NULL when ``ts`` is NULL."""
    micros = F.unix_micros(as_of) - F.unix_micros(ts)
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("bigint")
