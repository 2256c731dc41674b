"""Parsing the behaviour log's ``time`` text.

The log writes the event hour as ``yyyy-MM-dd HH``.  Some rows are padded with
spaces, carry minutes and seconds, or hold junk.  An event is usable when its
trimmed text *starts with* a real hour in that layout; later characters are
ignored.

The hour is read by casting ``yyyy-MM-dd HH:00:00`` to TIMESTAMP_NTZ with
``try_cast`` once the layout is checked: a time-zone-free parse that yields
NULL for impossible dates (2014-02-30) and hours (24).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading hour layout: four-digit year, two-digit month, day and hour.
HOUR_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}"
CANONICAL_LENGTH = 13


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_hour(time_col="time") -> Column:
    """Parsed event hour as TIMESTAMP_NTZ, or NULL when the text is not usable."""
    t = F.trim(_col(time_col))
    parsed = F.concat(F.substring(t, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")
    return F.when(t.rlike(HOUR_PREFIX_PATTERN), parsed)


def is_canonical(time_col="time") -> Column:
    """True when the stored text is exactly the 13 characters ``yyyy-MM-dd HH``."""
    return F.length(_col(time_col)) == F.lit(CANONICAL_LENGTH)
