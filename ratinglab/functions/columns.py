"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid star values: half stars from 0.5 to 5.0.
RATING_GRID = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Bounds of a plausible rating time, in seconds since 1970-01-01 UTC:
# 1995-01-01 00:00:00 (inclusive) and 2011-01-01 00:00:00 (exclusive).
TS_MIN = 788918400
TS_END = 1293840000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_on_grid(rating: str | Column) -> Column:
    """True when the rating is one of the half-star values 0.5 .. 5.0."""
    return col(rating).isin(RATING_GRID)


def epoch_day(ts: str | Column) -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(ts) / F.lit(86400)).cast("int"))


def epoch_year(ts: str | Column) -> Column:
    """Calendar year (UTC) of epoch seconds, independent of the session zone."""
    return F.year(epoch_day(ts))


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp read as UTC wall clock.

    ``timestampdiff`` between two zone-less timestamps ignores the session
    time zone, so the result is the same on every cluster.
    """
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(ts)
    )


def md5_order_key(seed: str, key: str | Column) -> Column:
    """Lower-case hex md5 of ``seed ':' key``: a repeatable, partition-independent order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round with halves going to the even neighbour."""
    return F.bround(col(x), digits)


def trim_chars(x: str | Column, chars: str) -> Column:
    """Strip any of ``chars`` from both ends of a string."""
    return F.btrim(col(x), F.lit(chars))


def digits_to_long(x: str | Column, minimum: int | None = None) -> Column:
    """Parse a plain digit string as a long; null when it is not one or overflows."""
    c = col(x)
    parsed = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))
    if minimum is not None:
        parsed = F.when(parsed >= F.lit(minimum), parsed)
    return parsed
