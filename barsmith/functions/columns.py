"""Small column expressions, all JVM-side built-ins."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(col: Column | str) -> Column:
    """Upper-case ASCII letters only; other characters, spaces and NULL pass through."""
    return F.translate(F.col(col) if isinstance(col, str) else col,
                       string.ascii_lowercase, string.ascii_uppercase)


def calendar_day(col: Column | str) -> Column:
    """Calendar day of a session timestamp (session time zone, UTC in the jobs)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def is_valid_close(col: Column | str = "close") -> Column:
    """A usable close: not NULL, not NaN and above zero.

    Spark orders NaN above every number, so ``close > 0`` alone would keep it.
    The result is never NULL (a NULL close makes the first term false), so it
    can be negated safely, and the plain comparisons reach the Parquet scan as
    pushed filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` that is NULL where the divisor is zero or NULL, never an error."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))
