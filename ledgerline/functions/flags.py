"""Row flags for the checks, each either true or false.

The helpers wrap their condition in coalesce, with the outcome for missing input stated at
each function, so callers can filter on a flag or on its negation and lose no row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canadian postal code: letter, digit, letter, space, digit, letter, digit.
POSTAL_CODE_PATTERN = r"\A[A-Z][0-9][A-Z] [0-9][A-Z][0-9]\z"
# Ticker suffix of a Canadian listing, and the listing currencies.
CANADIAN_SUFFIX = ".TO"
CANADIAN_CURRENCY = "CAD"
DEFAULT_CURRENCY = "USD"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pattern_flag(c: str | Column, pattern: str = POSTAL_CODE_PATTERN) -> Column:
    """True only if the whole value matches; NULL gives false."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def expected_by_suffix(
    c: str | Column,
    suffix: str = CANADIAN_SUFFIX,
    when_suffix: str = CANADIAN_CURRENCY,
    otherwise: str = DEFAULT_CURRENCY,
) -> Column:
    """Derive a value from a suffix; anything else, NULL included, gets the default."""
    return F.when(_col(c).endswith(suffix), F.lit(when_suffix)).otherwise(F.lit(otherwise))


def mismatch_flag(declared: str | Column, expected: str | Column) -> Column:
    """Null-safe inequality: a NULL declared value differs from any expected value."""
    return ~_col(declared).eqNullSafe(_col(expected))


def negative_flag(c: str | Column) -> Column:
    """True only below zero; zero and NULL give false."""
    return F.coalesce(_col(c) < 0, F.lit(False))


def is_true(c: str | Column) -> Column:
    """Force a boolean to true/false, NULL counting as false."""
    return F.coalesce(_col(c), F.lit(False))
