"""Safe parsing of exported text into typed values.

A value that does not parse becomes NULL and the row stays. Spark's own casts are more
lenient than an export format should be ('2020' casts to a date, '1.5d' to a double, a
value with a trailing line break to a number), so each parse is guarded by a shape
pattern before the cast. All patterns are anchored with \\A and \\z.

Nearly every exported value is plainly written, which a look at a few characters shows.
Such values are cast at once; only the others are trimmed and matched, which costs several
times as much.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces

# Decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Special floating-point values accepted as numbers.
SPECIAL_NUMBER_PATTERN = r"(?i)\A(nan|[+-]?inf|[+-]?infinity)\z"
# Calendar date as YYYY-MM-DD or YYYY/MM/DD (one separator throughout).
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z|\A\d{4}/\d{2}/\d{2}\z"
# ISO date only, as used inside feed payloads.
ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digit_at(s: Column, position: int) -> Column:
    return F.substring(s, position, 1).between("0", "9")


def number_text(c: str | Column) -> Column:
    """Trimmed decimal number (sign, fraction, exponent) or NaN/Infinity as double; else NULL."""
    s = trim_spaces(c)
    ok = s.rlike(DECIMAL_PATTERN) | s.rlike(SPECIAL_NUMBER_PATTERN)
    # Between two digits the cast takes only decimal numbers and hexadecimal ones such as 0x1p3.
    plain = _digit_at(_col(c), 1) & _digit_at(_col(c), -1) & ~F.substring(_col(c), 2, 1).isin("x", "X")
    return F.when(plain, _col(c).try_cast("double")).when(ok, s.try_cast("double"))


def whole_number_text(c: str | Column) -> Column:
    """Decimal number rounded half away from zero to int; NULL if unparseable or out of range.

    Text other than an int as Spark writes it goes through decimal(38,18), so that '12.0',
    '12.5' and '1e2' round exactly instead of failing an integer cast; rounding is exact for
    up to 18 fractional digits.
    """
    s = trim_spaces(c)
    rounded = F.round(s.try_cast("decimal(38,18)"), 0)
    whole = _col(c).try_cast("int")
    return F.when(whole.cast("string") == _col(c), whole).when(s.rlike(DECIMAL_PATTERN), rounded.try_cast("int"))


def date_text(c: str | Column) -> Column:
    """YYYY-MM-DD or YYYY/MM/DD naming a real day, as a date; else NULL."""
    s = trim_spaces(c)
    # With ten characters and these three in place, the cast takes only YYYY-MM-DD.
    dashes = (F.substring(_col(c), 5, 1) == "-") & (F.substring(_col(c), 8, 1) == "-")
    plain = (F.length(_col(c)) == 10) & dashes & _digit_at(_col(c), 10)
    return F.when(plain, _col(c).try_cast("date")).when(s.rlike(DATE_PATTERN), F.translate(s, "/", "-").try_cast("date"))


def iso_date_text(c: str | Column) -> Column:
    """Strict YYYY-MM-DD (no trimming) naming a real day; else NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))
