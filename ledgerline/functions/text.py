"""Text cleanup expressions.

Trim removes leading and trailing Unicode space separators (category Zs: plain, no-break,
ideographic spaces and so on) but keeps tabs and line breaks, which are data, not padding.
It is Spark's btrim over that character set. Pure ASCII text can only be padded with plain
spaces, and a plain trim does that several times faster.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode space separator (general category Zs), derived from the Unicode database.
SPACE_SEPARATORS = "".join(
    chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Zs"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Trim Unicode space separators from both ends; NULL stays NULL."""
    is_ascii = F.octet_length(_col(c)) == F.length(_col(c))
    return F.when(is_ascii, F.trim(_col(c))).otherwise(F.btrim(_col(c), F.lit(SPACE_SEPARATORS)))


def clean_text(c: str | Column) -> Column:
    """Mode 1: trim only; case and inner spaces are kept."""
    return trim_spaces(c)


def clean_code(c: str | Column) -> Column:
    """Mode 2: trim and upper-case, for codes such as tickers, currencies, postal codes."""
    return F.upper(trim_spaces(c))


def clean_email(c: str | Column) -> Column:
    """Mode 3: trim, blank to NULL, lower-case."""
    return F.lower(F.nullif(trim_spaces(c), F.lit("")))


def blank_to_null(c: str | Column) -> Column:
    """An empty string becomes NULL; anything else is kept verbatim."""
    return F.nullif(_col(c), F.lit(""))
