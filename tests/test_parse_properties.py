"""The parsers agree with a plain Python statement of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions.parse import date_text, number_text, whole_number_text
from ledgerline.functions.text import trim_spaces

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
DATE = re.compile(r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}")


def py_trim(s):
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and unicodedata.category(s[i]) == "Zs":
        i += 1
    while j > i and unicodedata.category(s[j - 1]) == "Zs":
        j -= 1
    return s[i:j]


def py_whole(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(DECIMAL.pattern, t, re.ASCII):
        return None
    try:
        v = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return int(v) if -2**31 <= v <= 2**31 - 1 else None


def py_date(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(DATE.pattern, t, re.ASCII):
        return None
    try:
        return dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def py_number(s):
    t = py_trim(s)
    if t is None:
        return None
    if re.fullmatch(DECIMAL.pattern, t, re.ASCII):
        return float(t)
    if re.fullmatch(r"nan|[+-]?inf|[+-]?infinity", t.lower()):
        return float(t.lower().replace("infinity", "inf"))
    return None


SPACES = [" ", " ", "　", "\t", "\n"]
numberish = st.builds(
    lambda pad1, sign, ip, dot, fp, exp, pad2: pad1 + sign + ip + dot + fp + exp + pad2,
    st.sampled_from([""] + SPACES), st.sampled_from(["", "+", "-"]),
    st.text("0123456789", max_size=11), st.sampled_from(["", "."]),
    st.text("0123456789", max_size=12),
    st.sampled_from(["", "e2", "E-3", "e+1", "e", "x"]), st.sampled_from([""] + SPACES),
)
dateish = st.builds(
    lambda y, a, m, b, d, pad: pad + f"{y:04d}{a}{m:02d}{b}{d:02d}" + pad,
    st.integers(0, 9999), st.sampled_from(["-", "/"]), st.integers(0, 13),
    st.sampled_from(["-", "/"]), st.integers(0, 32), st.sampled_from(["", " ", "　", "\n"]),
)
junk = st.text(alphabet="0123456789.-+eE ,$xN ", max_size=8)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(numberish, dateish, junk, st.none()), min_size=300, max_size=300))
def test_parsers_match_python(spark, values):
    values += ["0.4999999999", "0.49999999999999", "2147483647.4999999", "-2147483648.5",
               "2.5", "-2.5", "1e2", "  7 ", "2026/02/29", "2024/02/29", "NaN", "-inf"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s", trim_spaces("s").alias("t"), whole_number_text("s").alias("w"),
        number_text("s").alias("n"), date_text("s").alias("d"),
    ).collect()
    for r in rows:
        assert r.t == py_trim(r.s), r.s
        assert r.w == py_whole(r.s), r.s
        assert r.d == py_date(r.s), r.s
        want = py_number(r.s)
        if want is None or r.n is None:
            assert want is None and r.n is None, r.s
        elif want != want:
            assert r.n != r.n, r.s
        else:
            assert r.n == want, r.s


def test_plain_values_need_no_pattern_and_odd_ones_still_do(spark):
    # Made up: each is taken by Spark's casts or looks plainly written, but is no exported value.
    odd = ["0x1p3", "0X.8p1", "1.5d", "7\t", "+123-01-01", "2024-01-1\t", "2024-1-001", "2024-01/02", "2024-01-02T"]
    values = spark.createDataFrame([(v,) for v in odd], "s string")
    for parse in (number_text, whole_number_text, date_text):
        assert values.filter(parse("s").isNotNull()).count() == 0
        assert "RLIKE" not in str(parse("s")).upper().split(" THEN ")[0]
