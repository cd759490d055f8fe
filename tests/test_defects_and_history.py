"""Seeded defects, the manifest reconciliation, and history analytics on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import defects as dfx
from ledgerline.operators.sampling import NotEnoughKeys, pick_keys
from ledgerline.plans import history as hist

HOLDINGS = (
    "holding_id string, client_id string, ticker string, quantity string, book_value string, "
    "currency string, as_of_date string"
)


def holdings(spark, n=40):
    # holdings, clients and check history in these tests are made up for the test
    rows = [(f" H{i:03d}", "C1", "AAPL", str(i), "1", "CAD" if i % 2 else "USD", "2026-09-18")
            for i in range(n)]
    return spark.createDataFrame(rows, HOLDINGS)


def test_picks_do_not_depend_on_partitioning(spark):
    h = holdings(spark)
    a = [r.key for r in pick_keys(h.repartition(1), "holding_id", 9, 7, "s").collect()]
    b = [r.key for r in pick_keys(h.repartition(7), "holding_id", 9, 7, "s").collect()]
    assert a == b and len(set(a)) == 9 and all(k.startswith("H") for k in a)
    with pytest.raises(NotEnoughKeys):
        pick_keys(h, "holding_id", 41, 7, "s")


def test_negation_and_swap_rewrite_only_picked_rows(spark):
    df = spark.createDataFrame([
        ("H1", "C1", "A", "12", "1", "CAD", "d"), ("H2", "C1", "A", "-3", "1", "USD", "d"),
        ("H3", "C1", "A", "0", "1", " cad ", "d"), ("H4", "C1", "A", "x", "1", None, "d"),
        ("H5", "C1", "A", "7", "1", "CAD", "d"),
    ], HOLDINGS)
    picks = spark.createDataFrame(
        [(1, k, "0" * 32) for k in ("H1", "H2", "H3", "H4")], "position bigint, key string, digest string")
    neg = {r.holding_id: r.quantity for r in dfx.rewrite_picked(
        df, "holding_id", picks, "quantity", dfx.negate_whole_number).collect()}
    assert neg == {"H1": "-12", "H2": "3", "H3": "0", "H4": "x", "H5": "7"}
    swap = {r.holding_id: r.currency for r in dfx.rewrite_picked(
        df, "holding_id", picks, "currency", dfx.swap_currency).collect()}
    assert swap == {"H1": "USD", "H2": "CAD", "H3": None, "H4": None, "H5": "CAD"}


def test_duplicates_copy_picked_rows_with_upper_names(spark):
    df = spark.createDataFrame([("C1", "ann", "x", None, None, None, None, None),
                                ("C2", "bo", "y", None, None, None, None, None)],
                               "client_id string, first_name string, last_name string, email string, "
                               "postal_code string, province string, date_of_birth string, advisor_id string")
    picks = spark.createDataFrame([(1, "C1", "0" * 32)], "position bigint, key string, digest string")
    out = sorted((r.client_id, r.first_name) for r in dfx.append_upper_copies(df, "client_id", picks, "first_name").collect())
    assert out == [("C1", "ANN"), ("C1", "ann"), ("C2", "bo")]


HISTORY = ("run_id string, run_ts timestamp, check_name string, severity string, description string, "
           "status string, failing_rows bigint, sample_keys string")


def ts(h):
    return dt.datetime(2026, 9, 18, h, 30, tzinfo=dt.timezone.utc)


def history(spark):
    rows = [
        ("r1", ts(1), "a", "critical", "", "fail", 3, "x"),
        ("r1", ts(1), "a", "critical", "", "fail", 3, "x"),
        ("r1", ts(1), "b", "warning", "", "error", None, "boom"),
        ("r2", ts(23), "a", "critical", "", "pass", 0, ""),
        ("r2", ts(23), "b", "warning", "", "fail", 1, "k"),
        ("r2", ts(23), "b", "warning", "", "error", None, "boom"),
    ]
    return spark.createDataFrame(rows, HISTORY)


def test_trend_counts_repeated_rows_once(spark):
    out = {r.run_id: tuple(r)[2:] for r in hist.history_trend(history(spark)).collect()}
    assert out == {"r1": (0, 1, 1, 1), "r2": (1, 0, 2, 0)}


def test_latest_status_prefers_error_on_ties(spark):
    out = {r.check_name: (r.run_id, r.status) for r in hist.latest_status(history(spark)).collect()}
    assert out == {"a": ("r2", "pass"), "b": ("r2", "error")}


def test_daily_uses_the_utc_day(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    try:
        out = {(r.check_name, str(r.day)): (r.runs, r.passes, r.fails, r.errors, r.fail_rate)
               for r in hist.check_daily(history(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[("a", "2026-09-18")] == (2, 1, 1, 0, 0.5)
    assert out[("b", "2026-09-18")] == (2, 0, 1, 2, 1.0)
