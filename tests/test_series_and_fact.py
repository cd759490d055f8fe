"""The dense rate series, forward fills, positions, and the valued fact on small rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.series import (
    compound_returns,
    densify_daily,
    forward_fill,
    series_bounds,
    with_position,
)
from ledgerline.plans.models import Models
from ledgerline.sources.raw import RawTables

FX = "rate_date string, usd_cad string"
CLIENTS = (
    "client_id string, first_name string, last_name string, email string, postal_code string, "
    "province string, date_of_birth string, advisor_id string"
)
HOLDINGS = (
    "holding_id string, client_id string, ticker string, quantity string, book_value string, "
    "currency string, as_of_date string"
)
PRICES = "price_date string, ticker string, close_price string, currency string"
ADVISORS = "advisor_id string, advisor_name string, branch string"


def raw_tables(spark, fx, holdings=(), prices=(), clients=(), advisors=()) -> RawTables:
    # every row passed in by these tests is made up for the test
    return RawTables(
        advisors=spark.createDataFrame(list(advisors), ADVISORS),
        clients=spark.createDataFrame(list(clients), CLIENTS),
        holdings=spark.createDataFrame(list(holdings), HOLDINGS),
        prices=spark.createDataFrame(list(prices), PRICES),
        fx=spark.createDataFrame(list(fx), FX),
    )


FRI_MON_TUE = [("2026-09-11", "1.30"), ("2026-09-14", "n/a"), ("2026-09-15", "1.40")]


def test_friday_monday_tuesday_series(spark):
    m = Models(raw_tables(spark, FRI_MON_TUE))
    rows = m.stg_fx.orderBy("rate_date").collect()
    assert len(rows) == 12
    by_day = {r.rate_date: r for r in rows}
    for d in (12, 13, 14):
        assert by_day[dt.date(2026, 9, d)].usd_cad == 1.30
        assert by_day[dt.date(2026, 9, d)].is_carried_forward is True
    tail = [r for r in rows if r.rate_date > dt.date(2026, 9, 15)]
    assert len(tail) == 7 and all(r.usd_cad == 1.40 and r.is_carried_forward for r in tail)
    assert by_day[dt.date(2026, 9, 15)].is_carried_forward is False


def test_no_parseable_rates_give_no_rows(spark):
    m = Models(raw_tables(spark, [("2026-09-11", "ND"), ("bad", "1.3")]))
    assert m.stg_fx.count() == 0


def test_repeated_date_keeps_both_and_carries_the_greatest(spark):
    m = Models(raw_tables(spark, [("2026-09-11", "1.30"), ("2026-09-11", "1.35")]))
    rows = m.stg_fx.collect()
    assert sorted(r.usd_cad for r in rows if not r.is_carried_forward) == [1.30, 1.35]
    assert {r.usd_cad for r in rows if r.is_carried_forward} == {1.35}


def test_densify_keyed_series_and_zero_tail(spark):
    obs = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 4), 2.0), ("B", dt.date(2024, 1, 1), 5.0)],
        "k string, d date, v double")
    out = densify_daily(obs, "d", "v", keys=["k"], tail_days=0).orderBy("k", "d").collect()
    assert [(r.k, r.d.day, r.v, r.is_carried_forward) for r in out] == [
        ("A", 1, 1.0, False), ("A", 2, 1.0, True), ("A", 3, 1.0, True), ("A", 4, 2.0, False),
        ("B", 1, 5.0, False),
    ]


def test_forward_fill_takes_the_days_greatest_for_a_null(spark):
    df = spark.createDataFrame([
        ("T", dt.date(2024, 1, 1), 1.0), ("T", dt.date(2024, 1, 1), None),
        ("T", dt.date(2024, 1, 1), float("nan")), ("T", dt.date(2024, 1, 2), None),
        ("U", dt.date(2024, 1, 1), None),
    ], "ticker string, d date, v double")
    out = forward_fill(df, ["ticker"], "d", "v").collect()
    filled = [r for r in out if r.is_carried_forward and r.ticker == "T"]
    assert len(filled) == 2 and all(r.v != r.v for r in filled), "NaN sorts above numbers"
    assert [r.v for r in out if r.ticker == "U"] == [None]


def test_positions_span_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(7)
    out = with_position(df, [F.col("x")]).collect()
    assert sorted((r.position, r.x) for r in out) == [(i + 1, i) for i in range(1000)]


def test_series_bounds(spark):
    fx = spark.createDataFrame(
        [("2024-01-02", "1.3"), ("2024-01-05", "n/a"), ("bad", "1.2"), ("2023-12-29", None)], FX)
    out = {r.scope: r for r in series_bounds(fx, "rate_date", "usd_cad").collect()}
    assert out["all"].observations == 3 and str(out["all"].first_date) == "2023-12-29"
    assert out["published"].observations == 1 and str(out["published"].last_date) == "2024-01-02"


def test_compounding_rebuilds_closes(spark):
    closes = [100.0, 101.37, 99.99, 105.55]
    import math
    rows = [("T", dt.date(2024, 1, i + 1), 100.0,
             0.0 if i == 0 else math.log(closes[i] / closes[i - 1])) for i in range(4)]
    df = spark.createDataFrame(rows, "ticker string, d date, open double, r double")
    out = compound_returns(df, ["ticker"], "d", "open", "r").orderBy("d").collect()
    assert [r.price for r in out] == closes


def test_weekend_holding_gets_a_rate_but_no_value(spark):
    m = Models(raw_tables(
        spark, FRI_MON_TUE,
        holdings=[("H1", "C1", "AAPL", "10", "1", "USD", "2026-09-12")],
        prices=[("2026-09-11", "AAPL", "100.00", "USD")],
        clients=[("C1", "A", "B", "a@x", "V8P 1A1", "BC", None, "A1")],
    ))
    r = m.fct_holding.first()
    assert r.usd_cad == 1.30 and r.fx_carried_forward is True
    assert r.close_price is None and r.market_value_cad is None


def test_lookup_join_splits_hot_keys_exactly(spark):
    from ledgerline.operators.enrich import lookup_join
    child = spark.range(0, 3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"))
    lookup = spark.createDataFrame([("HOT", 1), ("1", 2), ("2", 3)], "lk string, v int")
    plain = child.join(lookup, F.col("k") == F.col("lk"), "left")
    split = lookup_join(child, lookup, "k", "lk", max_broadcast_bytes=0, hot_key_rows=100)
    assert split.count() == 3000
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    forced = Models(raw_tables(
        spark, FRI_MON_TUE,
        holdings=[(f"H{i}", "C1" if i % 2 else "CX", "AAPL", "1", "1", "USD", "2026-09-11")
                  for i in range(400)],
        clients=[("C1", "A", "B", "a@x", "V8P 1A1", "BC", None, "A1")],
    ), max_broadcast_bytes=0)
    assert forced.fct_holding.filter("orphan_client").count() == 200


def test_fact_is_the_same_without_broadcasts_and_with_hot_keys_split(spark, monkeypatch):
    from ledgerline.operators import enrich
    rows = [(f"H{i}", "C1" if i % 2 else "CX", "AAPL" if i % 3 else "RY.TO", "1", "1",
             "USD", "2026-09-11" if i % 5 else "2026-09-12") for i in range(300)]
    raw = raw_tables(
        spark, FRI_MON_TUE, holdings=rows,
        prices=[("2026-09-11", "AAPL", "100.00", "USD"), ("2026-09-11", "AAPL", "101.00", "USD"),
                ("2026-09-11", "RY.TO", "50.00", "CAD")],
        clients=[("C1", "A", "B", "a@x", "V8P 1A1", "BC", None, "A1")],
    )
    plain = Models(raw).fct_holding
    monkeypatch.setattr(enrich, "HOT_JOIN_ROWS", 20)
    split = Models(raw, max_broadcast_bytes=0).fct_holding
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
