"""Lookups and picks that have to read a large table once only."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sampling
from ledgerline.operators.enrich import lookup_join, orphan_flag, price_lookup
from ledgerline.plans.marts import aum_by_advisor
from ledgerline.plans.reports import holding_restatements


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lookups_in_a_row_read_the_child_once(spark):
    child = spark.range(4321).select((F.col("id") % 2000 * (F.col("id") % 3)).alias("k"), F.col("id").alias("v"))
    joined = child
    for i in range(3):
        lookup = spark.range(1000).select(F.col("id").alias(f"k{i}"), (F.col("id") * 2).alias(f"x{i}"))
        joined = lookup_join(joined, lookup, "k", f"k{i}", max_broadcast_bytes=0, hot_key_rows=100)
    assert plan(joined).count("Range (0, 4321") == 1
    assert joined.count() == 4321
    assert joined.filter("k < 1000 AND NOT (x0 <=> 2 * k AND x2 <=> 2 * k) OR k >= 1000 AND x1 IS NOT NULL").count() == 0


@pytest.mark.parametrize("budget", [1 << 20, 300, 0])
def test_orphans_are_flagged_whatever_fits_a_broadcast(spark, budget):
    child = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("x", 4), ("x", 5), ("", 6)], "k string, v int")
    parent = spark.createDataFrame([(x,) for x in "aabcdefghij"] + [(None,)], "k string")
    flagged = orphan_flag(child, parent, "k", max_broadcast_bytes=budget)
    assert {r.v for r in flagged.filter("orphan_client").collect()} == {3, 4, 5, 6} and flagged.count() == 6


@pytest.mark.parametrize("margin", [20, 0.001])
def test_picks_are_exact_under_any_bound(spark, monkeypatch, margin):
    monkeypatch.setattr(sampling, "PICK_MARGIN", margin)
    keys = spark.range(40_000).select(F.concat(F.lit(" K"), F.least("id", F.lit(3000))).alias("id"))
    picks = sampling.pick_keys_many(keys, "id", [("one", 9), ("two", 4)], 7)
    for salt, k in (("one", 9), ("two", 4)):
        wanted = sorted((hashlib.md5(f"7:{salt}:K{i}".encode()).hexdigest(), f"K{i}") for i in range(3001))[:k]
        assert [(r.digest, r.key) for r in picks[salt].orderBy("position").collect()] == wanted
    with pytest.raises(sampling.NotEnoughKeys):
        sampling.pick_keys_many(keys, "id", [("one", 3002)], 7)


def test_positions_are_summed_before_their_client_is_looked_up(spark):
    fact = spark.createDataFrame([("c1", "d", 2.0), ("c1", "d", None), ("c2", "d", 3.0), ("c9", "d", None), (None, "d", 1.0)], "client_id string, as_of_date string, market_value_cad double")
    clients = spark.createDataFrame([("c1", "a"), ("c2", "a")], "client_id string, advisor_id string")
    books = aum_by_advisor(fact, clients)
    assert {tuple(r) for r in books.collect()} == {("a", "d", 2, 3, 5.0), (None, "d", 1, 2, 1.0)}
    assert plan(books).rindex("Aggregate") > plan(books).index("Join") and "distinct" not in plan(books)


def test_distinct_values_are_counted_for_restated_ids_only(spark):
    rows = [("h1", "a", 1), ("h1", "a", 2), ("h2", "a", 5), ("h2", "b", 5), (None, "a", 7), (None, "b", 8), ("h3", "a", None), ("h3", "a", 4)]
    staged = spark.createDataFrame(rows, "holding_id string, client_id string, quantity int").selectExpr("*", "'T' AS ticker", "1.0D AS book_value", "'CAD' AS currency", "DATE '2026-01-02' AS as_of_date")
    found = holding_restatements(staged)
    assert {tuple(r) for r in found.collect()} == {("h1", 2, 2, 1, 2, True), (None, 2, 2, 7, 8, False)}
    assert plan(found).index("Expand") < plan(found).index("LeftSemi")


@pytest.mark.parametrize("budget", [1 << 20, 200, 0])
def test_prices_that_no_holding_needs_are_left_out(spark, budget):
    prices = spark.range(400).selectExpr("date_add(DATE '2025-01-01', CAST(id AS int)) AS price_date", "'T' AS ticker", "CAST(id AS double) AS close_price")
    rows = [("h1", 5, "T"), ("h2", 5, "T"), ("h3", 5, "U"), ("h4", 900, "T"), ("h5", None, None)]
    held = spark.createDataFrame(rows, "holding_id string, day int, ticker string").selectExpr("holding_id", "date_add(DATE '2025-01-01', day) AS as_of_date", "ticker")
    found = price_lookup(held, prices.unionByName(prices.filter("close_price = 5")), max_broadcast_bytes=budget)
    assert sorted((r.holding_id, r.close_price) for r in found.collect()) == [("h1", 5.0), ("h1", 5.0), ("h2", 5.0), ("h2", 5.0), ("h3", None), ("h4", None), ("h5", None)]
    assert ("Range (0, 400" in plan(found)) == (budget == 1 << 20)
