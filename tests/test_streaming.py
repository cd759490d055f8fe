"""Streams resume from their checkpoints: nothing lost, nothing counted twice."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from ledgerline.plans.models import Models
from ledgerline.sources.raw import RawTables
from ledgerline.streaming.valuation import stream_holdings_valuation, value_holdings, valued_holdings

HOLDINGS = (
    "holding_id string, client_id string, ticker string, quantity string, book_value string, "
    "currency string, as_of_date string"
)
CLIENTS = (
    "client_id string, first_name string, last_name string, email string, postal_code string, "
    "province string, date_of_birth string, advisor_id string"
)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerline-stream-")


def static_models(spark, **limits) -> Models:
    # made-up reference data for the test
    return Models(RawTables(
        advisors=spark.createDataFrame([("A1", "X", "Y")], "advisor_id string, advisor_name string, branch string"),
        clients=spark.createDataFrame([("C1", "A", "B", "a@x", "V8P 1A1", "BC", None, "A1")], CLIENTS),
        holdings=spark.createDataFrame([], HOLDINGS),
        prices=spark.createDataFrame([("2026-09-18", "AAPL", "100", "USD")],
                                     "price_date string, ticker string, close_price string, currency string"),
        fx=spark.createDataFrame([("2026-09-18", "1.30")], "rate_date string, usd_cad string"),
    ), **limits)


WAVE_1 = [("H1", "C1", "AAPL", "10", "1", "USD", "2026-09-18"),
          ("H2", "CX", "AAPL", "-5", "1", "CAD", "2026-09-18")]
WAVE_2 = [("H3", "C1", "aapl ", "3", "1", "usd", "2026-09-18"),
          ("H3", "C1", "aapl ", "3", "1", "usd", "2026-09-18")]


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_bytes": 0}])
def test_valuation_resumes_without_loss_or_duplicates(spark, limits):
    src, sink, cp = (os.path.join(scratch(), n) for n in ("src", "sink", "cp"))
    static = static_models(spark, **limits)
    spark.createDataFrame(WAVE_1, HOLDINGS).write.parquet(src, mode="append")
    stream_holdings_valuation(spark, src, static, sink, cp)
    stream_holdings_valuation(spark, src, static, sink, cp)
    assert valued_holdings(spark, sink).count() == 2
    spark.createDataFrame(WAVE_2, HOLDINGS).write.parquet(src, mode="append")
    stream_holdings_valuation(spark, src, static, sink, cp)
    streamed = valued_holdings(spark, sink)
    batch = value_holdings(spark.createDataFrame(WAVE_1 + WAVE_2, HOLDINGS), static)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert sorted(r.market_value_cad for r in streamed.filter("holding_id = 'H3'").collect()) == [
        3 * 100 * 1.30, 3 * 100 * 1.30]


def test_batches_are_valued_without_ranking_the_clients(spark):
    batch = value_holdings(spark.createDataFrame(WAVE_1, HOLDINGS), static_models(spark))
    plan = batch._jdf.queryExecution().analyzed().toString()
    assert "orphan_client" in plan and "dedupe_rank" not in plan
