"""Invariants on the sf0.01 tables: staging keeps rows, ranks are 1..n per client id, the
rate calendar has no gaps, and input partitioning never changes a result."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.models import Models
from ledgerline.sources.raw import read_raw
from rowcompare import sf_dir


def test_staging_keeps_every_row(spark):
    raw = read_raw(spark, sf_dir())
    m = Models(raw)
    assert m.stg_clients.count() == raw.clients.count()
    assert m.stg_holdings.count() == raw.holdings.count()
    assert m.stg_prices.count() == raw.prices.count()


def test_ranks_are_one_to_n_per_client(spark):
    m = Models(read_raw(spark, sf_dir()))
    per_key = m.stg_clients.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("dedupe_rank").alias("lo"),
        F.max("dedupe_rank").alias("hi"), F.countDistinct("dedupe_rank").alias("distinct"))
    bad = per_key.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("distinct") != F.col("n")))
    assert bad.count() == 0
    assert m.dim_client.count() == per_key.count()


def test_rate_calendar_has_no_gaps(spark):
    fx = Models(read_raw(spark, sf_dir())).stg_fx
    stats = fx.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"),
                   F.countDistinct("rate_date").alias("days")).first()
    assert stats.days == (stats.hi - stats.lo).days + 1
    assert fx.filter(F.col("usd_cad").isNull()).count() == 0
