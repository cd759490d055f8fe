"""The holding fact kept up to date delivery by delivery, instead of being rebuilt each time.

A delivery brings new holdings, closes, rates or clients, in any combination and however late.
Only as-of dates whose positions can differ afterwards are valued again, from the holdings of
those dates alone; every other date keeps its files. The result equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_text
from ledgerline.operators.series import densify_daily
from ledgerline.plans import models as mdl
from ledgerline.sources.daily import DailyStore, in_days
from ledgerline.sources.raw import RawTables

STAGED_HOLDINGS = (
    "holding_id string, client_id string, ticker string, quantity int, book_value double, currency string, "
    "as_of_date date, expected_currency string, currency_mismatch boolean, negative_quantity boolean"
)
STAGED_PRICES = "price_date date, ticker string, close_price double, currency string"
RATES = "rate_date date, usd_cad double"
CLIENT_IDS = "client_id string"
FACT = (
    "holding_id string, client_id string, ticker string, quantity int, book_value double, currency string, as_of_date date, "
    "currency_mismatch boolean, negative_quantity boolean, close_price double, usd_cad double, fx_carried_forward boolean, "
    "orphan_client boolean, market_value_local double, market_value_cad double"
)


def delivery_digest(delivery: RawTables) -> str:
    """A name for the contents of a delivery: rows and their hashes, whatever their order."""
    parts = []
    for name, df in delivery.by_name().items():
        count, total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{count}:{total}")
    return ",".join(parts)


def changed_rates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days on which two daily series differ in any row, repeats included."""
    rows = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    return rows.groupBy(*after.columns).agg(F.sum("_side").alias("_more")).filter("_more <> 0").select(F.col("rate_date").alias("day"))


class HoldingWarehouse:
    """The staged tables of all deliveries so far and the fact valued from them, in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = DailyStore(spark, root.rstrip("/"))

    def fact(self) -> DataFrame:
        """fct_holding as of the last delivery. Later deliveries do not change what it returns."""
        return self.store.read("fact", FACT, "as_of_date").select(*mdl.FCT_HOLDING_COLUMNS)

    def _staged(self, delivery: RawTables) -> dict[str, tuple[DataFrame, str, str | None]]:
        return {
            "holdings": (mdl.stg_holdings(delivery.holdings), STAGED_HOLDINGS, "as_of_date"),
            "prices": (mdl.stg_prices(delivery.prices), STAGED_PRICES, None),
            "rates": (mdl.fx_observations(delivery.fx), RATES, None),
            "clients": (delivery.clients.select(clean_text("client_id").alias("client_id")).distinct(), CLIENT_IDS, None),
        }

    def apply(self, delivery: RawTables) -> list[dt.date | None]:
        """Add a delivery and return the as-of dates whose positions were valued again.

        A delivery that was applied before changes nothing and returns no dates, even if its
        rows come in another order. One that failed half-way can be applied again."""
        store, digest = self.store, delivery_digest(delivery)
        record = store.record()
        if not record.filter((F.col("part") == "delivery") & (F.col("folder") == digest)).isEmpty():
            return []
        staged = self._staged(delivery)
        written = {part: store.write(df, part, day_col) for part, (df, _, day_col) in staged.items()}
        new = {part: self._written(rows, staged[part][1]) for part, rows in written.items()}
        old = {part: store.read(part, schema) for part, (_, schema, day_col) in staged.items() if day_col is None}
        series_before = densify_daily(old["rates"], "rate_date", "usd_cad")
        series = densify_daily(old["rates"].unionByName(new["rates"]), "rate_date", "usd_cad")
        found = self.fact().filter("orphan_client").join(new["clients"].select("client_id"), "client_id", "left_semi")
        affected = [
            written["holdings"].select("day"),
            new["prices"].select(F.col("price_date").alias("day")).filter("day IS NOT NULL"),
            changed_rates(series_before, series),
            found.select(F.col("as_of_date").alias("day")),
        ]
        # One entry for each calendar day at most.
        days = [r.day for r in reduce(DataFrame.union, affected).distinct().collect()]
        prices = old["prices"].unionByName(new["prices"]).filter(in_days("price_date", days))
        holdings = store.read("holdings", STAGED_HOLDINGS, "as_of_date", days).unionByName(new["holdings"])
        clients = old["clients"].unionByName(new["clients"])
        valued = store.write(mdl.fct_holding(holdings, series, prices, clients), "fact", "as_of_date")
        kept = record.filter((F.col("part") != "fact") | ~in_days("day", days))
        applied = store.spark.createDataFrame([("delivery", None, digest)], "part string, day date, folder string")
        store.publish(reduce(DataFrame.unionByName, [*written.values(), valued, applied], kept))
        return sorted((r.day for r in valued.collect()), key=lambda x: (x is not None, x))

    def _written(self, rows: DataFrame, schema: str) -> DataFrame:
        """What a delivery's part holds, read from where it was written."""
        first = rows.select("folder").first()
        spark = self.store.spark
        return spark.read.schema(schema).parquet(first.folder) if first else spark.createDataFrame([], schema)


def refresh_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per as-of date: positions, valued ones and assets in CAD, before and after a delivery."""

    def totals(fact: DataFrame, suffix: str) -> DataFrame:
        return fact.groupBy(F.col("as_of_date").alias(f"_day{suffix}")).agg(
            F.count("*").alias(f"positions{suffix}"), F.count("market_value_cad").alias(f"valued{suffix}"), F.sum("market_value_cad").alias(f"aum{suffix or '_cad'}")
        )

    now = totals(after, "")
    # Dates never go: a delivery only adds holdings.
    both = now.join(totals(before, "_before"), F.col("_day").eqNullSafe(F.col("_day_before")), "left").fillna(0, ["positions_before", "valued_before"])
    return both.select(F.col("_day").alias("as_of_date"), "positions_before", "valued_before", "aum_before", "positions", "valued", "aum_cad")
