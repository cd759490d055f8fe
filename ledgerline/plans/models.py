"""The seven warehouse models: staging (clean, type, flag, rank) and core (choose, value).

Staging labels rows and never drops them (except unparseable rate observations); core
chooses among them. Every model is a function from DataFrames to a DataFrame, so the same
code builds a lazy plan from Parquet exports, from landed CSV, or from catalog tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.flags import (
    expected_by_suffix,
    mismatch_flag,
    negative_flag,
    pattern_flag,
)
from ledgerline.functions.parse import date_text, number_text, whole_number_text
from ledgerline.functions.text import clean_code, clean_email, clean_text
from ledgerline.operators.dedupe import keep_survivor, quality_rank
from ledgerline.operators.enrich import convert_value, orphan_flag, price_lookup, rate_lookup
from ledgerline.operators.series import densify_daily, parsed_observations
from ledgerline.session import DEFAULT_BROADCAST_BYTES
from ledgerline.sources.raw import RawTables

STG_CLIENTS_COLUMNS = [
    "client_id", "first_name", "last_name", "email", "postal_code",
    "province", "date_of_birth", "advisor_id", "postal_code_valid", "dedupe_rank",
]
DIM_CLIENT_COLUMNS = [
    "client_id", "first_name", "last_name", "email", "postal_code",
    "postal_code_valid", "province", "date_of_birth", "advisor_id",
]
# Client ids with more records than this are ranked by a distributed sort, not a window.
HOT_KEY_ROWS = 1_000_000

FCT_HOLDING_COLUMNS = [
    "holding_id", "client_id", "ticker", "quantity", "book_value", "currency", "as_of_date",
    "currency_mismatch", "negative_quantity", "close_price", "usd_cad", "fx_carried_forward",
    "orphan_client", "market_value_local", "market_value_cad",
]


def typed_clients(clients: DataFrame) -> DataFrame:
    """Client records cleaned and typed, with the postal-code flag, before ranking."""
    typed = clients.select(
        clean_text("client_id").alias("client_id"),
        clean_text("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        clean_email("email").alias("email"),
        clean_code("postal_code").alias("postal_code"),
        clean_text("province").alias("province"),
        date_text("date_of_birth").alias("date_of_birth"),
        clean_text("advisor_id").alias("advisor_id"),
    )
    return typed.withColumn("postal_code_valid", pattern_flag("postal_code"))


def rank_clients(typed: DataFrame, hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Rank the records of each client id: email present first, valid postal code first,
    then first name by code point with NULL last, then every other column (NULL last), so
    only identical records can tie."""
    tie_breakers = [
        "last_name", "email", "postal_code", "province", "date_of_birth", "advisor_id",
    ]
    order = [F.col("first_name").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    return quality_rank(
        typed,
        keys=["client_id"],
        preferences=[F.col("email").isNotNull(), F.col("postal_code_valid")],
        order=order,
        split_hot_keys_above=hot_key_rows,
    )


def stg_clients(clients: DataFrame, hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Every client record cleaned, typed, flagged and ranked within its client id."""
    return rank_clients(typed_clients(clients), hot_key_rows).select(*STG_CLIENTS_COLUMNS)


def stg_holdings(holdings: DataFrame) -> DataFrame:
    """Every holding record cleaned and typed, with currency and sign flags (never NULL)."""
    typed = holdings.select(
        clean_text("holding_id").alias("holding_id"),
        clean_text("client_id").alias("client_id"),
        clean_code("ticker").alias("ticker"),
        whole_number_text("quantity").alias("quantity"),
        number_text("book_value").alias("book_value"),
        clean_code("currency").alias("currency"),
        date_text("as_of_date").alias("as_of_date"),
    )
    return typed.select(
        "*",
        expected_by_suffix("ticker").alias("expected_currency"),
    ).select(
        "*",
        mismatch_flag("currency", "expected_currency").alias("currency_mismatch"),
        negative_flag("quantity").alias("negative_quantity"),
    )


def stg_prices(prices: DataFrame) -> DataFrame:
    """Daily closes cleaned and typed; no filter, dedupe or fill."""
    return prices.select(
        date_text("price_date").alias("price_date"),
        clean_code("ticker").alias("ticker"),
        number_text("close_price").alias("close_price"),
        clean_code("currency").alias("currency"),
    )


def fx_observations(fx: DataFrame) -> DataFrame:
    """Published USD/CAD observations: rows whose date and rate both parse."""
    return parsed_observations(fx, "rate_date", "usd_cad")


def stg_fx(fx: DataFrame, tail_days: int = 7) -> DataFrame:
    """Dense daily USD/CAD series from the first published day to the last plus tail_days,
    carrying the last rate forward, with is_carried_forward on unobserved days."""
    return densify_daily(fx_observations(fx), "rate_date", "usd_cad", tail_days=tail_days)


def dim_advisor(advisors: DataFrame) -> DataFrame:
    """Every advisor record with its three columns trimmed; duplicates kept."""
    return advisors.select(
        clean_text("advisor_id").alias("advisor_id"),
        clean_text("advisor_name").alias("advisor_name"),
        clean_text("branch").alias("branch"),
    )


def dim_client(staged_clients: DataFrame) -> DataFrame:
    """The rank-1 record of each client id."""
    return keep_survivor(staged_clients).select(*DIM_CLIENT_COLUMNS)


def fct_holding(
    staged_holdings: DataFrame,
    series: DataFrame,
    staged_prices: DataFrame,
    clients: DataFrame,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    client_rows: int | None = None,
) -> DataFrame:
    """Every staged holding with its day's rate, exact close, orphan flag and CAD value.

    Three left joins; nothing is dropped and several matches multiply the row. Clients come
    first, as that lookup may read the holdings' client ids beforehand. The prices come last:
    they alone may be too large for a broadcast, and then the fact side is shuffled once.
    """
    h = orphan_flag(staged_holdings, clients, "client_id", "orphan_client",
                    max_broadcast_bytes=max_broadcast_bytes, parent_rows=client_rows)
    h = rate_lookup(h, series, max_broadcast_bytes)
    h = price_lookup(h, staged_prices, max_broadcast_bytes)
    local, cad = convert_value(F.col("quantity"), F.col("close_price"), F.col("currency"), F.col("usd_cad"))
    return h.select(
        *FCT_HOLDING_COLUMNS[:-2],
        local.alias("market_value_local"),
        cad.alias("market_value_cad"),
    )


class Models:
    """Lazily built warehouse models over one set of raw tables.

    Each model is built once per instance, so several checks over the same model share a
    plan (and the size checks of its broadcasts run once).
    """

    def __init__(self, raw: RawTables | None, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES):
        self.raw = raw
        self.max_broadcast_bytes = max_broadcast_bytes

    @cached_property
    def stg_clients(self) -> DataFrame:
        return stg_clients(self.raw.clients)

    @cached_property
    def stg_holdings(self) -> DataFrame:
        return stg_holdings(self.raw.holdings)

    @cached_property
    def stg_prices(self) -> DataFrame:
        return stg_prices(self.raw.prices)

    @cached_property
    def stg_fx(self) -> DataFrame:
        return stg_fx(self.raw.fx)

    @cached_property
    def dim_advisor(self) -> DataFrame:
        return dim_advisor(self.raw.advisors)

    @cached_property
    def dim_client(self) -> DataFrame:
        return dim_client(self.stg_clients)

    @cached_property
    def client_ids(self) -> DataFrame:
        """The ids of all client records: what the orphan flag needs, without ranking anyone."""
        return self.raw.clients.select(clean_text("client_id").alias("client_id"))

    @cached_property
    def client_rows_bound(self) -> int:
        """Upper bound on dim_client rows: the raw client record count (a metadata count)."""
        return self.raw.clients.count()

    @cached_property
    def fct_holding(self) -> DataFrame:
        return fct_holding(
            self.stg_holdings, self.stg_fx, self.stg_prices, self.client_ids,
            self.max_broadcast_bytes, self.client_rows_bound,
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "staging.stg_clients": self.stg_clients,
            "staging.stg_holdings": self.stg_holdings,
            "staging.stg_prices": self.stg_prices,
            "staging.stg_fx": self.stg_fx,
            "core.dim_advisor": self.dim_advisor,
            "core.dim_client": self.dim_client,
            "core.fct_holding": self.fct_holding,
        }


class StoredModels(Models):
    """Models read back from the catalog (staging.* and core.*) after materialisation."""

    def __init__(self, spark, raw: RawTables | None = None,
                 max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, prefix: str = ""):
        super().__init__(raw, max_broadcast_bytes)
        self.spark = spark
        self.prefix = prefix

    def _t(self, name: str) -> DataFrame:
        return self.spark.table(self.prefix + name)

    @cached_property
    def stg_clients(self) -> DataFrame:
        return self._t("staging.stg_clients")

    @cached_property
    def stg_holdings(self) -> DataFrame:
        return self._t("staging.stg_holdings")

    @cached_property
    def stg_prices(self) -> DataFrame:
        return self._t("staging.stg_prices")

    @cached_property
    def stg_fx(self) -> DataFrame:
        return self._t("staging.stg_fx")

    @cached_property
    def dim_advisor(self) -> DataFrame:
        return self._t("core.dim_advisor")

    @cached_property
    def dim_client(self) -> DataFrame:
        return self._t("core.dim_client")

    @cached_property
    def client_ids(self) -> DataFrame:
        return self.dim_client.select("client_id")

    @cached_property
    def client_rows_bound(self) -> int:
        """Row count of the stored client dimension (a metadata count)."""
        return self.dim_client.count()

    @cached_property
    def fct_holding(self) -> DataFrame:
        return self._t("core.fct_holding")
