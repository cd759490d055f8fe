"""The five raw exports of the book, read as all-text tables.

Raw columns are never interpreted: every value is a string exactly as exported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column lists of each raw export, in export order.
RAW_COLUMNS: dict[str, list[str]] = {
    "advisors": ["advisor_id", "advisor_name", "branch"],
    "crm_clients": [
        "client_id", "first_name", "last_name", "email",
        "postal_code", "province", "date_of_birth", "advisor_id",
    ],
    "holdings": [
        "holding_id", "client_id", "ticker", "quantity",
        "book_value", "currency", "as_of_date",
    ],
    "prices": ["price_date", "ticker", "close_price", "currency"],
    "fx_usdcad": ["rate_date", "usd_cad"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select columns in order, each as a string."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


@dataclass(frozen=True)
class RawTables:
    """The raw layer: advisors, clients, holdings, prices and the landed USD/CAD series."""

    advisors: DataFrame
    clients: DataFrame
    holdings: DataFrame
    prices: DataFrame
    fx: DataFrame

    def replace(self, **changes: DataFrame) -> "RawTables":
        fields = {
            "advisors": self.advisors, "clients": self.clients, "holdings": self.holdings,
            "prices": self.prices, "fx": self.fx,
        }
        fields.update(changes)
        return RawTables(**fields)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "advisors": self.advisors, "crm_clients": self.clients, "holdings": self.holdings,
            "prices": self.prices, "fx_usdcad": self.fx,
        }


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the five raw exports from Parquet files in data_dir."""
    t = {n: as_text(read_table(spark, data_dir, n), cols) for n, cols in RAW_COLUMNS.items()}
    return RawTables(
        advisors=t["advisors"], clients=t["crm_clients"], holdings=t["holdings"],
        prices=t["prices"], fx=t["fx_usdcad"],
    )


def raw_from_catalog(spark: SparkSession, layer: str = "raw") -> RawTables:
    """The raw layer as stored in the catalog under <layer>.<export name>."""
    t = {n: as_text(spark.table(f"{layer}.{n}"), cols) for n, cols in RAW_COLUMNS.items()}
    return RawTables(
        advisors=t["advisors"], clients=t["crm_clients"], holdings=t["holdings"],
        prices=t["prices"], fx=t["fx_usdcad"],
    )
