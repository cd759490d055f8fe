"""Holdings valued continuously as holding files arrive.

Each micro-batch is valued like any other table, so lookups of every size work, and stored
under its batch number. A batch that is repeated after a failure replaces itself, which with
the checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.models import Models, fct_holding, stg_holdings
from ledgerline.sources.snapshot import write_version
from ledgerline.streaming import HOLDINGS_SCHEMA, read_stream, run_to_end

VALUED_COLUMNS = [
    "holding_id", "client_id", "ticker", "quantity", "currency", "as_of_date",
    "close_price", "usd_cad", "orphan_client", "market_value_cad",
]


def value_holdings(holdings: DataFrame, static: Models) -> DataFrame:
    """Stage raw holding rows and value them against static models, as the holding fact is.

    Only the clients' ids are read, so no batch ranks the client records."""
    valued = fct_holding(
        stg_holdings(holdings), static.stg_fx, static.stg_prices, static.client_ids,
        static.max_broadcast_bytes, static.client_rows_bound,
    )
    return valued.select(*VALUED_COLUMNS)


def stream_holdings_valuation(
    spark: SparkSession,
    source_dir: str,
    static: Models,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Value every holding file present in source_dir that earlier runs have not, append
    the valued rows to sink_dir, and stop (availableNow)."""
    stream = read_stream(spark, source_dir, HOLDINGS_SCHEMA, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(value_holdings(batch, static), sink_dir, int(batch_id))

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def valued_holdings(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All holdings valued so far."""
    return spark.read.parquet(sink_dir).select(*VALUED_COLUMNS)
