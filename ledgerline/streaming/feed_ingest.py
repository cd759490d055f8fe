"""Rate feed fetches ingested as they arrive, upserting a rate table keyed by date.

Each micro-batch of fetches is reduced to one state row per date and merged into the
versioned rate table (the later fetch wins, revisions are remembered). The merge is
associative and idempotent and each batch writes its own version from the version before
it, so a replayed batch after a failure produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.feed import DEFAULT_SERIES, rate_table, upsert_rate_batch
from ledgerline.sources.snapshot import latest_version, read_version
from ledgerline.streaming import FEED_SCHEMA, read_stream, run_to_end


def stream_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_dir: str,
    series: str = DEFAULT_SERIES,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Ingest every fetch file present in source_dir not yet ingested, then stop."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_rate_batch(batch.sparkSession, batch, table_root, int(batch_id), series)

    query = (
        read_stream(spark, source_dir, FEED_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def current_rates(spark: SparkSession, table_root: str) -> DataFrame:
    """The rate table as of the newest committed batch."""
    version = latest_version(spark, table_root)
    if version is None:
        return spark.createDataFrame(
            [], "rate_date date, usd_cad double, fetch_id bigint, first_fetch_id bigint, "
                "revised boolean")
    return rate_table(read_version(spark, table_root, version))
