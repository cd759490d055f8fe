"""Running failure counts of the holding row checks while holdings arrive as a stream.

Each micro-batch is staged and flagged (currency mismatch, negative quantity, orphan client)
like any other table, so a client table of any size works. Its counts per check are stored
under the batch number and summed when read. A batch repeated after a failure replaces its
own counts, so no file is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.enrich import orphan_flag
from ledgerline.plans.models import stg_holdings
from ledgerline.sources.snapshot import versions, write_version
from ledgerline.streaming import HOLDINGS_SCHEMA, read_stream, run_to_end

STREAM_CHECKS = {
    "holding_currency_consistent": "currency_mismatch",
    "holding_quantity_positive": "negative_quantity",
    "holding_client_fk": "orphan_client",
}


def check_flags(holdings: DataFrame, clients: DataFrame, client_rows: int | None = None) -> DataFrame:
    """(check_name) once per failing holding row, for the three holding row checks."""
    staged = orphan_flag(stg_holdings(holdings), clients, "client_id", parent_rows=client_rows)
    tags = F.array(*[
        F.when(F.col(flag), F.lit(name)) for name, flag in STREAM_CHECKS.items()
    ])
    return staged.select(F.explode(tags).alias("check_name")).filter(F.col("check_name").isNotNull())


def stream_check_counts(
    spark: SparkSession,
    source_dir: str,
    clients: DataFrame,
    counts_root: str,
    checkpoint_dir: str,
    client_rows: int | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count failures of the holding row checks over every file in source_dir, then stop."""
    stream = read_stream(spark, source_dir, HOLDINGS_SCHEMA, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = check_flags(batch, clients, client_rows).groupBy("check_name").agg(F.count(F.lit(1)).alias("failing_rows"))
        write_version(counts, counts_root, int(batch_id))

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def current_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Failing rows per check as of the newest batch; checks with no failures show 0."""
    names = spark.createDataFrame([(n,) for n in STREAM_CHECKS], "check_name string")
    batches = versions(spark, counts_root)
    if batches is None:
        return names.select("check_name", F.lit(0).cast("bigint").alias("failing_rows"))
    counts = batches.groupBy("check_name").agg(F.sum("failing_rows").alias("failing_rows"))
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows")
    )
