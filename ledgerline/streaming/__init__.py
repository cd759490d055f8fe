"""Structured Streaming jobs: holdings valued as files arrive, the rate feed ingested with
per-batch upserts, and running failure counts of the holding row checks.

Every stream keeps its progress in a checkpoint folder, so a restart resumes after the
last committed batch: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.raw import RAW_COLUMNS

HOLDINGS_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS["holdings"])
FEED_SCHEMA = "fetch_id bigint, fetched_at timestamp, http_status int, payload string"


def read_stream(spark: SparkSession, source_dir: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over source_dir with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to process everything present, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
