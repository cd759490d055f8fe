"""Intermediate tables of long jobs, stored where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and return the stored table.

    The result has no lineage before the files, so a lost executor never repeats the work
    behind them, and each step of an iteration starts from a short plan."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
