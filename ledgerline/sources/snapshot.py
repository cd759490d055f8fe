"""Versioned snapshots: a Parquet dataset partitioned by an integer `version`.

A new version is written as its own partition and becomes visible only when its write
commits, so readers always see complete versions and the previous version stays in force
until the new one exists (write first, then retire). Rewriting a version replaces only
that partition, so replaying the same version after a failure is idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The whole snapshot dataset, or None if nothing was written yet."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Greatest committed version (optionally strictly below a bound), or None."""
    ds = versions(spark, root)
    if ds is None:
        return None
    if below is not None:
        ds = ds.filter(F.col("version") < below)
    return ds.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Rows of one version, without the version column (partition-pruned read)."""
    return spark.read.parquet(root).filter(F.col("version") == version).drop("version")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write df as `version`, replacing only that version if it already exists."""
    (
        df.withColumn("version", F.lit(version).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(root)
    )
