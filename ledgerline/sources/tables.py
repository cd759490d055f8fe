"""Catalog tables: replace a model table, append check results, land a folder of exports.

Tables live in the session catalog under layer namespaces (raw, staging, core, marts, dq).
Each version of a table is an external Parquet folder <namespace location>/<table>-<version>,
and the catalog names the one in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.csv import land_csv_text

HISTORY_SCHEMA = (
    "run_id string, run_ts timestamp, check_name string, severity string, "
    "description string, status string, failing_rows bigint, sample_keys string"
)


def ensure_namespace(spark: SparkSession, layer: str) -> str:
    """Create the namespace if missing; return its storage location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    return spark.catalog.getDatabase(layer).locationUri.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    layer, table = name.split(".")
    return f"{ensure_namespace(spark, layer)}/{table}"


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace layer.table with df (creating the layer if needed) and return what was stored.

    Every version has a folder of its own, and the catalog moves to it only after the write
    has committed. Readers of the version before keep their files, two writers never touch
    each other's, and df may read the table it replaces. Old folders stay until the
    warehouse's own retention removes them."""
    spark = df.sparkSession
    path = f"{table_location(spark, name)}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in df.schema]:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return stored


def append_results(results: DataFrame, name: str = "dq.dq_results",
                   skip_existing_runs: bool = True, location: str | None = None) -> DataFrame:
    """Append check results to a history table created on first use with a declared schema.

    Earlier rows are never rewritten. With skip_existing_runs, rows of a run (its id and start
    time) already in the table are not appended again, so retrying a run after a failure that
    happened after its append cannot duplicate it. Two runs that began in the same second
    differ in their start time and are both kept.

    results may hold any number of runs. They are appended in one write, each run's rows next
    to one another and the runs in the order of their start, so a backlog of thousands of runs
    costs no more Spark jobs than a single one."""
    spark = results.sparkSession
    location = location or table_location(spark, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({HISTORY_SCHEMA}) USING parquet LOCATION '{location}'"
    )
    cols = [f.split()[0] for f in HISTORY_SCHEMA.split(", ")]
    types = [f.split()[1] for f in HISTORY_SCHEMA.split(", ")]
    batch = results.select(*[F.col(c).cast(t).alias(c) for c, t in zip(cols, types)])
    if skip_existing_runs:
        first, last = batch.agg(F.min("run_id"), F.max("run_id")).first()
        seen = spark.table(name).filter(F.col("run_id").between(first, last)).select("run_id", "run_ts").distinct()
        batch = batch.join(seen, ["run_id", "run_ts"], "left_anti").select(*cols)
    batch.orderBy("run_ts", "run_id").write.insertInto(name)
    return spark.table(name)


def csv_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the *.csv entries (files or folders of part files) directly in folder."""
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    entry = F.regexp_extract(F.col("path"), r"/([^/]+\.csv)(/|$)", 1)
    names = files.select(entry.alias("entry")).filter(F.col("entry") != "").distinct()
    return sorted(r["entry"] for r in names.collect())


def land_directory(spark: SparkSession, folder: str, layer: str = "raw",
                   multi_line: bool = True) -> DataFrame:
    """Land every *.csv export in folder as layer.<stem>, all text, and count rows per table.

    Returns (table_name, row_count); the counts come from the stored tables."""
    ensure_namespace(spark, layer)
    rows = []
    for entry in csv_entries(spark, folder):
        stem = entry[: -len(".csv")]
        landed = land_csv_text(spark, f"{folder.rstrip('/')}/{entry}", multi_line=multi_line)
        stored = replace_table(landed, f"{layer}.{stem}")
        rows.append((stem, stored.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
