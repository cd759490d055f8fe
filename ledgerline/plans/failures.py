"""Every failing key of each suite run, and what became of it by the next run.

History keeps a count and five sample keys for each check. Whoever has to repair the data
needs all keys, and to know which of them are new. A run therefore stores its failing keys,
one row for each check and key, and two stored runs are compared without running any check.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.suite import CheckDefinition, ansi_semantics, validate_suite

KEYS = "failing_key string, failing_rows bigint"
RUN = "check_name string, severity string, folder string"


def store_failing_keys(spark: SparkSession, checks: Sequence[CheckDefinition], root: str, parallelism: int = 4) -> DataFrame:
    """Run a suite over the stored models and keep all failing keys of every check under root.

    Returns one row for each check: check_name, severity and the folder of its keys, which is
    NULL if the check ended in an error. Raises SuiteRejected, before running any check, if
    the definitions are invalid."""
    validate_suite(checks)

    def store(check: CheckDefinition) -> tuple[str, str, str | None]:
        folder = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
        try:
            # Counted by key, so one key on a third of all rows is still one row.
            keys = spark.sql(check.query).groupBy(F.col("failing_key").cast("string").alias("failing_key")).agg(F.count("*").alias("failing_rows"))
            keys.write.parquet(folder)
        except Exception:  # whatever a user's query does, the other checks go on
            return check.name, check.severity, None
        return check.name, check.severity, folder

    with ansi_semantics(spark), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return spark.createDataFrame(list(pool.map(store, checks)), RUN)


def stored_keys(run: DataFrame) -> DataFrame:
    """(check_name, failing_key, failing_rows) of a stored run."""
    spark = run.sparkSession
    keys = spark.createDataFrame([], f"check_name string, {KEYS}")
    for r in run.filter("folder IS NOT NULL").collect():
        keys = keys.unionByName(spark.read.schema(KEYS).parquet(r.folder).withColumn("check_name", F.lit(r.check_name)))
    return keys


def failure_log(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per check and key that failed in either of two stored runs: severity, state and failing_rows.

    state is `new`, `open` or `resolved`. A check that ended in an error in the current run, or
    was not part of it, resolves nothing: its earlier keys stay open, with NULL failing_rows."""
    runs = stored_keys(current).withColumn("_now", F.lit(True)).unionByName(stored_keys(previous).withColumn("_now", F.lit(False)))
    keys = runs.groupBy("check_name", "failing_key").agg(
        F.bool_or("_now").alias("_now"), F.bool_or(~F.col("_now")).alias("_then"), F.sum(F.when(F.col("_now"), F.col("failing_rows"))).alias("failing_rows")
    )
    severities = current.select("check_name", "severity", F.col("folder").isNotNull().alias("_evaluated"))
    dropped = previous.join(current, "check_name", "left_anti").select("check_name", "severity", F.lit(False).alias("_evaluated"))
    judged = keys.join(F.broadcast(severities.unionByName(dropped)), "check_name")  # a row for each check of a suite
    state = F.when(F.col("_now") & F.col("_then"), "open").when(F.col("_now"), "new").when(F.col("_evaluated"), "resolved").otherwise("open")
    rows = F.when(F.col("_now"), F.col("failing_rows")).when(F.col("_evaluated"), F.lit(0))
    return judged.select("check_name", "severity", "failing_key", state.alias("state"), rows.cast("long").alias("failing_rows"))
