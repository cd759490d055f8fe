"""Analytics over the stored check history: per-run gate trend, latest status per check,
and daily pass/fail/error counts. All are aggregations (partial, map-side combined) over
distinct history rows, so history can grow without bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.checks import CRITICAL, WARNING

HISTORY_COLUMNS = [
    "run_id", "run_ts", "check_name", "severity", "description",
    "status", "failing_rows", "sample_keys",
]


def _not_passed() -> Column:
    return F.col("status").isin("fail", "error")


def gate_counts() -> list[Column]:
    """passed, critical, warning, exit_code over a group of check results.

    `error` counts as not passed; only critical failures or errors gate the run."""
    critical = F.count_if(_not_passed() & (F.col("severity") == CRITICAL))
    return [
        F.count_if(F.col("status") == "pass").alias("passed"),
        critical.alias("critical"),
        F.count_if(_not_passed() & (F.col("severity") == WARNING)).alias("warning"),
        F.when(critical > 0, 1).otherwise(0).cast("int").alias("exit_code"),
    ]


def severity_gate(results: DataFrame) -> DataFrame:
    """One row summarising a suite run: passed, critical, warning and the exit code."""
    return results.agg(*gate_counts())


def history_trend(history: DataFrame) -> DataFrame:
    """Per run id (exact repeated rows once): earliest run_ts and the gate counts."""
    return history.select(*HISTORY_COLUMNS).distinct().groupBy("run_id").agg(
        F.min("run_ts").alias("run_ts"), *gate_counts()
    ).select("run_id", "run_ts", "passed", "critical", "warning", "exit_code")


def latest_status(history: DataFrame) -> DataFrame:
    """Most recent result per check name: latest run_ts, then greatest run_id, then error
    before fail before pass, then the greater failing_rows (NULL last).

    max_by over an ordering struct is an ordinary aggregate with partial combination, so a
    check with years of history costs one partial row per task."""
    status_rank = (
        F.when(F.col("status") == "error", 3)
        .when(F.col("status") == "fail", 2)
        .when(F.col("status") == "pass", 1)
        .otherwise(0)
    )
    order = F.struct(
        F.col("run_ts"), F.col("run_id"), status_rank, F.col("failing_rows")
    )
    row = F.struct("run_id", "run_ts", "status", "failing_rows")
    latest = history.groupBy("check_name").agg(F.max_by(row, order).alias("r"))
    return latest.select(
        "check_name", "r.run_id", "r.run_ts", "r.status", "r.failing_rows"
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def check_daily(history: DataFrame) -> DataFrame:
    """Per (check_name, UTC day): distinct runs, pass/fail/error counts and the fail rate."""
    d = history.select(*HISTORY_COLUMNS).distinct().withColumn("day", utc_day(F.col("run_ts")))
    agg = d.groupBy("check_name", "day").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count_if(F.col("status") == "pass").alias("passes"),
        F.count_if(F.col("status") == "fail").alias("fails"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )
    rate = F.try_divide(
        (F.col("fails") + F.col("errors")).cast("double"),
        (F.col("passes") + F.col("fails") + F.col("errors")).cast("double"),
    )
    return agg.withColumn("fail_rate", rate)


def failed_checks(results: DataFrame) -> DataFrame:
    """What a run leaves to look into: every check that failed or could not be evaluated."""
    return results.filter(F.col("status") != "pass").select("check_name", "severity", "status", "failing_rows", "sample_keys")
