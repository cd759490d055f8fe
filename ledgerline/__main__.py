"""Command line: the scheduled warehouse refresh.

  python -m ledgerline refresh --parquet DIR
      DIR holds the exports as Parquet (advisors, crm_clients, holdings, prices, fx_usdcad)
      and the check definitions (dq_checks).
  python -m ledgerline refresh --csv DIR --checks PATH
      DIR holds the exports as <table>.csv; PATH is a Parquet table of check definitions
      or a YAML suite (.yaml / .yml), such as ledgerline/plans/standard_checks.yaml.

Lands the raw exports as text, rebuilds staging and core, runs the check suite, appends
the results to dq.dq_results and exits 1 if a critical check failed or errored. A suite
with duplicate names or unknown severities is rejected before anything is checked or
appended, and the command exits 2.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import warehouse as wh
from ledgerline.plans.history import failed_checks
from ledgerline.plans.suite import SuiteRejected, load_checks, load_checks_yaml, new_run, validate_suite
from ledgerline.sources.raw import read_raw, read_table
from ledgerline.sources.tables import land_directory


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land, rebuild, check and gate")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--parquet", help="folder of Parquet exports and dq_checks")
    source.add_argument("--csv", help="folder of <table>.csv exports")
    refresh.add_argument("--checks", help="check definitions: Parquet table or YAML suite")
    refresh.add_argument("--history", default="dq.dq_results", help="history table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ledgerline-refresh").getOrCreate()
    run_id, run_ts = new_run()
    try:
        gate = _refresh(spark, args, parser, run_id, run_ts)
    except SuiteRejected as exc:
        print(f"run {run_id}: check suite rejected: {exc}", file=sys.stderr)
        return 2
    row = gate.first()
    print(f"run {run_id}: {row['passed']} passed, {row['critical']} critical, "
          f"{row['warning']} warning")
    results = spark.table(args.history).filter((F.col("run_id") == run_id) & (F.col("run_ts") == F.lit(run_ts)))
    for r in failed_checks(results).orderBy("severity", "check_name").collect():
        print(f"  {r.severity} {r.check_name}: {r.status}, {r.failing_rows} rows: {r.sample_keys}")
    return int(row["exit_code"])


def _checks(spark, path):
    if path.endswith((".yaml", ".yml")):
        return load_checks_yaml(path)
    return load_checks(spark.read.parquet(path))


def _refresh(spark, args, parser, run_id, run_ts):
    if args.parquet:
        checks = (_checks(spark, args.checks) if args.checks
                  else load_checks(read_table(spark, args.parquet, "dq_checks")))
        gate = wh.warehouse_refresh(spark, read_raw(spark, args.parquet), checks, run_id, run_ts,
                                    args.history)
    else:
        if not args.checks:
            parser.error("--checks is required with --csv")
        checks = _checks(spark, args.checks)
        validate_suite(checks)
        land_directory(spark, args.csv, "raw")
        gate = wh.refresh_landed(spark, checks, run_id, run_ts, args.history)
    return gate


if __name__ == "__main__":
    sys.exit(main())
