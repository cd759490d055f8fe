"""The defect drill: prove on real tables that the check suite catches seeded defects.

Inject the eight defects, export the injected tables as CSV and the manifest as JSON, land
the exports, rebuild the models, run the standard suite, and reconcile the manifest with
the keys each covering check found.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import defects as dfx
from ledgerline.plans.checks import STANDARD_CHECK_SQL, STANDARD_CHECKS
from ledgerline.plans.suite import CheckDefinition, new_run, run_suite
from ledgerline.plans.warehouse import materialize_layers
from ledgerline.sources.csv import write_csv
from ledgerline.sources.raw import RawTables
from ledgerline.sources.tables import land_directory


def standard_suite() -> list[CheckDefinition]:
    return [
        CheckDefinition(c.name, c.severity, c.description, in_drill(STANDARD_CHECK_SQL[c.name]))
        for c in STANDARD_CHECKS
    ]


#: The drill has layers of its own, so injected defects never reach the live tables.
PREFIX = "drill_"


def in_drill(query: str) -> str:
    """A check's query over the drill's tables."""
    return re.sub(r"\b(staging|core)\.", rf"{PREFIX}\1.", query)


def covering_failures(spark: SparkSession) -> DataFrame:
    """(check_name, failing_key) of the checks that cover a defect, over the drill's models."""
    parts = [
        spark.sql(in_drill(STANDARD_CHECK_SQL[d.check])).select(
            F.lit(d.check).alias("check_name"), F.col("failing_key").cast("string")
        )
        for d in dfx.DEFECTS if d.check
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def defect_drill(
    spark: SparkSession,
    raw: RawTables,
    work_dir: str,
    seed: int = dfx.DEFAULT_SEED,
    run: tuple[str, dt.datetime] | None = None,
    history_table: str = "dq.drill_results",
) -> DataFrame:
    """Inject, export, land, rebuild, check and reconcile; returns the reconciliation."""
    injected, manifest = dfx.inject_all(raw, seed)
    exports = f"{work_dir}/exports"
    for name, df in injected.by_name().items():
        write_csv(df, f"{exports}/{name}.csv", compression="lz4")
    dfx.write_manifest_json(manifest, f"{work_dir}/manifest")
    land_directory(spark, exports, f"{PREFIX}raw")
    materialize_layers(spark, prefix=PREFIX)
    run_id, run_ts = run or new_run()
    run_suite(spark, standard_suite(), run_id, run_ts, history_table)
    stored_manifest = dfx.read_manifest_json(spark, f"{work_dir}/manifest").select(
        "defect", F.explode("keys").alias("key")
    )
    return dfx.reconcile(stored_manifest, covering_failures(spark))
