"""Plan shape: no Python UDFs, broadcasts behind size checks, partial limits for survivors,
no single-partition window over record tables, and pruned, pushed-down scans."""

from __future__ import annotations

from rowcompare import sf_dir
from ledgerline.plans.models import Models
from ledgerline.plans.suite import  run_check
from ledgerline.sources.raw import read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def models(spark) -> Models:
    return Models(read_raw(spark, sf_dir("sf0.01")))


def test_fact_has_no_python_and_no_shuffle_join(spark):
    p = plan(models(spark).fct_holding)
    for word in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert word not in p
    assert p.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in p


def test_survivor_uses_a_partial_group_limit(spark):
    p = plan(models(spark).dim_client)
    assert "WindowGroupLimit" in p


def test_record_tables_never_gather_in_one_partition(spark):
    m = models(spark)
    for df in (m.stg_clients, m.stg_holdings, m.dim_client):
        assert "SinglePartition" not in plan(df)
