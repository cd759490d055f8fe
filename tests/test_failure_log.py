"""What became of failing keys between two runs of a suite."""

from __future__ import annotations

import pytest
from ledgerline.plans.failures import failure_log, store_failing_keys
from ledgerline.plans.suite import CheckDefinition, SuiteRejected
from ledgerline.session import scratch_dir


def suite(spark, tables: dict[str, list], broken: str = "", severity: str = "critical"):
    """One check for each table of keys; the one named by broken fails while it runs."""
    checks = []
    for name, keys in tables.items():
        spark.createDataFrame([(k,) for k in keys], "k string").createOrReplaceTempView(f"keys_{name}")
        key = "CAST(concat(k, 'x') AS int)" if name == broken else "k"
        checks.append(CheckDefinition(name, severity, "", f"SELECT {key} AS failing_key FROM keys_{name}"))
    return checks


def test_new_open_and_resolved(spark):
    root = scratch_dir(spark, "keys")
    before = store_failing_keys(spark, suite(spark, {"a": ["1", "2", "2", None], "b": ["7"], "gone": ["9"]}), root)
    after = store_failing_keys(spark, suite(spark, {"a": ["2", "3", "3", None, None], "b": ["8"]}, broken="b", severity="warning"), root)
    assert {tuple(r) for r in failure_log(before, after).collect()} == {
        ("a", "warning", "1", "resolved", 0), ("a", "warning", "2", "open", 1), ("a", "warning", "3", "new", 2), ("a", "warning", None, "open", 2),
        ("b", "warning", "7", "open", None), ("gone", "critical", "9", "open", None),
    }


def test_queries_that_cannot_run(spark):
    checks = [CheckDefinition("missing", "critical", "", "SELECT failing_key FROM no_such_table"), CheckDefinition("nameless", "warning", "", "SELECT 1 AS k")]
    run = store_failing_keys(spark, checks, scratch_dir(spark, "keys"))
    assert [(r.check_name, r.folder) for r in run.collect()] == [("missing", None), ("nameless", None)]
    assert failure_log(run, run).count() == 0


def test_an_invalid_suite_is_rejected(spark):
    with pytest.raises(SuiteRejected):
        store_failing_keys(spark, suite(spark, {"a": ["1"]}, severity="fatal"), scratch_dir(spark, "keys"))
