"""What a run reports to look into."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans.history import failed_checks
from ledgerline.plans.suite import CheckDefinition
from ledgerline.plans.warehouse import as_of


def test_failures_and_errors_are_listed_and_passes_are_not(spark):
    results = spark.createDataFrame(
        [("sound", "critical", "pass", 0, ""), ("late", "warning", "fail", 2, "a, b"), ("broken", "critical", "error", None, "no table")],
        "check_name string, severity string, status string, failing_rows bigint, sample_keys string")
    assert sorted(map(tuple, failed_checks(results).collect())) == [("broken", "critical", "error", None, "no table"), ("late", "warning", "fail", 2, "a, b")]


def test_checks_as_of_a_given_day():
    queries = ["SELECT current_date() AS d", "SELECT CURRENT_DATE AS d", "SELECT my_current_date AS d"]
    checks = as_of([CheckDefinition("a", "warning", "", x) for x in queries], dt.date(2026, 1, 5))
    assert [c.query for c in checks] == ["SELECT DATE '2026-01-05' AS d"] * 2 + [queries[2]]
