"""Running checks: pass, fail with count and sample, error isolation, gating, suite
validation and history appends."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from ledgerline.plans.history import severity_gate
from ledgerline.plans.suite import (
    CheckDefinition,
    SuiteRejected,
    run_check,
    run_suite,
    validate_suite,
)

FACT = "holding_id string, client_id string, quantity int, orphan_client boolean, " \
       "negative_quantity boolean, market_value_cad double"


@pytest.fixture()
def fact_table(spark):
    # a small made-up fact for the test
    name = f"fact_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([
        ("P-17", "K4", 8, False, False, 212.5),
        ("P-18", "K4", -3, False, True, -79.7),
        ("P-23", "gone", 41, True, False, 1089.0),
        ("P-31", "K9", 12, False, False, 64.8),
    ], FACT).createOrReplaceTempView(name)
    return name


def check(name, query, severity="critical"):
    return CheckDefinition(name, severity, "made-up check for the test", query)


def test_key_errors_are_errors(spark, fact_table):
    no_key = run_check(spark, check("k", f"SELECT holding_id FROM {fact_table}"), "r1")
    assert no_key["status"] == "error"
    bad_cast = run_check(spark, check(
        "c", f"SELECT CAST(concat('q', holding_id) AS INT) AS failing_key FROM {fact_table}"), "r1")
    assert bad_cast["status"] == "error"
    broken_sql = run_check(spark, check("p", "SELEC nothing"), "r1")
    assert broken_sql["status"] == "error"


def test_gate(spark):
    rows = [("pass", "critical"), ("fail", "warning")]
    df = spark.createDataFrame(rows, "status string, severity string")
    assert tuple(severity_gate(df).first()) == (1, 0, 1, 0)
    df = spark.createDataFrame([("fail", "critical")], "status string, severity string")
    assert tuple(severity_gate(df).first()) == (0, 1, 0, 1)
    df = spark.createDataFrame([("error", "warning")], "status string, severity string")
    assert tuple(severity_gate(df).first()) == (0, 0, 1, 0), "errored warnings never gate"


def test_suite_validation():
    with pytest.raises(SuiteRejected):
        validate_suite([check("a", "SELECT 1"), check("a", "SELECT 2")])
    with pytest.raises(SuiteRejected):
        validate_suite([check("a", "SELECT 1", severity="Critical")])


def test_suite_appends_once_per_run_and_continues_past_errors(spark, fact_table):
    table = f"dq.hist_{uuid.uuid4().hex[:8]}"
    checks = [
        check("orphans", f"SELECT holding_id AS failing_key FROM {fact_table} WHERE orphan_client"),
        check("broken", "SELECT x AS failing_key FROM core.no_such_table", "warning"),
        check("negatives", f"SELECT holding_id AS failing_key FROM {fact_table} WHERE negative_quantity"),
    ]
    ts = dt.datetime(2026, 9, 18, 10, 0, tzinfo=dt.timezone.utc)
    out = run_suite(spark, checks, "20260918T100000Z", ts, table)
    assert [r.status for r in out.orderBy("check_name").collect()] == ["error", "fail", "fail"]
    run_suite(spark, checks, "20260918T100000Z", ts, table)
    assert spark.table(table).count() == 3, "a retried run id is not appended twice"
    run_suite(spark, checks, "20260918T110000Z", ts + dt.timedelta(hours=1), table)
    assert spark.table(table).count() == 6
    with pytest.raises(SuiteRejected):
        run_suite(spark, checks + checks[:1], "20260918T120000Z", ts, table)
    assert spark.table(table).count() == 6, "a rejected suite appends nothing"


def test_checks_use_ansi_semantics_even_when_the_session_does_not(spark, fact_table):
    from ledgerline.plans.suite import run_checks
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        out = run_checks(spark, [check(
            "c", f"SELECT CAST(concat('q', holding_id) AS INT) AS failing_key FROM {fact_table}")], "r")
        assert out.first().status == "error"
        assert spark.conf.get("spark.sql.ansi.enabled") == "false"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
