"""Running declared checks: one check into pass/fail/error, a whole suite into a history
run, and the fused evaluation of all row-level checks with one scan per table.

A check definition is (name, severity, description, query); the query is Spark SQL that
returns one `failing_key` row per failure over the catalog tables (staging.*, core.*).
Each check runs as its own Spark jobs inside one try block, so a parse error, a missing
table, a missing key column or a run-time error in the key makes that check `error` and
never stops the others. Counting and sampling happen on executors; the driver receives
one row per check.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.checks import SEVERITIES
from ledgerline.plans.models import Models

try:
    import yaml
except ImportError:
    yaml = None

SAMPLE_SIZE = 5
STANDARD_SUITE_YAML = os.path.join(os.path.dirname(__file__), "standard_checks.yaml")
ERROR_TEXT_LIMIT = 200

RESULT_SCHEMA = (
    "run_id string, check_name string, severity string, description string, "
    "status string, failing_rows bigint, sample_keys string"
)
SUITE_SCHEMA = (
    "run_id string, run_ts timestamp, check_name string, severity string, "
    "description string, status string, failing_rows bigint, sample_keys string"
)


class SuiteRejected(ValueError):
    """The check definitions are invalid: duplicate names or unknown severities."""


@dataclass(frozen=True)
class CheckDefinition:
    name: str
    severity: str
    description: str
    query: str


def load_checks(definitions: DataFrame) -> list[CheckDefinition]:
    """Check definitions from a (name, severity, description, query) table, in table order.

    A suite is configuration: a handful of rows, read once on the driver."""
    rows = definitions.select("name", "severity", "description", "query").collect()
    return [CheckDefinition(r["name"], r["severity"], r["description"], r["query"]) for r in rows]


def load_checks_yaml(path: str = STANDARD_SUITE_YAML) -> list[CheckDefinition]:
    """Check definitions from a YAML list of {name, severity, description, query}."""
    if yaml is None:
        raise ImportError("reading a YAML check suite needs PyYAML")
    with open(path, encoding="utf-8") as f:
        entries = yaml.safe_load(f) or []
    return [
        CheckDefinition(str(e["name"]), str(e["severity"]), str(e["description"]), str(e["query"]))
        for e in entries
    ]


def checks_table(spark: SparkSession, checks: Sequence[CheckDefinition]) -> DataFrame:
    """Check definitions as a (name, severity, description, query) table, to store a suite."""
    return spark.createDataFrame(
        [(c.name, c.severity, c.description, c.query) for c in checks],
        "name string, severity string, description string, query string",
    )


def validate_suite(checks: Sequence[CheckDefinition]) -> None:
    """Reject duplicate names and severities other than exactly 'critical' or 'warning'."""
    names = [c.name for c in checks]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise SuiteRejected(f"duplicate check names: {dupes}")
    bad = sorted({c.severity for c in checks if c.severity not in SEVERITIES})
    if bad:
        raise SuiteRejected(f"unknown severities: {bad}")


def rendered_key(key: Column) -> Column:
    """A failing key as text, NULL written 'NULL'."""
    return F.coalesce(key.cast("string"), F.lit("NULL"))


def sample_text(keys: Sequence[str]) -> str:
    return ", ".join(keys)


def evaluate(failures: DataFrame) -> tuple[int, str]:
    """(failure count, sample of the five smallest keys as text).

    The check query runs once: its keys, rendered as text, are kept (memory, spilling to
    disk) while they are counted and sampled, then released. Rendering every key also
    makes a key expression that fails at run time raise here, instead of being pruned
    away by a bare count."""
    if "failing_key" not in failures.columns:
        raise ValueError("the check query returns no failing_key column")
    keys = failures.select(rendered_key(F.col("failing_key")).alias("k"))
    keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = keys.count()
        if n == 0:
            return 0, ""
        top = keys.orderBy("k").limit(SAMPLE_SIZE).collect()
    finally:
        keys.unpersist()
    return n, sample_text([r["k"] for r in top])


def run_check(spark: SparkSession, check: CheckDefinition, run_id: str) -> dict:
    """Evaluate one check into a result row (run_id, check_name, severity, description,
    status, failing_rows, sample_keys)."""
    base = {
        "run_id": run_id, "check_name": check.name,
        "severity": check.severity, "description": check.description,
    }
    try:
        n, sample = evaluate(spark.sql(check.query))
    except Exception as exc:
        message = str(exc).strip()
        return {**base, "status": "error", "failing_rows": None,
                "sample_keys": message[:ERROR_TEXT_LIMIT]}
    return {**base, "status": "pass" if n == 0 else "fail", "failing_rows": n,
            "sample_keys": sample}


@contextmanager
def ansi_semantics(spark: SparkSession):
    """Evaluate check SQL with ANSI semantics (a bad cast is an error, not a NULL), restoring
    the session's setting afterwards."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def run_checks(spark: SparkSession, checks: Sequence[CheckDefinition], run_id: str,
               parallelism: int = 4) -> DataFrame:
    """Each check evaluated on its own; one result row per check, in definition order.

    Checks are independent, so up to `parallelism` of them are submitted as concurrent
    Spark jobs; each keeps its own try block, so one failure never affects another."""
    with ansi_semantics(spark), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(lambda c: run_check(spark, c, run_id), checks))
    cols = [f.split()[0] for f in RESULT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RESULT_SCHEMA)


def new_run(now: dt.datetime | None = None) -> tuple[str, dt.datetime]:
    """(run_id, run_ts) for a run starting now (UTC); run_id is YYYYMMDDTHHMMSSZ, run_ts to the microsecond."""
    now = now or dt.datetime.now(dt.timezone.utc)
    now = now.astimezone(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%SZ"), now


def run_suite(
    spark: SparkSession,
    checks: Sequence[CheckDefinition],
    run_id: str,
    run_ts: dt.datetime,
    history_table: str | None = "dq.dq_results",
) -> DataFrame:
    """Run a validated suite once: one run id and time for all checks, continuing past
    errors, then append the results to history. Raises SuiteRejected before running
    anything (and before appending) if the definitions are invalid."""
    from ledgerline.sources.tables import append_results

    validate_suite(checks)
    results = run_checks(spark, checks, run_id)
    stamped = results.select(
        "run_id", F.lit(run_ts).cast("timestamp").alias("run_ts"), "check_name", "severity",
        "description", "status", "failing_rows", "sample_keys",
    )
    rows = stamped.collect()
    out = spark.createDataFrame(rows, SUITE_SCHEMA)
    if history_table:
        append_results(out, history_table)
    return out


def empty_suite_result(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SUITE_SCHEMA)


# ---- samples and fused checks ------------------------------------------------------------

def top_keys(failures: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """(check_name, sample_keys): the k smallest rendered keys per check, repeats kept.

    row_number filtered to k plans a WindowGroupLimit: each task keeps its k smallest per
    check before the shuffle, so a check failing on a billion rows ships k rows per task."""
    rendered = failures.select("check_name", rendered_key(F.col("failing_key")).alias("k"))
    w = Window.partitionBy("check_name").orderBy("k")
    top = rendered.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return top.groupBy("check_name").agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("_rn", "k"))), lambda s: s["k"]
        ), ", ").alias("sample_keys")
    )


def samples(failures: DataFrame, names: Sequence[str]) -> DataFrame:
    """(check_name, sample_keys) for every named check: its five smallest failing keys as
    text, '' when it has none. Only the per-task top keys are shuffled."""
    spark = failures.sparkSession
    all_checks = spark.createDataFrame([(n,) for n in names], "check_name string")
    j = all_checks.join(top_keys(failures), "check_name", "left")
    return j.select("check_name", F.coalesce(F.col("sample_keys"), F.lit("")).alias("sample_keys"))


def summarize(failures: DataFrame, names: Sequence[str]) -> DataFrame:
    """(check_name, status, failing_rows, sample_keys) for every named check, passing ones
    included, from a (check_name, failing_key) failure table."""
    spark = failures.sparkSession
    counts = failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("failing_rows"))
    all_checks = spark.createDataFrame([(n,) for n in names], "check_name string")
    j = all_checks.join(counts, "check_name", "left").join(top_keys(failures), "check_name", "left")
    n = F.coalesce(F.col("failing_rows"), F.lit(0).cast("bigint"))
    return j.select(
        "check_name",
        F.when(n > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
        n.alias("failing_rows"),
        F.coalesce(F.col("sample_keys"), F.lit("")).alias("sample_keys"),
    )


def exploded_failures(table: DataFrame, predicates: dict[str, Column], key: Column) -> DataFrame:
    """One pass over a table: (check_name, failing_key) for each row and each predicate it
    fails. Predicates must be true exactly for failing rows (NULL counts as passing)."""
    tagged = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in predicates.items()
    ])
    return (
        table.select(key.cast("string").alias("failing_key"), F.explode(tagged).alias("check_name"))
        .filter(F.col("check_name").isNotNull())
        .select("check_name", "failing_key")
    )


def row_check_predicates(today: dt.date | str | None = None, lo: float = 1.0, hi: float = 2.0):
    """The row-level standard checks grouped by the model table they read."""
    today_col = F.current_date() if today is None else F.lit(str(today)).cast("date")
    return {
        "dim_client": (F.col("client_id"), {
            "client_email_present": F.col("email").isNull(),
            "client_postal_code_valid": ~F.col("postal_code_valid"),
            "client_dob_not_future": F.col("date_of_birth") > today_col,
        }),
        "fct_holding": (F.col("holding_id"), {
            "holding_client_fk": F.col("orphan_client"),
            "holding_currency_consistent": F.col("currency_mismatch"),
            "holding_quantity_positive": F.col("negative_quantity"),
            "holding_valued": F.col("market_value_cad").isNull(),
            "price_present_for_holdings": F.col("close_price").isNull(),
        }),
        "stg_fx": (F.date_format("rate_date", "yyyy-MM-dd"), {
            "fx_rate_plausible": ~F.col("usd_cad").between(lo, hi),
        }),
    }


def fused_row_checks(m: Models, today: dt.date | str | None = None) -> DataFrame:
    """All row-level standard checks with one scan per model table.

    Each table is read once into its (check_name, failing_key) failures; the failures of
    all tables are kept (memory, spilling to disk) while the counts and samples are taken
    in one pass, then released. The result equals evaluating the checks one by one."""
    tables = {"dim_client": m.dim_client, "fct_holding": m.fct_holding, "stg_fx": m.stg_fx}
    names: list[str] = []
    failures = None
    for table_name, (key, preds) in row_check_predicates(today).items():
        part = exploded_failures(tables[table_name], preds, key)
        failures = part if failures is None else failures.unionByName(part)
        names.extend(preds)
    failures = failures.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = summarize(failures, names).collect()
    finally:
        failures.unpersist()
    spark = m.dim_client.sparkSession
    return spark.createDataFrame(
        rows, "check_name string, status string, failing_rows bigint, sample_keys string"
    )


def all_standard_failures(m: Models, today: dt.date | str | None = None) -> DataFrame:
    """(check_name, failing_key) of all fourteen standard checks, with the row-level checks
    of each model table read in one pass and the others (unique, foreign key, row count)
    added as their own plans.

    Freshness becomes a row predicate on the fact here: an unobserved calendar day has
    exactly one series row, so the fact row's own carried flag marks exactly the pairs the
    check would join, and the newest published date is one scalar."""
    from ledgerline.operators.enrich import newest_published
    from ledgerline.plans import checks as chk

    predicates = row_check_predicates(today)
    newest = newest_published(m.stg_fx)
    fact_key, fact_preds = predicates["fct_holding"]
    fact_preds = dict(fact_preds)
    fact_preds["fx_rate_fresh"] = F.coalesce(F.col("fx_carried_forward"), F.lit(False)) & (
        F.datediff(F.col("as_of_date"), F.lit(newest).cast("date")) > 4)
    predicates["fct_holding"] = (fact_key, fact_preds)
    tables = {"dim_client": m.dim_client, "fct_holding": m.fct_holding, "stg_fx": m.stg_fx}
    parts = [
        exploded_failures(tables[t], preds, key) for t, (key, preds) in predicates.items()
    ]
    row_level = {name for _, (_, preds) in predicates.items() for name in preds}
    for check in chk.STANDARD_CHECKS:
        if check.name not in row_level:
            parts.append(chk.standard_failures(m, check.name, today).select(
                F.lit(check.name).alias("check_name"), "failing_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
