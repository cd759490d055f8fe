"""Materialising the warehouse layer by layer, and the whole scheduled refresh.

Layers run in order (staging, core, marts); each model reads tables stored by earlier
layers and is stored with a replace, so a rerun after a stop rebuilds every model from
raw and leaves exactly one copy of each. A model is either a function of the session or
a Spark SQL SELECT string (user-written models).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import models as mdl
from ledgerline.plans.history import severity_gate
from ledgerline.plans.models import StoredModels
from ledgerline.plans.suite import CheckDefinition, run_suite, validate_suite
from ledgerline.sources.raw import RAW_COLUMNS, RawTables, as_text
from ledgerline.sources.tables import ensure_namespace, replace_table

Model = Callable[[SparkSession], DataFrame] | str

LAYER_ORDER = ("staging", "core", "marts")


def _raw(spark: SparkSession, name: str, prefix: str) -> DataFrame:
    return as_text(spark.table(f"{prefix}raw.{name}"), RAW_COLUMNS[name])


def _fct(spark: SparkSession, prefix: str) -> DataFrame:
    stored = StoredModels(spark, prefix=prefix)
    return mdl.fct_holding(
        stored.stg_holdings, stored.stg_fx, stored.stg_prices, stored.dim_client,
        client_rows=stored.client_rows_bound,
    )


def standard_models(raw: RawTables | None = None, prefix: str = "") -> dict[str, list[tuple[str, Model]]]:
    """The standard models per layer, in build order. Staging reads `raw` if given, else
    the stored raw.* tables; core reads the stored staging tables. With a prefix, all layers
    are those of another warehouse, such as a drill's."""

    def src(spark: SparkSession, name: str) -> DataFrame:
        if raw is None:
            return _raw(spark, name, prefix)
        return as_text(raw.by_name()[name], RAW_COLUMNS[name])

    return {
        "staging": [
            ("stg_clients", lambda s: mdl.stg_clients(src(s, "crm_clients"))),
            ("stg_fx", lambda s: mdl.stg_fx(src(s, "fx_usdcad"))),
            ("stg_holdings", lambda s: mdl.stg_holdings(src(s, "holdings"))),
            ("stg_prices", lambda s: mdl.stg_prices(src(s, "prices"))),
        ],
        "core": [
            ("dim_advisor", lambda s: mdl.dim_advisor(src(s, "advisors"))),
            ("dim_client", lambda s: mdl.dim_client(s.table(f"{prefix}staging.stg_clients"))),
            ("fct_holding", lambda s: _fct(s, prefix)),
        ],
        "marts": [],
    }


def build_model(spark: SparkSession, model: Model) -> DataFrame:
    return spark.sql(model) if isinstance(model, str) else model(spark)


def _store(spark: SparkSession, layer: str, name: str, model: Model, prefix: str) -> tuple[str, str, int]:
    stored = replace_table(build_model(spark, model), f"{prefix}{layer}.{name}")
    return layer, name, stored.count()


def materialize_layers(
    spark: SparkSession,
    models: dict[str, list[tuple[str, Model]]] | None = None,
    order: Sequence[str] = LAYER_ORDER,
    parallelism: int = 4,
    prefix: str = "",
) -> DataFrame:
    """Store every model, layer by layer; return (layer, model, row_count) of the stored
    tables. An empty layer is allowed.

    Layers run in order. Inside a layer, models read only earlier layers, except that a
    model may read the one listed before it (dim_client before fct_holding) and SQL models
    all those listed before them. Models are stored in waves of independent ones, submitted
    as concurrent Spark jobs. A model that fails ends the run with its error."""
    models = standard_models(prefix=prefix) if models is None else models
    rows = []
    for layer in order:
        ensure_namespace(spark, f"{prefix}{layer}")
        for wave in _waves(models.get(layer, [])):
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                rows.extend(pool.map(lambda nm: _store(spark, layer, nm[0], nm[1], prefix), wave))
    return spark.createDataFrame(rows, "layer string, model string, row_count bigint")


def _waves(models: list[tuple[str, Model]]) -> list[list[tuple[str, Model]]]:
    """Split a layer into waves: a model that reads a table of its own layer starts a new
    wave after that table's model (declared with DEPENDS_ON_PREVIOUS). What a SQL text reads
    is not declared, so it has a wave of its own."""
    waves: list[list[tuple[str, Model]]] = []
    for name, model in models:
        if not waves or name in DEPENDS_ON_PREVIOUS or isinstance(model, str) or isinstance(waves[-1][-1][1], str):
            waves.append([])
        waves[-1].append((name, model))
    return waves


# Models that read a table stored earlier in their own layer.
DEPENDS_ON_PREVIOUS = {"fct_holding"}


def land_raw(raw: RawTables, layer: str = "raw") -> dict[str, int]:
    """Store the raw exports as all-text tables layer.<export name>; rows per table."""
    counts = {}
    for name, df in raw.by_name().items():
        stored = replace_table(as_text(df, RAW_COLUMNS[name]), f"{layer}.{name}")
        counts[name] = stored.count()
    return counts


def as_of(checks: Sequence[CheckDefinition], today: dt.date) -> list[CheckDefinition]:
    """The checks with the current date replaced by `today`, however their queries write it."""
    return [replace(c, query=re.sub(r"\bcurrent_date\b(\s*\(\s*\))?", f"DATE '{today}'", c.query, flags=re.IGNORECASE)) for c in checks]


def warehouse_refresh(
    spark: SparkSession,
    raw: RawTables,
    checks: Sequence[CheckDefinition],
    run_id: str,
    run_ts: dt.datetime,
    history_table: str = "dq.dq_results",
    today: dt.date | None = None,
) -> DataFrame:
    """Land raw as text, rebuild staging and core, run the suite, append history, and
    return the gate verdict (passed, critical, warning, exit_code). An invalid suite is
    rejected (SuiteRejected) before anything is landed. Checks that compare with the
    current date take `today` instead if it is given."""
    validate_suite(checks)
    if today is not None:
        checks = as_of(checks, today)
    land_raw(raw)
    materialize_layers(spark)
    results = run_suite(spark, checks, run_id, run_ts, history_table)
    return severity_gate(results)


def refresh_landed(
    spark: SparkSession,
    checks: Sequence[CheckDefinition],
    run_id: str,
    run_ts: dt.datetime,
    history_table: str = "dq.dq_results",
) -> DataFrame:
    """Rebuild staging and core from the raw.* tables already landed, run the suite, append
    history and return the gate verdict."""
    validate_suite(checks)
    materialize_layers(spark)
    return severity_gate(run_suite(spark, checks, run_id, run_ts, history_table))


def exit_code(gate: DataFrame) -> int:
    return int(gate.select(F.col("exit_code")).first()[0])
