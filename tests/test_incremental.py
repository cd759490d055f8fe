"""The fact updated delivery by delivery equals one built from everything at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from ledgerline.plans.incremental import HoldingWarehouse, refresh_report
from ledgerline.plans.models import Models
from ledgerline.session import scratch_dir
from ledgerline.sources.raw import RAW_COLUMNS, RawTables

NAMES = {"advisors": "advisors", "clients": "crm_clients", "holdings": "holdings", "prices": "prices", "fx": "fx_usdcad"}


def raw(spark, **rows) -> RawTables:
    return RawTables(**{
        field: spark.createDataFrame(rows.get(field, []), ", ".join(f"{c} string" for c in RAW_COLUMNS[name])) for field, name in NAMES.items()
    })


def holding(i: int, day: str | None, client: str = "C1", ticker: str = "AAA", currency: str = "USD") -> tuple:
    return (f"H{i}", client, ticker, "10", "5.0", currency, day)


def client(client_id: str) -> tuple:
    return (client_id, "Ann", "Lee", None, None, None, None, None)


FIRST = {
    "clients": [client("C1")],
    "holdings": [holding(1, "2026-01-05"), holding(2, "2026-01-06"), holding(3, None), holding(4, "2026-01-07", "C2"), holding(5, "2026-01-20"), holding(5, "2026-01-20")],
    "prices": [("2026-01-05", "AAA", "2", "USD"), ("2026-01-20", "AAA", "3", "USD")],
    "fx": [("2026-01-05", "1.3"), ("2026-01-15", "1.4")],
}
DELIVERIES = {
    "a late close": {"prices": [("2026-01-06", "AAA", "2.5", "USD")]},
    "a second close for a day": {"prices": [("2026-01-05", "AAA", "2.1", "USD")]},
    "a late rate, carried on": {"fx": [("2026-01-06", "1.35")]},
    "a rate on a day that has one": {"fx": [("2026-01-05", "1.31")]},
    "a client that holdings waited for": {"clients": [client("C2")]},
    "new holdings": {"holdings": [holding(6, "2026-01-06"), holding(7, "2026-02-01"), holding(8, "no date")]},
    "nothing": {},
}
AFFECTED = {
    "a late close": [6], "a second close for a day": [5], "a late rate, carried on": [6, 7], "a rate on a day that has one": [5, 6, 7],
    "a client that holdings waited for": [7], "nothing": [],
}


def files(root: str, day: str) -> set[str]:
    return {os.path.join(folder, x) for folder, _, names in os.walk(root) if folder.endswith(f"as_of_date={day}") for x in names if x.endswith(".parquet")}


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse after the first load."""
    warehouse = HoldingWarehouse(spark, scratch_dir(spark, "warehouse"))
    warehouse.apply(raw(spark, **FIRST))
    return warehouse


@pytest.mark.parametrize("name", DELIVERIES)
def test_equals_a_full_rebuild(spark, name):
    warehouse = HoldingWarehouse(spark, scratch_dir(spark, "warehouse"))
    warehouse.apply(raw(spark, **FIRST))
    root = warehouse.store.root.removeprefix("file:")
    before = files(f"{root}/fact", "2026-01-20")
    days = warehouse.apply(raw(spark, **DELIVERIES[name]))
    everything = {k: FIRST.get(k, []) + DELIVERIES[name].get(k, []) for k in NAMES}
    full, now = Models(raw(spark, **everything)).fct_holding, warehouse.fact()
    assert now.columns == full.columns
    assert now.exceptAll(full).isEmpty() and full.exceptAll(now).isEmpty()
    if name in AFFECTED:
        assert days == [dt.date(2026, 1, x) for x in AFFECTED[name]]
    assert before and files(f"{root}/fact", "2026-01-20") == before


def test_a_repeated_delivery_changes_nothing(spark, loaded):
    record = loaded.store.record().collect()
    assert loaded.apply(raw(spark, **{k: x[::-1] for k, x in FIRST.items()})) == []
    assert loaded.store.record().collect() == record


def test_report_keeps_dates_apart(spark, loaded):
    rows = {r.as_of_date: r for r in refresh_report(loaded.fact().filter("as_of_date < '2026-01-20'"), loaded.fact()).collect()}
    assert tuple(rows[dt.date(2026, 1, 5)])[1:] == (1, 1, 26.0, 1, 1, 26.0)
    assert tuple(rows[dt.date(2026, 1, 20)])[1:] == (0, 0, None, 2, 2, 84.0)
    assert tuple(rows[None])[1:4] == (0, 0, None) and rows[None].positions == 1
