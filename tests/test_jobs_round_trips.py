"""Jobs that store or re-read data, checked by exact round trips and invariants."""

from __future__ import annotations

import datetime as dt
from ledgerline.operators.defects import DEFECTS
from ledgerline.plans import warehouse as wh
from ledgerline.plans.drill import standard_suite
from ledgerline.plans.models import Models
from ledgerline.sources.raw import  read_raw
from rowcompare import sf_dir

SMALL = "sf0.001"


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_twice_keeps_one_copy_and_two_runs(spark):
    raw = read_raw(spark, sf_dir(SMALL))
    suite = standard_suite()
    table = "dq.refresh_history_test"
    t0 = dt.datetime(2026, 9, 18, 21, 0, tzinfo=dt.timezone.utc)
    first = wh.warehouse_refresh(spark, raw, suite, "20260918T210000Z", t0, table).first()
    second = wh.warehouse_refresh(spark, raw, suite, "20260918T220000Z",
                                  t0 + dt.timedelta(hours=1), table).first()
    assert tuple(first) == tuple(second) and first.exit_code == 1
    history = spark.table(table)
    assert history.select("run_id").distinct().count() == 2
    assert history.count() == 2 * len(suite)
    assert spark.table("core.dim_client").count() == Models(raw).dim_client.count()
