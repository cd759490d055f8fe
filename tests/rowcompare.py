"""Order-insensitive comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "advisors", "crm_clients", "holdings", "prices", "fx_usdcad",
    "fx_feed", "dq_checks", "dq_history",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def same_rows(got_rows: list[tuple], want_rows: list[tuple]) -> tuple[bool, str]:
    """Multiset equality with float tolerance; returns (equal, explanation)."""
    if len(got_rows) != len(want_rows):
        g, w = Counter(got_rows), Counter(want_rows)
        return False, (f"row counts: got {len(got_rows)}, want {len(want_rows)}; "
                       f"only got {list((g - w).items())[:5]}; only want {list((w - g).items())[:5]}")
    groups_g: dict = {}
    groups_w: dict = {}
    for r in got_rows:
        e, f = _split(r)
        groups_g.setdefault(e, []).append(f)
    for r in want_rows:
        e, f = _split(r)
        groups_w.setdefault(e, []).append(f)
    if groups_g.keys() != groups_w.keys():
        only_g = [k for k in groups_g if k not in groups_w][:5]
        only_w = [k for k in groups_w if k not in groups_g][:5]
        return False, f"only got {only_g}; only want {only_w}"
    for k, fs in groups_g.items():
        ws = groups_w[k]
        if len(fs) != len(ws):
            return False, f"group {k}: {len(fs)} vs {len(ws)} rows"
        if not all(_close(a, b) for a, b in zip(sorted(fs), sorted(ws))):
            return False, f"group {k}: {sorted(fs)[:3]} vs {sorted(ws)[:3]}"
    return True, ""


def assert_same_rows(df, con, sql: str) -> None:
    ok, why = same_rows(spark_rows(df), duck_rows(con, sql))
    assert ok, why
