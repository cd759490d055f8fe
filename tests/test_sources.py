"""CSV round trips, table replacement, landing a folder, snapshots and the rate feed."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest

from ledgerline.operators.defects import read_manifest_json, write_manifest_json
from ledgerline.sources.csv import land_csv_text, write_csv
from ledgerline.sources.snapshot import latest_version, read_version, write_version
from ledgerline.sources.tables import land_directory, replace_table

ROWS = [
    ("  padded  ", "Ça va, \"oui\"", "x" * 150),
    ("", None, "line\nbreak"),
    ("UPPER", "ünïcödé", "1,200"),
]


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ledgerline-src-"), name)


def test_csv_round_trip_keeps_values(spark):
    df = spark.createDataFrame(ROWS, "a string, b string, c string")
    path = write_csv(df, fresh("t.csv"), rows_per_file=1)
    back = land_csv_text(spark, path)
    assert back.columns == ["a", "b", "c"]
    def key(row):
        return tuple("" if v is None else v for v in row)
    got = sorted((tuple(r) for r in back.collect()), key=key)
    want = sorted((tuple(None if v == "" else v for v in r) for r in ROWS), key=key)
    assert got == want


def test_compressed_exports_are_smaller_and_land_alike(spark):
    df = spark.range(3000).selectExpr("concat(' H', id % 7, '\\n\"x\" ') AS a", "nullif(id % 3, 0) AS b").coalesce(1)
    folder = fresh("exports")
    sizes = []
    for compression in ("none", "lz4"):
        path = write_csv(df, f"{folder}/{compression}.csv", compression=compression)
        assert land_csv_text(spark, path).exceptAll(df.selectExpr("a", "CAST(b AS string)")).count() == 0
        assert land_csv_text(spark, path).count() == 3000
        sizes.append(sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")))
    assert sizes[1] < sizes[0] / 2


def test_landing_reads_empty_quoted_and_unquoted_fields_as_null(spark):
    path = fresh("raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,qty,note\nH1, 12 ,""\nH2,,x\n"H3","1,200","say ""hi"""\n')
    rows = sorted(tuple(r) for r in land_csv_text(spark, path).collect())
    assert rows == [("H1", " 12 ", None), ("H2", None, "x"), ("H3", "1,200", 'say "hi"')]


def test_replace_twice_leaves_one_copy_even_after_catalog_loss(spark):
    name = f"raw.t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    replace_table(df, name)
    replace_table(df, name)
    assert spark.table(name).count() == 3
    spark.sql(f"DROP TABLE {name}")
    assert replace_table(df, name).count() == 3


def test_land_directory_counts_rows(spark):
    folder = fresh("exports")
    write_csv(spark.createDataFrame([("a",), ("b",)], "x string"), f"{folder}/alpha.csv")
    write_csv(spark.createDataFrame([("c",)], "y string"), f"{folder}/beta.csv")
    layer = f"land_{uuid.uuid4().hex[:6]}"
    out = {r.table_name: r.row_count for r in land_directory(spark, folder, layer).collect()}
    assert out == {"alpha": 2, "beta": 1}
    assert spark.table(f"{layer}.alpha").columns == ["x"]


def test_manifest_json_is_sorted_and_distinct(spark):
    manifest = spark.createDataFrame(
        [("d1", "b"), ("d1", "a"), ("d1", "b"), ("d2", "z")], "defect string, key string")
    path = write_manifest_json(manifest, fresh("manifest"))
    got = {r.defect: r["keys"] for r in read_manifest_json(spark, path).collect()}
    assert got == {"d1": ["a", "b"], "d2": ["z"]}


def test_snapshot_versions(spark):
    root = fresh("snap")
    assert latest_version(spark, root) is None
    write_version(spark.createDataFrame([(1,)], "x int"), root, 5)
    write_version(spark.createDataFrame([(2,), (3,)], "x int"), root, 7)
    write_version(spark.createDataFrame([(2,), (3,)], "x int"), root, 7)
    assert latest_version(spark, root) == 7 and latest_version(spark, root, below=7) == 5
    assert read_version(spark, root, 7).count() == 2


FEED = "fetch_id bigint, fetched_at timestamp, http_status int, payload string"


def payload(obs) -> str:
    return json.dumps({"terms": {}, "observations": obs})


def feed_rows(spark):
    # Made-up feed fetches for the test: a good one, a revision, a truncated payload,
    # a failed fetch and a payload without observations.
    good = payload([
        {"d": "2026-09-14", "FXUSDCAD": {"v": "1.3600"}},
        {"d": "2026-09-15", "FXUSDCAD": {"v": ""}},
        {"d": "2026-09-16", "FXUSDCAD": {"v": None}},
        {"d": "2026-09-17", "FXEURCAD": {"v": "1.48"}},
        {"d": "17/09/2026", "FXUSDCAD": {"v": "1.37"}},
        {"d": "2026-09-18", "FXUSDCAD": {}},
        {"d": "2026-09-19", "FXUSDCAD": {"v": "n/a"}},
    ])
    revised = payload([
        {"d": "2026-09-14", "FXUSDCAD": {"v": "1.3700"}},
        {"d": "2026-09-15", "FXUSDCAD": {"v": 1.38}},
    ])
    rows = [
        (1, None, 200, good),
        (2, None, 200, revised),
        (3, None, 200, revised[:40]),
        (4, None, 503, None),
        (5, None, 200, payload([])),
    ]
    return spark.createDataFrame(rows, FEED)
