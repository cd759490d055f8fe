"""Staging rules on small hand-written rows: trimming, typing, flags and the dedupe rank."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.parse import date_text, number_text, whole_number_text
from ledgerline.functions.text import clean_code, clean_email, clean_text
from ledgerline.plans.models import dim_client, stg_clients, stg_holdings

CLIENT_SCHEMA = (
    "client_id string, first_name string, last_name string, email string, postal_code string, "
    "province string, date_of_birth string, advisor_id string"
)
HOLDING_SCHEMA = (
    "holding_id string, client_id string, ticker string, quantity string, book_value string, "
    "currency string, as_of_date string"
)


def clients(spark, rows):
    # client names, e-mails and postal codes in these tests are made up for the test
    return spark.createDataFrame(rows, CLIENT_SCHEMA)


def test_records_of_one_client_are_ranked_and_none_is_dropped(spark):
    raw = clients(spark, [
        ("K7", "Noor", "Lind", None, "H2X 1Y4", "QC", "1966-11-30", "V3"),
        ("K7", "Noor", " Lind ", "noor@mail.example", "10115", "QC", "1966-11-30", "V3"),
        ("K7", "Noor", "Lind", "noor@mail.example", "H2X 1Y4", "QC", "1966/11/30", "V3"),
        ("K8", "Ede", "Okoro", "", None, "MB", "unknown", "V5"),
    ])
    out = stg_clients(raw).orderBy("client_id", "dedupe_rank").collect()
    assert [(r.client_id, r.dedupe_rank, r.email is not None, r.postal_code_valid) for r in out] == [
        ("K7", 1, True, True), ("K7", 2, True, False), ("K7", 3, False, True), ("K8", 1, False, False)]
    assert {r.last_name for r in out} == {"Lind", "Okoro"}
    assert out[0].date_of_birth == out[2].date_of_birth and out[3].date_of_birth is None


def test_blank_email_is_null_and_padding_does_not_matter(spark):
    raw = clients(spark, [("C9", "Di", "Eve", "  ", " v8p 1a1 ", "QC", "1990-01-01", "A1")])
    r = stg_clients(raw).first()
    assert r.email is None
    assert r.postal_code == "V8P 1A1" and r.postal_code_valid is True


def test_name_tie_break_is_by_code_point_with_null_last(spark):
    raw = clients(spark, [
        ("C5", None, "X", "a@x", "V8P 1A1", "BC", None, "A1"),
        ("C5", "Ann", "X", "a@x", "V8P 1A1", "BC", None, "A1"),
        ("C5", "ANN", "X", "a@x", "V8P 1A1", "BC", None, "A1"),
    ])
    ranked = stg_clients(raw).orderBy("dedupe_rank").select("first_name").collect()
    assert [r.first_name for r in ranked] == ["ANN", "Ann", None]
    assert dim_client(stg_clients(raw)).count() == 1


def test_null_ids_form_one_group(spark):
    raw = clients(spark, [
        (None, "A", "X", None, None, None, None, None),
        (None, "B", "X", None, None, None, None, None),
    ])
    assert sorted(r.dedupe_rank for r in stg_clients(raw).collect()) == [1, 2]
    assert dim_client(stg_clients(raw)).count() == 1


def test_postal_code_with_trailing_line_break_fails(spark):
    raw = clients(spark, [("C1", "A", "B", "a@x", "V8P 1A1\n", "BC", None, "A1")])
    assert stg_clients(raw).first().postal_code_valid is False


def test_trim_keeps_tabs_and_removes_unicode_spaces(spark):
    df = spark.createDataFrame([("  Ann　",), ("\tAnn\t",), (None,)], "s string")
    out = [r[0] for r in df.select(clean_text("s")).collect()]
    assert out == ["Ann", "\tAnn\t", None]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("  Mé@X.com ",), ("  ",), ("",)], "s string")
    once = df.select(clean_email("s").alias("s"))
    twice = once.select(clean_email("s").alias("s"))
    assert once.collect() == twice.collect()
    assert [r.s for r in once.collect()] == ["mé@x.com", None, None]
    assert df.select(clean_code(F.lit(" on "))).first()[0] == "ON"


def test_safe_casts(spark):
    values = ["12.0", "1e2", "12.5", "-2.5", "x", "1,200", "0x10", "99999999999", " 7 ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(whole_number_text("s")).collect()]
    assert got == [12, 100, 13, -3, None, None, None, None, 7, None]
    money = spark.createDataFrame([("$12.50",), ("1.5d",), ("NaN",), ("250.00",)], "s string")
    parsed = [r[0] for r in money.select(number_text("s")).collect()]
    assert parsed[0] is None and parsed[1] is None and parsed[2] != parsed[2] and parsed[3] == 250.0
    dates = spark.createDataFrame(
        [("2026/09/18",), ("31/08/2026",), ("2026-13-01",), ("1975-02-30",), ("2020",),
         ("2026-09-18 junk",), ("2026-09/18",)], "s string")
    parsed = [r[0] for r in dates.select(date_text("s")).collect()]
    assert str(parsed[0]) == "2026-09-18" and parsed[1:] == [None] * 6


def test_holding_flags(spark):
    raw = spark.createDataFrame([
        ("H1", "C1", None, "5", "10", "USD", "2026-09-18"),
        ("H2", "C1", "ry.to ", "0", "10", None, "2026-09-18"),
        ("H3", "C1", "AAPL", "x", "10", "usd ", "2026-09-18"),
        ("H4", "C1", "RY.TO", "-4", "10", "EUR", "2026-09-18"),
    ], HOLDING_SCHEMA)
    out = {r.holding_id: r for r in stg_holdings(raw).collect()}
    assert out["H1"].expected_currency == "USD" and out["H1"].currency_mismatch is False
    assert out["H2"].expected_currency == "CAD" and out["H2"].currency_mismatch is True
    assert out["H2"].negative_quantity is False and out["H3"].negative_quantity is False
    assert out["H3"].currency == "USD" and out["H3"].currency_mismatch is False
    assert out["H4"].negative_quantity is True and out["H4"].currency_mismatch is True


def test_hot_keys_rank_like_the_window(spark):
    raw = clients(spark, [
        ("C7" if i % 3 else None, f"N{i % 11}", f"L{i}", None if i % 4 == 0 else "e@x",
         "V8P 1A1" if i % 5 else "bad", "BC", None, "A1")
        for i in range(300)
    ] + [("C8", "Z", "Z", None, None, None, None, None)]).repartition(5)
    plain = {tuple(r) for r in stg_clients(raw, hot_key_rows=None).collect()}
    split = {tuple(r) for r in stg_clients(raw, hot_key_rows=10).collect()}
    assert split == plain
    ranks = sorted(r.dedupe_rank for r in stg_clients(raw, hot_key_rows=10).collect()
                   if r.client_id == "C7")
    assert ranks == list(range(1, 201))


def test_hot_key_detection_by_sample(spark):
    from ledgerline.operators.dedupe import hot_keys
    df = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("k"))
    assert [r.k for r in hot_keys(df, ["k"], 5000).collect()] == ["HOT"]
    assert hot_keys(df, ["k"], 50000).count() == 0
