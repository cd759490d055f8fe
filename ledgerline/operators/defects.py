"""Seeded defect injection, the defect manifest, and reconciliation against check results.

Each defect picks its keys independently from the original tables (the k smallest seeded
digests), so defects may overlap, and rewrites one column of the picked rows with
when(picked, new).otherwise(old). The picks are a few keys, joined as a broadcast, so an
injection is one pass over the table with no shuffle. Running the checks over the
injected tables and reconciling with the manifest proves that the suite catches what it
should.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import whole_number_text
from ledgerline.functions.text import trim_spaces
from ledgerline.operators.sampling import choice_by_digest, pick_keys, pick_keys_many
from ledgerline.sources.raw import RawTables

DEFAULT_SEED = 20260919
# Values written by the defects, as the suite's own test data uses them.
FUTURE_BIRTH_DATE = "2031-04-02"
MISSING_CLIENT_ID = "C99999"
INVALID_POSTAL_CODES = ["98101", "V8P", "", "N/A"]


def mark_picked(df: DataFrame, key: str, picks: DataFrame) -> DataFrame:
    """Left-join the (few) picked keys onto df by trimmed key; adds _pick_key and _pick_digest."""
    p = F.broadcast(picks.select(
        F.col("key").alias("_pick_key"), F.col("digest").alias("_pick_digest")
    ))
    return df.join(p, trim_spaces(key) == F.col("_pick_key"), "left")


def rewrite_picked(
    df: DataFrame, key: str, picks: DataFrame, column: str,
    new_value: Callable[[Column, Column], Column],
) -> DataFrame:
    """Rewrite one column on picked rows; new_value gets (old value, key digest)."""
    cols = df.columns
    marked = mark_picked(df, key, picks)
    picked = F.col("_pick_key").isNotNull()
    new = new_value(F.col(column), F.col("_pick_digest"))
    out = marked.withColumn(column, F.when(picked, new).otherwise(F.col(column)))
    return out.select(*cols)


def null_value(old: Column, digest: Column) -> Column:
    return F.lit(None).cast("string")


def format_noise(old: Column, digest: Column) -> Column:
    """Upper-case with two leading spaces and one trailing; NULL stays NULL."""
    return F.concat(F.lit("  "), F.upper(old), F.lit(" "))


def invalid_choice(old: Column, digest: Column) -> Column:
    return choice_by_digest(digest, INVALID_POSTAL_CODES)


def constant(value: str) -> Callable[[Column, Column], Column]:
    def _set(old: Column, digest: Column) -> Column:
        return F.lit(value)
    return _set


def swap_currency(old: Column, digest: Column) -> Column:
    """'CAD' and 'USD' swap; anything else, padded or lower-case included, becomes NULL."""
    return F.when(old == "CAD", F.lit("USD")).when(old == "USD", F.lit("CAD"))


def negate_whole_number(old: Column, digest: Column) -> Column:
    """Text of minus the whole-number value; unparseable text is left as it was."""
    q = whole_number_text(old)
    return F.when(q.isNotNull(), (-q.cast("bigint")).cast("string")).otherwise(old)


@dataclass(frozen=True)
class Defect:
    """One seeded defect: its salt, the table and column it breaks, how many keys it picks,
    and the check expected to catch it (None if no check covers it)."""

    name: str
    table: str
    key: str
    column: str
    k: int
    check: str | None
    rewrite: Callable[[Column, Column], Column] | None


# The eight defects in injection order; duplicates run last so copies inherit the rest.
DEFECTS: list[Defect] = [
    Defect("client_email_null", "clients", "client_id", "email", 18,
           "client_email_present", null_value),
    Defect("client_name_formatting", "clients", "client_id", "last_name", 25,
           None, format_noise),
    Defect("client_postal_invalid", "clients", "client_id", "postal_code", 14,
           "client_postal_code_valid", invalid_choice),
    Defect("client_dob_future", "clients", "client_id", "date_of_birth", 7,
           "client_dob_not_future", constant(FUTURE_BIRTH_DATE)),
    Defect("holding_currency_mismatch", "holdings", "holding_id", "currency", 22,
           "holding_currency_consistent", swap_currency),
    Defect("holding_orphan_client", "holdings", "holding_id", "client_id", 15,
           "holding_client_fk", constant(MISSING_CLIENT_ID)),
    Defect("holding_negative_quantity", "holdings", "holding_id", "quantity", 9,
           "holding_quantity_positive", negate_whole_number),
    Defect("client_duplicate_id", "clients", "client_id", "first_name", 12,
           "client_id_unique", None),
]
DEFECTS_BY_NAME = {d.name: d for d in DEFECTS}


def pick_for(df: DataFrame, defect: Defect, seed: int | str = DEFAULT_SEED,
             k: int | None = None) -> DataFrame:
    """The keys a defect picks from a table: (position, key, digest)."""
    return pick_keys(df, defect.key, defect.k if k is None else k, seed, defect.name)


def inject(df: DataFrame, defect: Defect, picks: DataFrame) -> DataFrame:
    """Apply one defect to its table given its picks."""
    if defect.rewrite is None:
        return append_upper_copies(df, defect.key, picks, defect.column)
    return rewrite_picked(df, defect.key, picks, defect.column, defect.rewrite)


def append_upper_copies(df: DataFrame, key: str, picks: DataFrame, column: str) -> DataFrame:
    """All rows unchanged plus one copy of each picked row with `column` upper-cased."""
    cols = df.columns
    copies = mark_picked(df, key, picks).filter(F.col("_pick_key").isNotNull())
    copies = copies.withColumn(column, F.upper(F.col(column))).select(*cols)
    return df.unionByName(copies)


def pick_all(raw: RawTables, seed: int | str = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Every defect's picks from the original tables: one pass per table for all its defects."""
    tables = {"clients": raw.clients, "holdings": raw.holdings}
    picks: dict[str, DataFrame] = {}
    for table, df in tables.items():
        mine = [d for d in DEFECTS if d.table == table]
        picks.update(pick_keys_many(df, mine[0].key, [(d.name, d.k) for d in mine], seed))
    return picks


def inject_all(raw: RawTables, seed: int | str = DEFAULT_SEED) -> tuple[RawTables, DataFrame]:
    """Inject the eight defects, each picking from the original tables, in DEFECTS order.

    Returns the injected raw tables and the manifest (defect, key)."""
    picks = pick_all(raw, seed)
    current = {"clients": raw.clients, "holdings": raw.holdings}
    for d in DEFECTS:
        current[d.table] = inject(current[d.table], d, picks[d.name])
    return raw.replace(clients=current["clients"], holdings=current["holdings"]), \
        manifest_of(picks)


def manifest_of(picks: dict[str, DataFrame]) -> DataFrame:
    """(defect, key) rows of the picks, in DEFECTS order."""
    parts = [picks[d.name].select(F.lit(d.name).alias("defect"), "key") for d in DEFECTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def defect_manifest(raw: RawTables, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """(defect, key) for the keys each defect picks from the original tables."""
    return manifest_of(pick_all(raw, seed))


def reconcile(manifest: DataFrame, failures: DataFrame) -> DataFrame:
    """Compare the manifest with what the checks found, per defect.

    failures: (check_name, failing_key) of the checks that cover defects. Output per defect:
    check_name, injected keys, matched (found by its check), missed, and unexpected
    (distinct failing keys of its check not in its manifest; 0 without a check).

    Each check covers at most one defect, so one full outer join of the manifest keys and
    the distinct failing keys on (check, key) classifies every key, and one aggregation
    counts them.
    """
    checks = [d.check for d in DEFECTS if d.check]
    if len(checks) != len(set(checks)):
        raise ValueError("each check may cover at most one defect")
    spark = manifest.sparkSession
    mapping = spark.createDataFrame(
        [(d.name, d.check) for d in DEFECTS], "defect string, check_name string"
    )
    man = manifest.select("defect", "key").distinct().join(F.broadcast(mapping), "defect")
    found = failures.select(
        F.col("check_name").alias("_f_check"), F.col("failing_key").alias("_f_key")
    ).filter(F.col("_f_key").isNotNull()).distinct()
    owner = F.broadcast(mapping.filter(F.col("check_name").isNotNull()).select(
        F.col("defect").alias("_owner"), F.col("check_name").alias("_owner_check")))
    found = found.join(owner, F.col("_f_check") == F.col("_owner_check")).drop("_owner_check")
    both = man.join(
        found,
        (F.col("check_name") == F.col("_f_check")) & (F.col("key") == F.col("_f_key")),
        "full_outer",
    ).select(
        F.coalesce(F.col("defect"), F.col("_owner")).alias("defect"),
        F.col("key").isNotNull().alias("_in_manifest"),
        F.col("_f_key").isNotNull().alias("_found"),
    )
    counts = both.groupBy("defect").agg(
        F.count_if(F.col("_in_manifest")).alias("injected"),
        F.count_if(F.col("_in_manifest") & F.col("_found")).alias("matched"),
        F.count_if(~F.col("_in_manifest") & F.col("_found")).alias("unexpected"),
    )
    out = mapping.join(counts, "defect", "left")
    zero = F.lit(0).cast("bigint")
    inj = F.coalesce(F.col("injected"), zero)
    mat = F.coalesce(F.col("matched"), zero)
    return out.select(
        "defect", "check_name",
        inj.alias("injected"), mat.alias("matched"), (inj - mat).alias("missed"),
        F.coalesce(F.col("unexpected"), zero).alias("unexpected"),
    )


def write_manifest_json(manifest: DataFrame, path: str) -> str:
    """Write the manifest as JSON lines {defect, keys}, keys distinct and sorted by code point."""
    per_defect = manifest.groupBy("defect").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    per_defect.write.mode("errorifexists").json(path)
    return path


def read_manifest_json(spark, path: str) -> DataFrame:
    return spark.read.schema("defect string, keys array<string>").json(path)
