"""Reproducible key sampling: exactly k keys, or a fraction by hash threshold.

Both depend only on each key's seeded digest, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.digest import digest_prefix_int, digest_unit, seeded_digest
from ledgerline.functions.text import trim_spaces


# Keys expected below the bound of a pick, for each key that is wanted.
PICK_MARGIN = 20


class NotEnoughKeys(ValueError):
    """More keys were requested than the table holds."""


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct trimmed non-NULL keys as column `key`."""
    k = trim_spaces(key)
    return df.select(k.alias("key")).filter(F.col("key").isNotNull()).distinct()


def keyed_digests(df: DataFrame, key: str, seed: int | str, salt: str) -> DataFrame:
    """(key, digest) over the distinct trimmed keys."""
    keys = distinct_keys(df, key)
    return keys.withColumn("digest", seeded_digest(F.col("key"), seed, salt))


def pick_keys(df: DataFrame, key: str, k: int, seed: int | str, salt: str) -> DataFrame:
    """The k distinct keys with the smallest digests (ties by key), with position 1..k.

    A top-k by digest: each task keeps its k smallest and one task merges them, so the
    work is a scan plus k rows per task. The k picks are small by construction; asking for
    more keys than exist raises NotEnoughKeys. For large injections use pick_fraction.
    """
    if k < 0:
        raise ValueError("k must be zero or more")
    picked = keyed_digests(df, key, seed, salt).orderBy("digest", "key").limit(k)
    rows = picked.collect()
    if len(rows) < k:
        raise NotEnoughKeys(f"asked for {k} keys of {key}, found {len(rows)}")
    spark = df.sparkSession
    data = [(i + 1, r["key"], r["digest"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "position bigint, key string, digest string")


def pick_keys_many(
    df: DataFrame, key: str, requests: list[tuple[str, int]], seed: int | str
) -> dict[str, DataFrame]:
    """Several independent exact picks from one table in a single pass.

    requests: (salt, k) pairs. Each trimmed key gets one digest per salt. Digests are spread
    evenly, so the smallest k lie below a bound that follows from the number of rows; only
    keys below it are ranked. Should repeated rows leave too few keys there, the bound is
    raised and the table read again, at last without a bound: the picks are exact in any
    case. Returns salt -> (position, key, digest), as pick_keys.
    """
    if not requests:
        return {}
    salts = F.array(*[F.lit(s) for s, _ in requests])
    keys = df.select(trim_spaces(key).alias("key")).filter(F.col("key").isNotNull())
    per_salt = keys.select("key", F.explode(salts).alias("salt")).withColumn(
        "digest", F.md5(F.concat(F.lit(f"{seed}:"), F.col("salt"), F.lit(":"), F.col("key")))
    )
    share = PICK_MARGIN * max(k for _, k in requests) / max(df.count(), 1)
    found = _smallest(per_salt, requests, share)
    while share < 1 and any(len(found[salt]) < k for salt, k in requests):
        share *= 100
        found = _smallest(per_salt, requests, share)
    for salt, k in requests:
        if len(found[salt]) < k:
            raise NotEnoughKeys(f"asked for {k} keys of {key}, found {len(found[salt])}")
    schema = "position bigint, key string, digest string"
    return {salt: df.sparkSession.createDataFrame(found[salt], schema) for salt, _ in requests}


def _smallest(per_salt: DataFrame, requests: list[tuple[str, int]], share: float) -> dict[str, list[tuple]]:
    """(position, key, digest) of up to k keys per salt, among the lowest share of all digests."""
    if share < 1:
        per_salt = per_salt.filter(F.col("digest") < f"{int(share * 16**12):012x}")
    limits = F.create_map(*[x for s, k in requests for x in (F.lit(s), F.lit(k))])
    # dense_rank lets repeated rows of one key share a rank.
    w = Window.partitionBy("salt").orderBy("digest", "key")
    ranked = per_salt.withColumn("position", F.dense_rank().over(w).cast("bigint"))
    kept = ranked.filter(F.col("position") <= max(k for _, k in requests)).filter(F.col("position") <= limits[F.col("salt")]).distinct()
    rows = kept.select("salt", "position", "key", "digest").collect()
    return {salt: sorted((r["position"], r["key"], r["digest"]) for r in rows if r["salt"] == salt) for salt, _ in requests}


def pick_fraction(df: DataFrame, key: str, fraction: float, seed: int | str, salt: str) -> DataFrame:
    """Every row whose trimmed key's digest falls below the fraction threshold.

    All rows of a key go together; NULL keys are never selected. A pure row filter with no
    shuffle, so it scales to injections of any size."""
    k = trim_spaces(key)
    u = digest_unit(seeded_digest(k, seed, salt))
    return df.filter(k.isNotNull() & (u < F.lit(float(fraction))))


def choice_by_digest(digest: Column, choices: list[str]) -> Column:
    """One of the choices, indexed by the digest's first 8 hex digits modulo their count."""
    idx = F.pmod(digest_prefix_int(digest, 8), F.lit(len(choices))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(c) for c in choices]), idx)
