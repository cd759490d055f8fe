"""Ranking duplicates by data quality, keeping survivors, finding repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def quality_rank(
    df: DataFrame,
    keys: Sequence[str],
    preferences: Sequence[Column],
    order: Sequence[Column],
    rank_col: str = "dedupe_rank",
    split_hot_keys_above: int | None = None,
) -> DataFrame:
    """Number the records of each key 1..n, keeping all of them.

    Each preference is a boolean; a record where it holds sorts first, and NULL counts as
    not holding (so a NULL can never fall through to the next sort key). `order` breaks the
    remaining ties and should end with every other column so that only identical records
    can tie. NULL keys form one group, as in GROUP BY.

    A window partitioned by key puts each key's records in one task. With
    split_hot_keys_above, keys with more records than that are found first (from a sample
    of the key column) and ranked by a range-partitioned global sort instead, which
    spreads one huge key over many tasks; all other keys use the window.
    """
    prefer = [F.when(p, F.lit(0)).otherwise(F.lit(1)) for p in preferences]
    w = Window.partitionBy(*_cols(keys)).orderBy(*prefer, *order)
    if split_hot_keys_above is None:
        return df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    hot = hot_keys(df, keys, split_hot_keys_above)
    if hot.isEmpty():
        return df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    from ledgerline.operators.series import with_position

    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_hot_{k}"))
        cond = c if cond is None else cond & c
    hot_b = F.broadcast(hot.select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys], F.lit(True).alias("_is_hot")))
    marked = df.join(hot_b, cond, "left").drop(*[f"_hot_{k}" for k in keys]).withColumn(
        "_is_hot", F.coalesce(F.col("_is_hot"), F.lit(False)))
    cold = marked.filter(~F.col("_is_hot")).drop("_is_hot")
    hot_rows = marked.filter(F.col("_is_hot")).drop("_is_hot")
    ranked_cold = cold.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    ranked_hot = with_position(hot_rows, [*prefer, *order], rank_col, partition_by=keys)
    return ranked_cold.unionByName(ranked_hot.select(*ranked_cold.columns))


def hot_keys(df: DataFrame, keys: Sequence[str], above: int, seed: int = 17) -> DataFrame:
    """Keys likely to have more than `above` rows (NULL keys as one group).

    Detection only chooses between two exact ranking paths, so it may be approximate: for
    large thresholds it counts a seeded sample of the key columns (expected 200 sampled
    rows at the threshold) instead of shuffling every key. A key it misses is ranked by the
    window, a key it flags needlessly by the distributed sort; both give the same ranks.
    At most about rows/above keys qualify, so the result is small enough to broadcast."""
    fraction = min(1.0, 200.0 / max(above, 1))
    source = df.select(*keys)
    if fraction < 1.0:
        source = source.sample(fraction=fraction, seed=seed)
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    found = counts.filter(F.col("_n") > above * fraction).select(*keys).collect()
    spark = df.sparkSession
    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    return spark.createDataFrame([tuple(r) for r in found], schema)


def keep_survivor(df: DataFrame, rank_col: str = "dedupe_rank") -> DataFrame:
    """Keep rank 1 of each key and drop the rank column.

    Filtering a row_number directly lets Spark plan a WindowGroupLimit, which keeps one
    record per key inside each map task before the shuffle, so a hot key costs no more
    than any other.
    """
    return df.filter(F.col(rank_col) == 1).drop(rank_col)


def duplicate_keys(
    df: DataFrame, key: str | Column, key_name: str, count_name: str = "occurrences"
) -> DataFrame:
    """One row per key occurring on more than one row, with its row count. NULLs form one group.

    A plain aggregation: partial counts are combined map-side, so a key holding a third of
    the rows still shuffles only one partial count per task.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (
        df.groupBy(k.alias(key_name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )
