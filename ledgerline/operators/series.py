"""Daily series: bounds, calendar densification, forward fill, ordering and compounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parse import date_text, number_text
from ledgerline.session import bounded_broadcast, scratch_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def parsed_observations(
    df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rows whose date and value both parse, typed as (keys..., date, double value)."""
    return (
        df.select(*keys, date_text(date_col).alias(date_col), number_text(value_col).alias(value_col))
        .filter(F.col(date_col).isNotNull() & F.col(value_col).isNotNull())
    )


def drop_unparseable(df: DataFrame, value_col: str) -> DataFrame:
    """Drop rows whose value does not parse as a number; kept rows are returned unchanged."""
    return df.filter(number_text(value_col).isNotNull())


def densify_daily(
    obs: DataFrame,
    date_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    tail_days: int = 7,
    fill: bool = True,
    flag_col: str | None = "is_carried_forward",
) -> DataFrame:
    """Every calendar day from each series' first observation to its last plus tail_days.

    Observed days keep one row per observation with its own value; each unobserved day gets
    one row whose value is the latest earlier observed day's (the greatest, NaN included,
    if that day has several), or NULL when fill is False. The flag is true exactly on
    unobserved days. Rows with a NULL date are ignored; no observations give no rows.

    Instead of joining a full calendar and running a window over it, each distinct observed
    day is expanded to the unobserved days before the next one (lead + sequence + explode).
    The only window runs over distinct days per series, so the work is proportional to the
    calendar, and series keys spread it across partitions.
    """
    if tail_days < 0:
        raise ValueError("tail_days must be zero or more")
    obs = obs.filter(F.col(date_col).isNotNull())
    day_value = obs.groupBy(*keys, date_col).agg(F.max(value_col).alias("_carry"))
    by_series = Window.partitionBy(*keys)
    in_order = by_series.orderBy(date_col)
    bounded = day_value.select(
        *keys,
        date_col,
        "_carry",
        F.date_add(F.col(date_col), 1).alias("_start"),
        F.coalesce(
            F.date_sub(F.lead(date_col).over(in_order), 1),
            F.date_add(F.max(date_col).over(by_series), tail_days),
        ).alias("_end"),
    )
    # sequence() counts down when start > end, so consecutive days get no gap array at all
    gap_days = F.when(F.col("_start") <= F.col("_end"), F.sequence("_start", "_end"))
    value_type = obs.schema[value_col].dataType
    carried = F.col("_carry") if fill else F.lit(None).cast(value_type)
    gaps = bounded.select(*keys, F.explode(gap_days).alias(date_col), carried.alias(value_col))
    observed = obs.select(*keys, date_col, value_col)
    if flag_col:
        gaps = gaps.withColumn(flag_col, F.lit(True))
        observed = observed.withColumn(flag_col, F.lit(False))
    return observed.unionByName(gaps)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    flag_col: str = "is_carried_forward",
) -> DataFrame:
    """Carry the last non-NULL value forward within each series; flag the filled rows.

    Rows are ordered by date, then value ascending (NaN above all numbers, NULL last), so a
    NULL on a day that also has values takes that day's greatest, and otherwise the
    greatest value of the latest earlier day that has one. Gaps have no length limit.

    The rows are first reduced to one per (series, day) by a partial aggregation; the
    carry runs over those distinct days, partitioned by series keys; and the day values
    are joined back to the rows (broadcast when they fit). So many copies of one series'
    rows never gather in one task.
    """
    day = df.groupBy(*keys, date_col).agg(F.max(value_col).alias("_day_max"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_day = day.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(date_col).alias("_d"),
        F.coalesce(F.col("_day_max"), F.last("_day_max", ignorenulls=True).over(earlier))
        .alias("_fill"),
    )
    filled_day = bounded_broadcast(filled_day)
    cond = F.col(date_col).eqNullSafe(F.col("_d"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = df.join(filled_day, cond, "left")
    return joined.select(
        *keys,
        date_col,
        F.coalesce(F.col(value_col), F.col("_fill")).alias(value_col),
        F.col(value_col).isNull().alias(flag_col),
    )


def series_bounds(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """First date, last date and count: over all rows with a parseable date ('all') and over
    those whose value also parses ('published'). One aggregate pass, two output rows."""
    d = date_text(date_col)
    pub = number_text(value_col).isNotNull()
    base = df.select(d.alias("d"), pub.alias("pub")).filter(F.col("d").isNotNull())
    agg = base.agg(
        F.min("d").alias("all_first"),
        F.max("d").alias("all_last"),
        F.count(F.lit(1)).alias("all_n"),
        F.min(F.when(F.col("pub"), F.col("d"))).alias("pub_first"),
        F.max(F.when(F.col("pub"), F.col("d"))).alias("pub_last"),
        F.count_if(F.col("pub")).alias("pub_n"),
    )
    rows = F.array(
        F.struct(F.lit("all").alias("scope"), F.col("all_first").alias("first_date"),
                 F.col("all_last").alias("last_date"), F.col("all_n").alias("observations")),
        F.struct(F.lit("published").alias("scope"), F.col("pub_first").alias("first_date"),
                 F.col("pub_last").alias("last_date"), F.col("pub_n").alias("observations")),
    )
    return agg.select(F.inline(rows))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n in a global order (restarting per partition_by group) without
    gathering a group in one task.

    The rows are range-partitioned and sorted by (partition_by, order), which spreads even
    one huge group over many tasks. A row's position is the count of its group's rows in
    earlier partitions plus its index inside its own partition; only one count per
    (partition, group) is combined, in a small side table. Rows equal on the whole order
    may swap positions, and a run of such rows is spread over partitions too.
    """
    groups = list(partition_by)
    # A last sort key unique per row lets the range partitioner split even a huge run of
    # identical rows; identical rows are interchangeable, so their relative order is free.
    numbered = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*[F.col(g).asc_nulls_last() for g in groups], *order, F.col("_tie"))
        .drop("_tie")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Counts and rows must come from one and the same split into partitions, so it is stored.
    path = scratch_dir(df.sparkSession, "positions")
    numbered.write.parquet(path)
    sorted_df = df.sparkSession.read.schema(numbered.schema).parquet(path)
    per_part = sorted_df.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_pid").alias("_o_pid"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = F.col("_pid") == F.col("_o_pid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    out = sorted_df.join(F.broadcast(offsets), cond)
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    helper = ["_pid", "_mid", "_first", "_offset", "_o_pid"] + [f"_g_{g}" for g in groups]
    return out.withColumn(name, pos).drop(*helper)


def half_up_cents(x: Column) -> Column:
    """Round half up to two decimals with plain double arithmetic."""
    return F.floor(x * 100 + F.lit(0.5)) / 100


def compound_returns(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    open_col: str,
    return_col: str,
    out_col: str = "price",
) -> DataFrame:
    """Price path per series: open x exp(running sum of log-returns), rounded to cents.

    Only the output is rounded; the running value is not. Windowed by series keys.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    path = F.col(open_col) * F.exp(F.sum(return_col).over(w))
    return df.select(*keys, date_col, half_up_cents(path).alias(out_col))
