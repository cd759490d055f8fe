"""Lookups and valuation: every join keeps the child row so that bad rows can be counted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.operators.dedupe import hot_keys
from ledgerline.session import DEFAULT_BROADCAST_BYTES, bounded_broadcast, estimated_bytes

# A join key with more child rows than this is joined from a broadcast, not a shuffle.
HOT_JOIN_ROWS = 1_000_000


def lookup_join(
    child: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    lookup_key: str | Sequence[str],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    lookup_rows: int | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Left-join child rows to a lookup table on one or more key columns.

    A lookup that fits the broadcast budget is broadcast. Otherwise the join shuffles, and
    child keys holding more than hot_key_rows rows (HOT_JOIN_ROWS unless given; found from a
    sample) get their lookup rows from a broadcast and are dealt over all partitions. One key
    holding a third of the child then costs no more than any other, and the child is read
    once however many lookups follow one another. Row multiplicity is that of a plain left
    join."""
    keys = [key] if isinstance(key, str) else list(key)
    lookup_keys = [lookup_key] if isinstance(lookup_key, str) else list(lookup_key)
    rows = lookup.count() if lookup_rows is None else lookup_rows
    cond = reduce(Column.__and__, [F.col(k) == F.col(lk) for k, lk in zip(keys, lookup_keys)])
    if estimated_bytes(lookup, rows) <= max_broadcast_bytes:
        return child.join(F.broadcast(lookup), cond, "left")
    threshold = HOT_JOIN_ROWS if hot_key_rows is None else hot_key_rows
    hot = hot_keys(child.select(*keys), keys, threshold)
    if hot.isEmpty():
        return child.join(lookup, cond, "left")
    names = [f"_hot_{i}" for i in range(len(keys))]
    hot = F.broadcast(hot.select(*[F.col(k).alias(h) for k, h in zip(keys, names)], F.lit(True).alias("_is_hot")))
    is_hot = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(h)) for k, h in zip(keys, names)])
    in_hot = reduce(Column.__and__, [F.col(lk) == F.col(h) for lk, h in zip(lookup_keys, names)])
    near = lookup.join(hot, in_hot, "left_semi").select(*[F.col(c).alias(f"_near_{c}") for c in lookup.columns])
    matched = reduce(Column.__and__, [F.col(k) == F.col(f"_near_{lk}") for k, lk in zip(keys, lookup_keys)])
    marked = child.join(hot, is_hot, "left").drop(*names).join(F.broadcast(near), matched, "left")
    # Rows of hot keys have a deal above 0, which no lookup row has: they match nothing here.
    # The lookup's deal is computed from its key, as a constant would not count as a join key.
    deal = F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*child.columns), F.lit(1_000_000)) + 1).otherwise(F.lit(0))
    dealt = marked.withColumn("_deal", deal)
    far = lookup.withColumn("_lookup_deal", F.pmod(F.xxhash64(*lookup_keys), F.lit(1)))
    joined = dealt.join(far, cond & (F.col("_deal") == F.col("_lookup_deal")), "left")
    return joined.select(*child.columns, *[F.when(F.col("_is_hot"), F.col(f"_near_{c}")).otherwise(F.col(c)).alias(c) for c in lookup.columns])


def rate_lookup(
    holdings: DataFrame,
    series: DataFrame,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join the day's rate and carried flag on as_of_date = rate_date.

    The daily series has one row per calendar day (a few more for repeated dates), so it is
    broadcast after a size check and the holdings are never shuffled for it; beyond the
    budget, hot as-of dates are dealt apart (lookup_join). A date published twice gives two
    rows; a holding outside the calendar keeps NULLs.
    """
    fx = series.select(
        F.col("rate_date").alias("_rate_date"),
        F.col("usd_cad"),
        F.col("is_carried_forward").alias("fx_carried_forward"),
    )
    joined = lookup_join(holdings, fx, "as_of_date", "_rate_date", max_broadcast_bytes)
    return joined.drop("_rate_date")


def price_lookup(
    holdings: DataFrame,
    prices: DataFrame,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join the close for the exact ticker and date; prices are not filled.

    Prices grow with tickers x days, not with holdings, so they are broadcast when they fit.
    Otherwise those that no holding needs are left out first, as books are reported on few of
    the days. If the rest does not fit either, the join shuffles on (date, ticker), with hot
    keys such as the widely held tickers on the newest as-of date joined from a broadcast.
    """
    p = prices.select(
        F.col("price_date").alias("_price_date"),
        F.col("ticker").alias("_price_ticker"),
        F.col("close_price"),
    )
    rows = p.count()
    if estimated_bytes(p, rows) > max_broadcast_bytes:
        held = holdings.select(F.col("as_of_date").alias("_price_date"), F.col("ticker").alias("_price_ticker")).distinct()
        p = stored(p.join(held, ["_price_date", "_price_ticker"], "left_semi"), "held-prices")
        rows = p.count()
    joined = lookup_join(holdings, p, ["as_of_date", "ticker"], ["_price_date", "_price_ticker"],
                         max_broadcast_bytes, rows)
    return joined.drop("_price_date", "_price_ticker")


def orphan_flag(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str = "orphan_client",
    parent_key: str | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    parent_rows: int | None = None,
) -> DataFrame:
    """Keep every child row; flag those whose key has no parent row (NULL keys included).

    The parent side is reduced to its distinct keys, so repeated parents never multiply
    children. It is broadcast when it fits. Otherwise one aggregation over the keys of both
    sides finds the few without a parent, and they are broadcast instead, so the children
    themselves are not shuffled. Only if those do not fit either, a shuffle join with hot child keys
    (such as a house account) joined from a broadcast (lookup_join) is left.
    """
    pk = parent.select(F.col(parent_key or key).alias("_parent_key")).distinct()
    rows = pk.count() if parent_rows is None else parent_rows
    if estimated_bytes(pk, rows) > max_broadcast_bytes:
        ids = child.select(F.col(key).alias("_absent"), F.lit(False).alias("_known"))
        both = ids.unionByName(parent.select(F.col(parent_key or key).alias("_absent"), F.lit(True).alias("_known")))
        known = both.filter(F.col("_absent").isNotNull()).groupBy("_absent").agg(F.bool_or("_known").alias("_known"))
        absent = stored(known.filter(~F.col("_known")).select("_absent"), "absent-keys")
        if estimated_bytes(absent, absent.count()) <= max_broadcast_bytes:
            flagged = child.join(F.broadcast(absent), F.col(key) == F.col("_absent"), "left")
            return flagged.withColumn(flag_col, F.col(key).isNull() | F.col("_absent").isNotNull()).drop("_absent")
    joined = lookup_join(child, pk, key, "_parent_key", max_broadcast_bytes, rows)
    return joined.withColumn(flag_col, F.col("_parent_key").isNull()).drop("_parent_key")


def anti_join(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    parent_key: str | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    parent_rows: int | None = None,
) -> DataFrame:
    """Child rows with no parent, NULL keys included. Repeated parents change nothing."""
    pk = parent.select(F.col(parent_key or key).alias("_parent_key"))
    pk = bounded_broadcast(pk, max_broadcast_bytes, parent_rows)
    return child.join(pk, F.col(key) == F.col("_parent_key"), "left_anti")


def convert_value(
    quantity: Column, close: Column, currency: Column, rate: Column
) -> tuple[Column, Column]:
    """(local value, CAD value). CAD is taken as is, USD is multiplied by the rate, any other
    or NULL currency gives NULL. The declared currency is trusted even when flagged. No
    rounding; the multiplication order is quantity x close x rate."""
    local = quantity * close
    cad = F.when(currency == "CAD", local).when(currency == "USD", local * rate)
    return local, cad


def newest_published(series: DataFrame, date_col: str = "rate_date",
                     flag_col: str = "is_carried_forward"):
    """The latest date of the series that was published, not carried (a scalar)."""
    return series.filter(~F.col(flag_col)).agg(F.max(date_col)).first()[0]


def stale_rate_join(fact: DataFrame, series: DataFrame) -> DataFrame:
    """Inner-join holdings to the daily series with each date's distance in days from the
    newest published rate (negative before it). Holdings outside the calendar are absent."""
    newest = newest_published(series)
    fx = bounded_broadcast(series.select(
        F.col("rate_date").alias("_rate_date"), F.col("is_carried_forward")
    ))
    joined = fact.join(fx, F.col("as_of_date") == F.col("_rate_date"), "inner")
    days = F.datediff(F.col("as_of_date"), F.lit(newest).cast("date")).cast("int")
    return joined.withColumn("days_past", days).drop("_rate_date")
