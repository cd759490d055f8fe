"""Operational reports over the staged data and the check history.

fx_gap_report      interior outages of the published rate series, in business days: the
                   freshness check measures only from the newest rate, so a long gap inside
                   the series is otherwise carried over silently.
holding_restatements
                   holding ids re-sent with a different quantity, told apart from exact
                   re-sent copies.
check_flapping     checks whose status keeps switching between passing and not passing
                   from run to run, a sign of an unstable rule or an unstable feed.
price_staleness    per ticker, how many days and how long a stretch valuations rested on a
                   carried-forward close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.plans.history import HISTORY_COLUMNS
from ledgerline.session import bounded_broadcast


def fx_gap_report(observations: DataFrame, min_business_days: int = 1) -> DataFrame:
    """Gaps between consecutive published days that skip at least min_business_days
    weekdays: first and last missing day, calendar and business days missing, and the
    rates on either side (the day's greatest when published twice).

    The lead runs over the distinct published days of one series (a calendar, not records)."""
    days = observations.groupBy("rate_date").agg(F.max("usd_cad").alias("rate"))
    w = Window.orderBy("rate_date")
    nxt = days.select(
        "rate_date", "rate",
        F.lead("rate_date").over(w).alias("_next"),
        F.lead("rate").over(w).alias("rate_after"),
    ).filter(F.datediff("_next", "rate_date") > 1)
    gap = nxt.select(
        F.date_add("rate_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        F.col("rate").alias("rate_before"),
        "rate_after",
    )
    missing = F.sequence(F.col("gap_start"), F.col("gap_end"))
    weekdays = F.size(F.filter(missing, lambda d: ~F.dayofweek(d).isin(1, 7)))
    out = gap.select(
        "gap_start", "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).alias("calendar_days"),
        weekdays.cast("int").alias("business_days"),
        "rate_before", "rate_after",
    )
    return out.filter(F.col("business_days") >= min_business_days)


def holding_restatements(staged_holdings: DataFrame) -> DataFrame:
    """Holding ids whose rows carry more than one distinct quantity: how many rows, how many
    distinct quantities, the smallest and largest, and whether all other fields agree
    (a restatement) or not (a conflicting record).

    The few ids with several quantities are found first, from the smallest and largest of
    each; distinct values are counted for their rows alone."""
    spread = staged_holdings.groupBy("holding_id").agg(F.min("quantity").alias("_low"), F.max("quantity").alias("_high"))
    several = stored(spread.filter("_low < _high").select(F.col("holding_id").alias("_restated")), "restated-ids")
    rows = staged_holdings.join(bounded_broadcast(several), F.col("holding_id").eqNullSafe(F.col("_restated")), "left_semi")
    others = F.struct("client_id", "ticker", "book_value", "currency", "as_of_date")
    agg = rows.groupBy("holding_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("quantity").alias("quantities"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.countDistinct(others).alias("_other_versions"),
    )
    return agg.filter(F.col("quantities") > 1).select(
        "holding_id", "occurrences", "quantities", "min_quantity", "max_quantity",
        (F.col("_other_versions") == 1).alias("same_other_fields"),
    )


def check_flapping(history: DataFrame) -> DataFrame:
    """Per check: runs, how often the outcome switched between passing and not passing from
    one run to the next (in run_ts order), and the latest outcome.

    A run with several rows for one check counts as passing only if all of them pass. The
    window is partitioned by check name and runs over one row per run."""
    per_run = history.select(*HISTORY_COLUMNS).distinct().groupBy("check_name", "run_id").agg(
        F.min("run_ts").alias("run_ts"),
        F.min(F.when(F.col("status") == "pass", 1).otherwise(0)).alias("_passed"),
    )
    w = Window.partitionBy("check_name").orderBy("run_ts", "run_id")
    flagged = per_run.select(
        "check_name", "run_ts", "run_id", "_passed",
        (F.lag("_passed").over(w) != F.col("_passed")).alias("_flip"),
    )
    return flagged.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.coalesce(F.col("_flip"), F.lit(False))).alias("flips"),
        F.max_by(F.col("_passed") == 1, F.struct("run_ts", "run_id")).alias("passing_now"),
    )


def price_staleness(filled_prices: DataFrame) -> DataFrame:
    """Per ticker in the densified price series: days carried forward, the longest run of
    consecutive carried days (the earliest if several are longest) and the last observed day.

    Consecutive carried days share date minus their row number within the ticker's carried
    days (gaps and islands); the window is partitioned by ticker and runs over days."""
    carried = filled_prices.filter(F.col("is_carried_forward")).select("ticker", "price_date")
    rn = F.row_number().over(Window.partitionBy("ticker").orderBy("price_date"))
    islands = carried.select("ticker", "price_date", F.date_sub("price_date", rn).alias("_island"))
    runs = islands.groupBy("ticker", "_island").agg(
        F.min("price_date").alias("start"), F.max("price_date").alias("end"),
        F.count(F.lit(1)).alias("days"),
    )
    longest = runs.groupBy("ticker").agg(
        F.sum("days").alias("carried_days"),
        F.max_by(F.struct("days", "start", "end"),
                 F.struct(F.col("days"), F.datediff(F.lit("9999-12-31"), "start"))).alias("r"),
    )
    observed = filled_prices.filter(~F.col("is_carried_forward")).groupBy("ticker").agg(
        F.max("price_date").alias("last_observed"))
    return observed.join(longest, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("carried_days"), F.lit(0)).cast("bigint").alias("carried_days"),
        F.coalesce(F.col("r.days"), F.lit(0)).cast("bigint").alias("longest_gap_days"),
        F.col("r.start").alias("longest_gap_start"),
        F.col("r.end").alias("longest_gap_end"),
        "last_observed",
    )
