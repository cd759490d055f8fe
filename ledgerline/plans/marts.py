"""Reporting marts over the core models: assets under management, filled-price valuation,
and freshness measured from the rate actually carried."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.operators.enrich import convert_value, rate_lookup
from ledgerline.operators.series import densify_daily
from ledgerline.plans.models import Models
from ledgerline.session import bounded_broadcast
from ledgerline.sources.tables import replace_table

#: Reporting tables of the marts layer by name; each reads those before it.
PROVINCE_MODELS = {
    "client_book": """
        SELECT client_id, as_of_date, count(*) AS positions, sum(market_value_cad) AS aum_cad
        FROM core.fct_holding GROUP BY client_id, as_of_date""",
    "province_book": """
        SELECT upper(c.province) AS province, b.as_of_date, count(*) AS clients,
               sum(b.positions) AS positions, sum(b.aum_cad) AS aum_cad
        FROM marts.client_book b LEFT JOIN core.dim_client c ON c.client_id = b.client_id
        GROUP BY upper(c.province), b.as_of_date""",
    "province_share": """
        SELECT *, aum_cad / nullif(sum(aum_cad) OVER (PARTITION BY as_of_date), 0) AS share
        FROM marts.province_book""",
}


def price_forward_fill(staged_prices: DataFrame, tail_days: int = 7) -> DataFrame:
    """Each ticker's closes densified to every calendar day from its first observation to
    its last plus tail_days, carrying the last close forward (the rate series' rule)."""
    obs = staged_prices.filter(F.col("price_date").isNotNull() & F.col("close_price").isNotNull())
    dense = densify_daily(
        obs.select("ticker", "price_date", "close_price"),
        "price_date", "close_price", keys=["ticker"], tail_days=tail_days,
    )
    return dense.select("ticker", "price_date", "close_price", "is_carried_forward")


def holding_valuation_filled_prices(m: Models) -> DataFrame:
    """Holdings valued against carried-forward prices, so weekend and holiday as-of dates get
    a value. One row per holding per rate match per filled-price match."""
    h = rate_lookup(m.stg_holdings, m.stg_fx, m.max_broadcast_bytes)
    filled = price_forward_fill(m.stg_prices).select(
        F.col("ticker").alias("_p_ticker"),
        F.col("price_date").alias("_p_date"),
        F.col("close_price"),
        F.col("is_carried_forward").alias("price_carried_forward"),
    )
    filled = bounded_broadcast(filled, m.max_broadcast_bytes)
    cond = (F.col("ticker") == F.col("_p_ticker")) & (F.col("as_of_date") == F.col("_p_date"))
    j = h.join(filled, cond, "left")
    _, cad = convert_value(F.col("quantity"), F.col("close_price"), F.col("currency"), F.col("usd_cad"))
    return j.select(
        "holding_id", "as_of_date", "close_price", "price_carried_forward", "usd_cad",
        cad.alias("market_value_cad"),
    )


def aum_by_client_date(fact: DataFrame) -> DataFrame:
    """Assets under management in CAD per (client_id, as_of_date), orphans and NULL keys
    included, with how many positions could not be valued. Partial aggregation combines
    map-side, so the house account's share of rows costs one partial row per task."""
    return fact.groupBy("client_id", "as_of_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count("market_value_cad").alias("valued"),
        F.sum("market_value_cad").alias("aum_cad"),
    )


def aum_by_advisor(fact: DataFrame, clients: DataFrame, client_rows: int | None = None) -> DataFrame:
    """Assets under management per (advisor_id, as_of_date) through each holding's surviving
    client record; advisor rows are not joined, so repeated advisors never multiply.

    clients has one record per id, so each book is one client and counting them is enough."""
    return _owned_books(fact, clients, client_rows).groupBy("advisor_id", "as_of_date").agg(
        F.count("client_id").alias("clients"),
        F.sum("positions").alias("positions"),
        F.sum("aum_cad").alias("aum_cad"),
    )


def _owned_books(fact: DataFrame, clients: DataFrame, client_rows: int | None) -> DataFrame:
    """Each client's book per as-of date with its advisor_id.

    Positions are summed up before the client is looked up, so even a house account has one
    row a day there."""
    owners = clients.select(F.col("client_id").alias("_c_id"), F.col("advisor_id"))
    return aum_by_client_date(fact).join(bounded_broadcast(owners, rows=client_rows), F.col("client_id") == F.col("_c_id"), "left")


def aum_by_branch(fact: DataFrame, clients: DataFrame, advisors: DataFrame, client_rows: int | None = None) -> DataFrame:
    """Assets under management per (branch, as_of_date) through each client's advisor.

    A holding counts once in every branch that lists its advisor; shared_cad is the part of
    aum_cad whose advisor has several, and so appears elsewhere too. Holdings without a
    client, an advisor or a listing count under the NULL branch."""
    listed = advisors.select(F.col("advisor_id").alias("_listed"), F.struct("branch").alias("_branch")).distinct()
    branches = listed.groupBy("_listed").agg(F.collect_list("_branch").alias("_branches"))
    placed = _owned_books(fact, clients, client_rows).join(bounded_broadcast(branches), F.col("advisor_id") == F.col("_listed"), "left")
    shared = F.when(F.size("_branches") > 1, F.col("aum_cad"))
    rows = placed.select("client_id", "as_of_date", "positions", "aum_cad", shared.alias("_shared"), F.explode_outer("_branches").alias("_at"))
    return rows.groupBy(F.col("_at.branch").alias("branch"), "as_of_date").agg(
        F.count("client_id").alias("clients"),
        F.sum("positions").alias("positions"),
        F.sum("aum_cad").alias("aum_cad"),
        F.coalesce(F.sum("_shared"), F.lit(0.0)).alias("shared_cad"),
    )


def _finite(value: Column) -> Column:
    """The value, or NULL where it is NaN or infinite and would spoil every total."""
    return F.when(F.abs(value) < float("inf"), value)


def aum_misstatement(fact: DataFrame) -> DataFrame:
    """Reported assets in CAD per as-of date, the parts due to repeated rows, wrong currencies
    and negative share counts, and what remains without them.

    Rows alike in every column are one position sent several times. The other two parts
    compare each position with its value in the currency of the listing."""
    positions = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_times"))
    value = F.coalesce(_finite(F.col("market_value_cad")), F.lit(0.0))
    local = F.col("market_value_local")
    listing = _finite(F.when(F.col("ticker").endswith(".TO"), local).otherwise(local * F.col("usd_cad")))
    parts = {
        "reported_cad": value * F.col("_times"),
        "repeated_cad": value * (F.col("_times") - 1),
        "currency_cad": F.when(F.col("currency_mismatch"), value - listing),
        "sign_cad": F.when(F.col("negative_quantity"), 2 * listing),
    }
    totals = positions.groupBy("as_of_date").agg(*(F.coalesce(F.sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()))
    return totals.withColumn("corrected_cad", F.expr("reported_cad - repeated_cad - currency_cad - sign_cad"))


def judged_positions(fact: DataFrame) -> DataFrame:
    """The fact with reasons, the critical holding checks that each position fails, and sound,
    which is true if there are none.

    All positions that share a holding id fail, as nothing tells which one is right. The
    repeated ids are found first and broadcast if they fit, so the fact is not shuffled."""
    counts = fact.filter("holding_id IS NOT NULL").groupBy("holding_id").count()
    repeated = bounded_broadcast(stored(counts.filter("count > 1").select(F.col("holding_id").alias("_repeated")), "repeated-ids"))
    failures = {
        "fx_rate_plausible": (F.col("currency") == "USD") & ~F.col("usd_cad").between(1.0, 2.0),
        "holding_client_fk": F.col("orphan_client"),
        "holding_currency_consistent": F.col("currency_mismatch"),
        "holding_id_unique": F.col("_repeated").isNotNull(),
        "holding_quantity_positive": F.col("negative_quantity"),
        "holding_valued": _finite(F.col("market_value_cad")).isNull(),
        "price_present_for_holdings": F.col("close_price").isNull(),
    }
    sound = reduce(Column.__and__, (~F.coalesce(failed, F.lit(False)) for failed in failures.values()))
    reasons = F.concat_ws(", ", *(F.when(failed, name) for name, failed in failures.items()))
    return fact.join(repeated, F.col("holding_id") == F.col("_repeated"), "left").withColumns({"reasons": reasons, "sound": sound}).drop("_repeated")


def publish_book(fact: DataFrame, published: str = "marts.published_holdings", quarantined: str = "marts.quarantined_holdings") -> DataFrame:
    """Store the positions that pass every critical holding check in one table and the others,
    with the checks they fail, in a second; return both together."""
    judged = judged_positions(fact).select(
        "holding_id", "client_id", "ticker", "as_of_date", "market_value_cad", F.col("sound").alias("published"), "reasons"
    ).persist()
    try:
        sound = replace_table(judged.filter("published"), published)
        held_back = replace_table(judged.filter("NOT published"), quarantined)
    finally:
        judged.unpersist()
    return sound.unionByName(held_back)


def last_published_on_or_before(series: DataFrame) -> DataFrame:
    """For each distinct calendar row: the latest published (not carried) date on or
    before it.

    The window runs over the distinct (day, carried) pairs of one series, so repeated
    publications of a day never grow it beyond the calendar."""
    w = Window.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = series.select("rate_date", "is_carried_forward").distinct()
    published = F.when(~F.col("is_carried_forward"), F.col("rate_date"))
    return days.select(
        "rate_date", "is_carried_forward",
        F.max(published).over(w).alias("published_date"),
    )


def fx_rate_fresh_carried(m: Models, max_days: int = 4) -> DataFrame:
    """Holdings valued with a carried rate published more than max_days before their as-of
    date; interior gaps fire too. One row per (fact row, carried calendar row) pair."""
    cal = last_published_on_or_before(m.stg_fx).filter(F.col("is_carried_forward")).select(
        F.col("rate_date").alias("_rate_date"), "published_date"
    )
    cal = bounded_broadcast(cal, m.max_broadcast_bytes)
    j = m.fct_holding.join(cal, F.col("as_of_date") == F.col("_rate_date"), "inner")
    days = F.datediff(F.col("as_of_date"), F.col("published_date")).cast("int")
    return j.select(F.col("holding_id").alias("failing_key"), days.alias("days_stale")).filter(
        F.col("days_stale") > max_days
    )
