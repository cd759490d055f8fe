"""What clients are told about their book, and whose book a position without a client may be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.plans.marts import judged_positions
from ledgerline.session import bounded_broadcast


def client_statements(fact: DataFrame, clients: DataFrame, client_rows: int | None = None) -> DataFrame:
    """Statement lines: one per client, as-of date and ticker, from positions that pass every
    critical holding check.

    weight is the line's share of the statement's market value, withheld the number of
    positions that the checks hold back from it, and deliverable whether the client has an
    email. Positions are summed up by line before anything else, so the windows run over
    the tickers of one statement, however many positions it has."""
    sound = F.col("sound")
    lines = judged_positions(fact).groupBy("client_id", "as_of_date", "ticker").agg(
        F.sum(F.when(sound, F.col("quantity"))).alias("quantity"),
        F.sum(F.when(sound, F.col("book_value"))).alias("book_value"),
        F.sum(F.when(sound, F.col("market_value_cad"))).alias("market_value_cad"),
        F.count_if(sound).alias("_sound"), F.count_if(~sound).alias("_withheld"),
    )
    # Clients are looked up first: if that shuffles the lines, the windows find them in place.
    emails = clients.select(F.col("client_id").alias("_id"), F.col("email").isNotNull().alias("deliverable"))
    addressed = lines.join(bounded_broadcast(emails, rows=client_rows), F.col("client_id") == F.col("_id"), "left")
    statement = Window.partitionBy("client_id", "as_of_date")
    total = F.sum("market_value_cad").over(statement)
    weighed = addressed.withColumn("weight", F.when(total != 0, F.col("market_value_cad") / total)).withColumn("withheld", F.sum("_withheld").over(statement))
    return weighed.filter("_sound > 0").select(
        "client_id", "as_of_date", "ticker", "quantity", "book_value", "market_value_cad", "weight", "withheld", "deliverable"
    )


def _shortened(client_id: str) -> Column:
    """Hashes of an id and of what is left of it without each one of its characters.

    Two ids that differ by one inserted, deleted or replaced character have one in common."""
    text = F.col(client_id)
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), without)))


def orphan_owners(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Per orphaned client id of the fact: the existing clients whose id is one typing error away.

    candidates counts them, and shared_tickers how many tickers both ids hold, which helps to
    choose. An id without candidates has one row with NULL. Ids meet by equal hashes of their
    shortened forms, so they are never compared all with all. Tickers are gathered only for
    the ids of such pairs."""
    orphans = stored(fact.filter("orphan_client AND client_id <> ''").groupBy("client_id").agg(F.count("*").alias("positions")), "orphans")
    known = clients.filter("client_id <> ''").select(F.col("client_id").alias("candidate_id")).distinct()
    keys = bounded_broadcast(orphans.select("client_id", _shortened("client_id").alias("_key")))
    near = known.select("candidate_id", _shortened("candidate_id").alias("_key")).join(keys, "_key")
    pairs = near.filter(F.levenshtein("client_id", "candidate_id") == 1).select("client_id", "candidate_id").distinct()
    pairs = stored(pairs, "likely-owners")
    owners = bounded_broadcast(pairs.select(F.explode(F.array("client_id", "candidate_id")).alias("_owner")).distinct())
    held = fact.filter("ticker IS NOT NULL").select(F.col("client_id").alias("_owner"), F.col("ticker").alias("_ticker"))
    held = stored(held.join(owners, "_owner", "left_semi").distinct(), "held-tickers")
    theirs = pairs.join(held, F.col("client_id") == F.col("_owner")).select("client_id", "candidate_id", F.col("_ticker").alias("ticker"))
    both = theirs.join(held, (F.col("candidate_id") == F.col("_owner")) & (F.col("ticker") == F.col("_ticker")))
    shared = both.groupBy("client_id", "candidate_id").agg(F.count("*").alias("shared_tickers"))
    found = pairs.join(shared, ["client_id", "candidate_id"], "left")
    counts = pairs.groupBy("client_id").agg(F.count("*").alias("candidates"))
    return orphans.join(counts, "client_id", "left").join(found, "client_id", "left").select(
        "client_id", "candidate_id", "positions", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.coalesce("shared_tickers", F.lit(0)).alias("shared_tickers")
    )
