"""Groups of ids that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.enrich import lookup_join
from ledgerline.session import scratch_dir


def _stored(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder, so that each pass starts from a short plan."""
    path = scratch_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star_links(memberships: DataFrame) -> DataFrame:
    """(a, b) with b < a: each id linked to the smallest id that shares a key with it.

    memberships has the columns id and key. n ids with one key give n - 1 links, not all pairs."""
    rows = memberships.filter("id IS NOT NULL AND key IS NOT NULL").distinct()
    hubs = rows.groupBy(F.col("key").alias("_key")).agg(F.min("id").alias("b"))
    return lookup_join(rows, hubs, "key", "_key").filter("id > b").select(F.col("id").alias("a"), "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every id of a link (a, b); group is the smallest id reachable.

    Each pass links the larger neighbours of every id to its smallest one, then the smaller
    ones. Chains shrink by about half a pass, so even long ones end after a few passes, and no
    task gathers the neighbours of an id."""
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while (found := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = found
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy(F.col("a").alias("_id")).agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        upper = around.filter("b > a").join(least, F.col("a") == F.col("_id")).select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        hubs = upper.groupBy(F.col("a").alias("_id")).agg(F.min("b").alias("_least"))
        lower = upper.join(hubs, F.col("a") == F.col("_id")).select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
        links = _stored(lower.filter("a > b").distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
