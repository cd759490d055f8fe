"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; component is the smallest node reachable.

    Alternates two rewrites until nothing changes: every larger neighbour of a node is
    linked to the node's smallest neighbour, then every smaller one is. Links stay at most
    as many as at first, and the number of passes grows with the logarithm of the longest
    chain. Minima are combined before the shuffle and joined back, so a node with very many
    neighbours is never gathered in one task. NULL ends and self-links are ignored."""
    ends = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    current = stored(ends.filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low"))).distinct(), "links")
    before = _digest(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        larger = (
            both.filter("low > high").join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        )
        rooted = larger.join(larger.groupBy("high").agg(F.min("low").alias("root")), "high")
        smaller = rooted.select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        current = stored(smaller.filter("high > low").distinct(), "links")
        after = _digest(current)
        if after == before:
            break
        before = after
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
