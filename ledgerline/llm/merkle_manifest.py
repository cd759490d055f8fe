"""A Merkle tree over a data set, and a proof for every row that leads up to its root.

Each row is a leaf, and each value of a grouping column has a tree of its own over its rows in
id order. The tops of these trees are the leaves of one more tree, whose top is the root. Two
copies of a data set are the same if their roots are; if they are not, the proofs tell which
rows were altered.

Trees are worked on in superblocks of 4096 neighbouring nodes. On the way up, every superblock
is reduced to its top, and the tops are the nodes of the next tier. On the way down, the
nodes of a superblock are cogrouped with the few outer nodes that its top needs to reach the
root; one call then finishes the local tree, joins both parts of every proof and folds it.
No task ever holds more than one superblock, whatever the size of a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.operators.series import with_position

#: A superblock holds two to the power of this many nodes.
LEVELS = 12
ALTERED_EVERY = 7

OUTER = "tree string, block long, top string, sides string, siblings string"
DIGEST_LENGTH = 64


def digest(text: str) -> str:
    """Lower-case hexadecimal SHA-256."""
    return sha256(text.encode()).hexdigest()


def leaf(columns: list[str | Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; NULL as a dash."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text)), 256)


def levels_of(nodes: list[str], block: int, height: int) -> Iterator[list[str]]:
    """The levels of a superblock from its nodes up to its top.

    Neighbours are joined in pairs, and a last node without one is digested alone. Any but
    the first superblock of a tree has its full height, as the tree goes on above it."""
    yield nodes
    level = 0
    while len(nodes) > 1 or block and level < height:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        level += 1
        yield nodes


def local_proof(levels: list[list[str]], i: int) -> tuple[str, str]:
    """What joins node i on its way to the top: a side for each level, and the siblings in order.

    Sides are L and R for a sibling to the left or right, and - where the node is alone."""
    sides, siblings = [], []
    for nodes in levels[:-1]:
        sibling = i ^ 1
        if sibling < len(nodes):
            sides.append("L" if sibling < i else "R")
            siblings.append(nodes[sibling])
        else:
            sides.append("-")
        i >>= 1
    return "".join(sides), "".join(siblings)


def folded(node: str, sides: str, siblings: str) -> str:
    """The top that a node and its proof lead to."""
    at = 0
    for side in sides:
        sibling = "" if side == "-" else siblings[at : at + DIGEST_LENGTH]
        at += len(sibling)
        node = digest(sibling + node if side == "L" else node + sibling)
    return node


def _superblock(levels: int) -> Column:
    return F.shiftright("place", levels)


def _reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """The next tier: the top of every superblock, numbered within its tree."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda x: x["node"])
    blocks = nodes.groupBy("tree", _superblock(levels).alias("block")).agg(ordered.cast("array<string>").alias("nodes"))

    def above(below: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(below) - 1, F.lit(2))
        return F.transform(firsts, lambda i: F.sha2(F.concat(below[i], F.coalesce(F.get(below, i + 1), F.lit(""))), 256))

    unfinished = lambda level: (F.size(level) > 1) | (F.col("block") > 0)
    top = F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.col("nodes"), lambda level, _: F.when(unfinished(level), above(level)).otherwise(level))
    return blocks.select("tree", F.col("block").alias("place"), top[0].alias("node"))


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """nodes, and above them every tier up to the one in which each tree has a single node."""
    tiers = [nodes]
    while tiers[-1].filter("place > 0").limit(1).count():
        tiers.append(stored(_reduced(tiers[-1], levels), "merkle-tier"))
    return tiers


def _proofs(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """(tree, block, top, sides, siblings) of every node: its proof up to the root."""

    def join(key: tuple, inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("place")
        local = list(levels_of(inner["node"].tolist(), key[1], levels))
        top, sides, siblings = above.iloc[0][["top", "sides", "siblings"]]
        proofs = [local_proof(local, i) for i in range(len(inner))]
        return pd.DataFrame({
            "tree": inner["tree"], "block": inner["place"], "top": top,
            "sides": [x + sides for x, _ in proofs], "siblings": [x + siblings for _, x in proofs],
        })

    return nodes.groupBy("tree", _superblock(levels)).cogroup(outer.groupBy("tree", "block")).applyInPandas(join, OUTER)


def _outer_nodes(tiers: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """What the superblocks of the lowest tier need to reach the root, from the highest tier down."""
    for tier in reversed(tiers[1:]):
        outer = stored(_proofs(tier, outer, levels), "merkle-outer")
    return outer


def merkle_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Per leaf: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    leaves has the columns doc_id, tree (any text, or NULL), leaf and received, the leaf as
    worked out from the copy to verify. Siblings are those of the original; proof_sha256 is
    their digest from the leaf's level up to the root, and folded_root the root that they and
    the received leaf lead to. Leaves are ordered by id, a missing one first, and equal ids by
    leaf; the NULL tree comes before the others. No leaves give no rows."""
    spark = leaves.sparkSession
    # NULL becomes the smallest text, so that trees can be grouped and ordered by a plain column.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree"), "doc_id", F.col("leaf").alias("node"), F.nullif("received", "leaf").alias("received"))
    placed = with_position(stored(named, "merkle-leaves"), [F.col("doc_id").asc_nulls_first(), F.col("node")], "place", ["tree"]).withColumn("place", F.col("place") - 1)
    # An id travels as text, because pandas would round large ones next to a missing one.
    placed = stored(placed.withColumn("doc_id", F.col("doc_id").cast("string")), "merkle-places")
    tiers = _tiers(placed.select("tree", "place", "node"), levels)
    subroots = with_position(tiers[-1].select(F.col("tree").alias("name"), "node"), [F.col("name")], "place")
    subroots = stored(subroots.select(F.lit("").alias("tree"), F.col("place") - 1, "node", "name").toDF("tree", "place", "node", "name"), "merkle-subroots")
    upper = _tiers(subroots.select("tree", "place", "node"), levels)
    top = upper[-1].first()
    root = top.node if top else ""
    start = spark.createDataFrame([("", 0, "", "", "")], OUTER)
    above = _proofs(upper[0], _outer_nodes(upper, start, levels), levels) if top else start.limit(0)
    # A subroot's proof is the outer part for the single superblock at the top of its tree.
    outer = subroots.select("place", F.col("name").alias("_tree"), "node").join(above, F.col("place") == F.col("block"))
    outer = stored(outer.select(F.col("_tree").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("node").alias("top"), "sides", "siblings"), "merkle-outer")
    outer = _outer_nodes(tiers, outer, levels)

    def prove(key: tuple, inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("place")
        nodes = inner["node"].tolist()
        local = list(levels_of(nodes, key[1], levels))
        subroot, sides, siblings = above.iloc[0][["top", "sides", "siblings"]]
        tops: dict[str, str] = {}
        proofs, roots = [], []
        for i, received in enumerate(inner["received"].fillna(inner["node"])):
            own_sides, own_siblings = local_proof(local, i)
            proofs.append(digest(own_siblings + siblings))
            block_top = folded(received, own_sides, own_siblings)
            if block_top not in tops:
                tops[block_top] = folded(block_top, sides, siblings)
            roots.append(tops[block_top])
        return pd.DataFrame({"doc_id": inner["doc_id"], "leaf": nodes, "subroot": subroot, "proof_sha256": proofs, "folded_root": roots})

    proved = placed.groupBy("tree", _superblock(levels)).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        prove, "doc_id string, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return proved.select(F.col("doc_id").cast("long"), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of the documents table, verified against a copy in which one document in seven has a wrong length."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string")) % ALTERED_EVERY == 0
    original = leaf(["doc_id", "source", "lang", "n_chars", "text"])
    received = leaf(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"])
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), original.alias("leaf"), F.when(altered, received).otherwise(original).alias("received"))
    return merkle_manifest(leaves)
