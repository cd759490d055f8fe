"""The manifest against trees built whole in memory."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from ledgerline.llm.merkle_manifest import document_manifest, leaf, merkle_manifest
from pyspark.sql import functions as F
from rowcompare import sf_dir

from texts import ODD, table


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def plain_path(levels: list[list[str]], i: int) -> list[tuple[int, str]]:
    """Whether the node stands second in its run, and the rest of the run, level by level."""
    path = []
    for nodes in levels[:-1]:
        run = nodes[i - i % 2 : i - i % 2 + 2]
        path.append((i % 2, "".join(run[: i % 2] + run[i % 2 + 1 :])))
        i //= 2
    return path


def expected(leaves: list[tuple]) -> set[tuple]:
    """leaves: (doc_id, tree, leaf, received)."""
    trees = defaultdict(list)
    for doc_id, tree, node, received in leaves:
        trees[tree].append((doc_id is not None, doc_id or 0, node, received))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    levels = {x: plain_tree([row[2] for row in sorted(trees[x])]) for x in names}
    upper = plain_tree([levels[x][-1][0] for x in names])
    root, out = upper[-1][0], set()
    for k, name in enumerate(names):
        for i, (has_id, doc_id, node, received) in enumerate(sorted(trees[name])):
            path = plain_path(levels[name], i) + plain_path(upper, k)
            top = received
            for second, rest in path:
                top = digest(rest + top if second else top + rest)
            out.add((doc_id if has_id else None, node, levels[name][-1][0], root, digest("".join(x for _, x in path)), top, top == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equals_trees_built_in_memory(spark, levels):
    rows = [(i * 7 % 101, f"tree {i % 5 * i % 4}" if i % 9 else None, digest(f"row {i}"), digest(f"row {i}" if i % 6 else "altered")) for i in range(60)]
    rows += [(2**60 + 1, "alone", digest("a"), digest("a")), (None, "tree 0", digest("b"), digest("b")), (None, "tree 0", digest("b"), digest("b"))]
    leaves = spark.createDataFrame(rows, "doc_id long, tree string, leaf string, received string")
    result = merkle_manifest(leaves.repartition(3), levels).collect()
    assert len(result) == len(rows)
    # Rows alike in everything differ in their place, and so in their proof.
    assert set(map(tuple, result)) == expected(rows)


def test_leaf_of_odd_values(spark):
    docs = table(spark, ODD)
    found = docs.select("doc_id", "text", leaf(["doc_id", "lang", "text", F.col("n_chars") + 1]).alias("leaf")).collect()
    assert all(r.leaf == plain_leaf(r.doc_id, None, r.text, 2) for r in found)


def test_no_leaves(spark):
    assert merkle_manifest(spark.createDataFrame([], "doc_id long, tree string, leaf string, received string")).count() == 0


def test_documents_table(spark):
    leaves = []
    for r in spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").collect():
        longer = r.n_chars + 1 if r.n_chars is not None and crc32(str(r.doc_id).encode()) % 7 == 0 else r.n_chars
        leaves.append((r.doc_id, r.lang, *(plain_leaf(r.doc_id, r.source, r.lang, n, r.text) for n in (r.n_chars, longer))))
    assert set(map(tuple, document_manifest(spark, sf_dir("sf0.001")).collect())) == expected(leaves)
