"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from ledgerline.llm.exact_copies import document_copies, exact_copies, without_exact_copies
from rowcompare import sf_dir

from texts import ODD, table, words


def expected(rows) -> set[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    out = set()
    for text, members in groups.items():
        best = min(members)
        for chars, nameless, doc_id in members:
            same = (chars, nameless, doc_id) == best
            out.add((None if nameless else doc_id, None if best[1] else best[2], len(members), same, hashlib.sha256(text.encode()).hexdigest()))
    return out


def some_texts() -> list[tuple[int, str]]:
    """300 texts, a third of them one text with other blanks."""
    rng = random.Random(1)
    hot = words(0, 30)
    return [(i, rng.choice([" ", "\n", "  "]).join(hot if i % 3 == 0 else words(rng.randint(1, 250), 5))) for i in range(300)]


@pytest.mark.parametrize("blocks", [{}, {"rows_per_block": 40, "blocks_at_a_time": 3}])
def test_equals_a_plain_grouping(spark, blocks):
    rows = some_texts() + [(i, t) for i, t in ODD if i is None or i < 7]
    assert set(map(tuple, exact_copies(table(spark, rows).repartition(5), **blocks).collect())) == expected(rows)


def test_rows_alike_in_id_and_text_share_a_verdict(spark):
    verdicts = exact_copies(table(spark, [(7, "a b"), (7, "a b"), (8, "ab")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in verdicts) == [(7, 7, 3, True), (7, 7, 3, True), (8, 7, 3, False)]


def test_one_text_of_each_group_stays(spark):
    rows = some_texts()
    docs = table(spark, rows)
    left = without_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {doc_id for doc_id, _, _, kept, _ in expected(rows) if kept}


def test_documents_table(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    assert set(map(tuple, document_copies(spark, sf_dir("sf0.001")).collect())) == expected(map(tuple, docs.collect()))
