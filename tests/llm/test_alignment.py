"""Token alignment against the two libraries and plain loops over whole texts."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from ledgerline.llm.alignment import PAIR_BASE, alignments, common_ends, document_alignments, link_strengths
from ledgerline.llm.token_counts import byte_letters
from ledgerline.llm.vocabularies import tokenizer_file
from pyspark.sql import functions as F
from rowcompare import sf_dir
from tokenizers import Tokenizer

from texts import ODD, table, words

FILES = [tokenizer_file(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
AWKWARD = ["a  b", " a", "a ", " ", "\n \n x", "x\n y", "it's <|endoftext|> here", "a▁b", "naïve 東京 🙂 <0x41>", "\x1c \x1c", "don't  stop\t\t now 123,456"]


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_common_ends(a, b):
    a, b = sorted(a), sorted(b)
    assert list(common_ends(a, b)) == [(i, bisect_left(b, x)) for i, x in enumerate(a) if x in b]


class Plain:
    """Groups of whole texts, each library called once for a text."""

    def __init__(self):
        definition = json.load(open(FILES[0], encoding="utf-8"))
        definition["added_tokens"] = []
        self.a, self.b = Tokenizer.from_str(json.dumps(definition)), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
        self.letters = {x: b for b, x in enumerate(byte_letters())}

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        a, b = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text)
        a_bytes = [bytes(self.letters[x] for x in token) for token in a.tokens]
        pieces = [self.b.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b, pieces, strict=True)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return []
        ends: dict[int, list[int]] = {}
        for side, tokens in enumerate((a_bytes, b_bytes)):
            at = 0
            for k, token in enumerate(tokens, 1):
                at += len(token)
                ends.setdefault(at, [0, 0])[side] = k
        ids, found, i, j = a.ids, [], 0, 0
        for k, m in (x for _, x in sorted(ends.items()) if all(x)):
            found.append((ids[i:k], b[j:m]))
            i, j = k, m
        return found


@pytest.fixture(scope="module")
def plain():
    return Plain()


def written(groups) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def expected(plain: Plain, rows) -> Counter:
    groups = [(doc_id, plain.groups(text)) for doc_id, text in rows]
    links = [[(x, y) for a, b in g for x in a for y in b] for _, g in groups]
    docs = Counter(pair for x in links for pair in set(x))
    most: dict[int, int] = {}
    for (a, _), n in docs.items():
        most[a] = max(n, most.get(a, 0))
    return Counter(
        (doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(x), sum(docs[p] == most[p[0]] for p in x), sum(docs[p] for p in x), written(g))
        for (doc_id, g), x in zip(groups, links, strict=True)
    )


@pytest.mark.parametrize("shared_pairs", [5, 1_000_000])
def test_equals_whole_texts(spark, plain, shared_pairs):
    rows = ODD + list(enumerate(AWKWARD, 20)) + [(i, " ".join(words(i % 11, 40))) for i in range(100, 130)]
    docs = alignments(table(spark, rows).repartition(3), *FILES).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    result = link_strengths(docs, shared_pairs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert Counter(map(tuple, result.collect())) == expected(plain, rows)


def test_pairs_are_numbered_by_both_ids(spark, plain):
    [row] = alignments(table(spark, [(1, "two two words")]), *FILES).collect()
    links = Counter(x * PAIR_BASE + y for a, b in plain.groups("two two words") for x in a for y in b)
    assert dict(zip(row.pairs, row.times, strict=True)) == links


def test_documents_table(spark, plain):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    hashed = Counter((*x[:-1], sha256(x[-1].encode()).hexdigest() if x[-1] else "") for x in expected(plain, map(tuple, docs)))
    assert Counter(map(tuple, document_alignments(spark, sf_dir("sf0.001")).collect())) == hashed
