"""Which tokens of one vocabulary stand where tokens of another do.

A text is encoded with a byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B).
Where tokens of both end at the same byte, the text falls into groups, and each A token of a
group is linked to each B token in it. The common ends are found by galloping: the shorter
list of ends drives a search in the longer one that doubles its steps until it has passed the
end, and then halves them. How often two ids are linked in a corpus tells which token of B
takes the place of one of A.

Neither vocabulary has tokens that reach across a blank after a letter, so texts are cut
there, and each worker remembers how words were aligned. Corpus counts of id pairs that many
documents share are broadcast, as many as fit; links of the other pairs are joined with theirs.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.vocabularies import shared_file, tokenizer_file

MARK = "▁"
#: Places where both vocabularies end a token: before a blank that follows anything but white space.
WORD_ENDS = re.compile(r"(?<=\S)(?= )")
BLANK_AFTER_SPACE = re.compile(r"\s ")
REMEMBERED_WORDS = 300_000
BATCH_CHARACTERS = 1_000_000
#: Pairs are numbered A id * PAIR_BASE + B id.
PAIR_BASE = 1 << 32
#: Counts broadcast at most, 24 MB.
SHARED_PAIRS = 1_000_000

COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<bigint>, times array<int>"


def common_ends(short: list[int], long: list[int]) -> Iterator[tuple[int, int]]:
    """The indices in both ascending lists of every value they share; the first list drives the search."""
    at, n = 0, len(long)
    for i, end in enumerate(short):
        if at < n and long[at] < end:
            step = 1
            while at + step < n and long[at + step] < end:
                step *= 2
            at = bisect_left(long, end, at + step // 2 + 1, min(at + step + 1, n))
        if at == n:
            return
        if long[at] == end:
            yield i, at
            at += 1


class Aligned(NamedTuple):
    """A word's tokens in both vocabularies, its groups and the number of every linked pair."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: tuple[int, ...]


def aligned(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]) -> Aligned:
    """Align two encodings of the same bytes, given where each token ends."""
    if len(a) <= len(b):
        common = common_ends(a_ends, b_ends)
    else:
        common = ((i, j) for j, i in common_ends(b_ends, a_ends))
    groups, pairs = [], []
    i = j = 0
    for k, m in common:
        if k == i and m == j:
            groups.append(f"{a[i]}|{b[j]}")
            pairs.append(a[i] * PAIR_BASE + b[j])
        else:
            in_a, in_b = a[i : k + 1], b[j : m + 1]
            groups.append(f"{','.join(map(str, in_a))}|{','.join(map(str, in_b))}")
            pairs += [x * PAIR_BASE + y for x in in_a for y in in_b]
        i, j = k + 1, m + 1
    return Aligned(len(a), len(b), len(groups), len(pairs), ";".join(groups), tuple(pairs))


class Aligner(dict):
    """Alignments by word; None where a vocabulary does not give the word's bytes back."""

    def __init__(self, definition: bytes, model: bytes):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already take every core
        from tokenizers import Tokenizer

        from ledgerline.llm.token_counts import byte_letters

        vocabulary = json.loads(definition)
        vocabulary["added_tokens"] = []  # their strings are plain text here
        letters = set(byte_letters())
        self.a = Tokenizer.from_str(json.dumps(vocabulary))
        if not letters <= vocabulary["model"]["vocab"].keys():
            raise ValueError("a vocabulary with a token for every byte is needed")
        #: A token of A has a letter for each byte, so its text is given back whatever it is.
        self.a_lengths = {i: len(x) for x, i in vocabulary["model"]["vocab"].items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(MARK, " ").encode() for i, x in enumerate(pieces)]
        if any(MARK in x.lstrip(MARK) for x in pieces) or self.b.normalize(" ﬁ  x ") != f"{MARK * 2}ﬁ{MARK * 2}x{MARK}":
            raise ValueError("a vocabulary with the identity normaliser and marks at the head of pieces only is needed")
        self.b_lengths = [*map(len, self.b_bytes)]
        self.lone_mark = [self.b.piece_to_id(MARK)]

    def learn(self, words: set[str]) -> None:
        """Encode and align words not met before. Each begins with a blank, which B adds itself."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [x for x in words if x not in self]
        in_a = self.a.encode_batch_fast(new, add_special_tokens=False)
        in_b = self.b.encode([x[1:] for x in new], num_threads=1)
        for word, a, b in zip(new, in_a, in_b, strict=True):
            a, b = a.ids, b or self.lone_mark
            if b"".join(map(self.b_bytes.__getitem__, b)) != word.encode():
                self[word] = None
                continue
            self[word] = aligned(a, b, [*accumulate(map(self.a_lengths.__getitem__, a))], [*accumulate(map(self.b_lengths.__getitem__, b))])

    def texts(self, texts: list[str]) -> Iterator[tuple]:
        """n_a, n_b, n_groups, n_links, groups, pairs and times of each text."""
        split = [words_of(x) for x in texts]
        self.learn(set(chain.from_iterable(split)))
        for words in split:
            found = [*map(self.__getitem__, words)]
            if not found or None in found:
                yield 0, 0, 0, 0, "", [], []
                continue
            n_a, n_b, n_groups, n_links, groups, pairs = zip(*found, strict=True)
            every = np.fromiter(chain.from_iterable(pairs), np.int64)
            yield sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), *np.unique(every, return_counts=True)


def words_of(text: str) -> list[str]:
    """A text with a blank before it, cut where both vocabularies end a token."""
    if not text:
        return []
    text = " " + text
    if BLANK_AFTER_SPACE.search(text):
        return WORD_ENDS.split(text)
    return [" " + x for x in text[1:].split(" ")]


@lru_cache(maxsize=1)
def aligner(definition: bytes, model: bytes) -> Aligner:
    """A worker's aligner, kept between tasks."""
    return Aligner(definition, model)


def alignments(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, n_links, groups, pairs and times.

    groups lists the ids as `a,a|b;a|b,b`; pairs has every linked pair of ids once, numbered
    with PAIR_BASE, and times how often each occurs. NULL and empty texts, and those that a
    vocabulary does not give back byte for byte, have no tokens: zeros, '' and empty lists.
    Repeated rows are aligned each, and only the two named columns are read."""
    definition, model = (shared_file(docs.sparkSession, x) for x in (a_path, b_path))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = aligner(definition.value, model.value)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            first = size = 0
            for last, text in enumerate(texts, 1):
                size += len(text)
                if size >= BATCH_CHARACTERS or last == len(texts):
                    *counts, groups, pairs, times = zip(*worker.texts(texts[first:last]), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, last - first), *(pa.array(x, pa.int64()) for x in counts), pa.array(groups, pa.string()),
                         pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))],
                        [x.split()[0] for x in COLUMNS.split(", ")],
                    )
                    first, size = last, 0

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(align, COLUMNS)


def pair_counts(aligned_docs: DataFrame) -> DataFrame:
    """(pair, docs, best): how many documents link two ids, and whether the A id has no more frequent partner."""
    counts = stored(aligned_docs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pair-counts")
    a_id = F.shiftright("pair", 32)
    # One row for each id of the vocabulary at most.
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("docs").alias("most"))
    return counts.join(F.broadcast(most), a_id == F.col("a_id")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def least_shared(counts: DataFrame, shared_pairs: int = SHARED_PAIRS) -> int:
    """The smallest power of two such that at most shared_pairs pairs occur in as many documents."""
    sizes = counts.groupBy(F.floor(F.log2("docs")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    least = 1 << (sizes[0].power + 1 if sizes else 0)
    total = 0
    for row in sizes:
        total += row["count"]
        if total > shared_pairs:
            break
        least = 1 << row.power
    return least


def link_strengths(aligned_docs: DataFrame, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """aligned_docs, which needs a unique column row, with n_best and count_sum instead of its pairs.

    n_best counts the links whose A id has no more frequent partner in the corpus, and
    count_sum adds up over all links in how many documents each pair occurs."""
    counts = stored(pair_counts(aligned_docs), "pair-strengths")
    least = least_shared(counts, shared_pairs)
    links = aligned_docs.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    found = links.join(F.broadcast(counts.filter(F.col("docs") >= least)), "pair", "left")
    strengths = found.filter("docs IS NOT NULL")
    if least > 1:
        strengths = strengths.unionByName(found.filter("docs IS NULL").drop("docs", "best").join(counts.filter(F.col("docs") < least), "pair"))
    sums = strengths.groupBy(F.col("row").alias("_row")).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    return aligned_docs.drop("pairs", "times").join(sums, F.col("row") == F.col("_row"), "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two vocabularies align on the documents table, with a digest of each document's groups."""
    docs = alignments(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digests = docs.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    result = link_strengths(stored(digests.withColumn("row", F.monotonically_increasing_id()), "alignments"))
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
