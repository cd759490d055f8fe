"""Documents that contain benchmark items, word for word or paraphrased.

Passages of every document are compared with equally long passages of all items by the
cosine of their TF-IDF vectors, whose weights come from the word counts of all documents. An
index of the items' heavier words finds every pair that can reach the least cosine, however
many items there are and however long they are.

Paraphrases that lack an item's rare words are found in a latent space, which knows the words
that occur together: a randomised singular value decomposition of the TF-IDF passages of all
documents, whose matrix Spark multiplies in a few passes over the texts. Passages of documents
and items are projected and compared there.

A candidate counts if the longest common subsequence of words covers
most of the item; if it covers only half, as in a paraphrase, the item's answer, its last
sentence, has to be there too.

The benchmark is the stated query set. It is taken in blocks of bounded size, each of which
is compared with all documents without any shuffle of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import PUNCTUATION, SCAN_BYTES, Tokens, pieces, tokens

BUCKET_BITS = 18
BLOCK_ITEMS = 2000
STEP_WORDS = 10
PASSAGE_WORDS = 2 * STEP_WORDS
LEAST_COSINE = 0.37
#: Length of the part of a passage's vector that needs no index, as it is far below LEAST_COSINE.
LEFT_OUT = 0.15
#: Pairs of a document's step and an item's passage that are looked at together.
CELLS = 1 << 17
#: The latent space knows the most frequent words, those that occur LEAST_TIMES at least.
LATENT_WORDS, LEAST_TIMES = 1 << 14, 5
#: Words that a piece has so many times are summed up one by one.
OFTEN = 24
#: Words of the latent space whose sums over all tasks are built together.
SUM_WORDS = 64
TASKS_PER_CORE = 2
RANK, OVERSAMPLING, ROUNDS = 128, 8, 3
LATENT_COSINE = 0.8
#: Words around a passage are looked up in a table of so many places for each step.
LOOKUP_BITS = 11
#: Share of the item's words in common order that counts alone, and with the answer.
COPIED, PARAPHRASED, ANSWERED = 0.7, 0.5, 0.5
#: Items of fewer words are too common to tell.
LEAST_WORDS = 8


def _buckets(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_weights(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """Squared inverse frequency of every hashed word over all documents, and the number of words: rare words tell passages apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0), SCAN_BYTES):
                total += np.bincount(_buckets(tokens(piece, PUNCTUATION).hash), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "times"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(1 << BUCKET_BITS)
    times[found["bucket"].to_numpy()] = found["times"].to_numpy()
    return (np.log((times.sum() + len(times)) / (times + 1)) ** 2).astype(np.float32), int(times.sum())


class Space(NamedTuple):
    """Latent space: the row of each bucket's axes, already weighted; the last row is zero, for all other words."""

    places: np.ndarray
    axes: np.ndarray

    def project(self, buckets: np.ndarray) -> np.ndarray:
        """Unit vectors of passages, given as rows of buckets with -1 behind the last word."""
        found = np.array([self.axes[np.where(row < 0, len(self.axes) - 1, self.places[row])].sum(axis=0) for row in buckets], dtype=np.float32).reshape(len(buckets), self.axes.shape[1])
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def latent_space(docs: DataFrame, weights: np.ndarray, total: int, text_col: str = "text") -> Space:
    """Decompose the matrix A of all documents' passages: the basis of A'A G is refined by further products."""
    # Weights fall with the number of times that a word occurs among all total words.
    most = np.log((total + len(weights)) / (LEAST_TIMES + 1)) ** 2 * (1 + 1e-6)
    used = np.argsort(weights, kind="stable")[: min(LATENT_WORDS, int((weights <= most).sum()))]
    places = np.full(1 << BUCKET_BITS, len(used), dtype=np.int32)
    places[used] = np.arange(len(used))
    if not len(used):
        return Space(places, np.zeros((1, 1), dtype=np.float32))
    idf = np.sqrt(weights)
    texts = docs.select(F.col(text_col).alias("text")).filter("text IS NOT NULL")
    basis = np.random.default_rng(1).standard_normal((len(used), min(RANK + OVERSAMPLING, len(used)))).astype(np.float32)
    for _ in range(ROUNDS):
        basis = np.linalg.qr(basis)[0]
        product = _gram_product(texts, places, idf, basis)
        left, size, _ = np.linalg.svd(basis.T @ product)
        axes = basis @ left[:, size > 1e-6 * size[0]][:, :RANK]
        basis = product
    return Space(places, np.concatenate((axes * idf[used, None], np.zeros((1, axes.shape[1])))).astype(np.float32))


def _gram_product(texts: DataFrame, places: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times the basis: every task multiplies the passages of its texts, and blocks of the result are summed up apart.

    A task's sums are as large as the basis, however little it reads. So the texts are read in
    a few tasks for each core, and not in one for each file."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((places, idf, np.concatenate((basis, np.zeros((1, basis.shape[1])))).astype(np.float32)))
    width = basis.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, idf, basis = shared.value
        total = np.zeros_like(basis)
        for batch in batches:
            for piece in pieces(batch.column(0), SCAN_BYTES):
                words = tokens(piece, PUNCTUATION)
                if len(words.hash):
                    _add_products(total, words, places, idf, basis)
        blocks = range(0, len(basis) - 1, SUM_WORDS)
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([total[:-1][k : k + SUM_WORDS].tobytes() for k in blocks], pa.binary())], ["block", "total"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), dtype=np.float32).astype(np.float64) for part in parts["total"])
        return pa.table({"block": parts["block"][:1], "total": pa.array([total.tobytes()], pa.binary())})

    parts = texts.coalesce(TASKS_PER_CORE * context.defaultParallelism).mapInArrow(multiply, "block int, total binary").groupBy("block").applyInArrow(add, "block int, total binary").toArrow()
    shared.destroy()
    product = np.zeros(basis.shape)
    for block, part in zip(parts["block"].to_pylist(), parts["total"], strict=True):
        product[block : block + SUM_WORDS] = np.frombuffer(part.as_buffer()).reshape(-1, width)
    return product


def _add_products(total: np.ndarray, words: Tokens, places: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> None:
    """Add the products of a piece's passages; the last row of total and basis is for words outside the latent space."""
    buckets = _buckets(words.hash)
    # Passages follow one another and end with their text.
    begins = np.flatnonzero((np.arange(len(buckets)) - words.bounds[words.row]) % PASSAGE_WORDS == 0)
    sizes = np.diff(begins, append=len(buckets))
    value = idf[buckets]
    value /= np.repeat(np.sqrt(np.add.reduceat(value**2, begins)), sizes)
    row = places[buckets].astype(np.uint16)
    latent = np.empty((len(begins), basis.shape[1]), dtype=np.float32)
    for low in range(0, len(begins), 500):
        place = begins[low : low + 500, None] + np.arange(PASSAGE_WORDS)
        inside = np.arange(PASSAGE_WORDS) < sizes[low : low + 500, None]
        place[~inside] = 0
        latent[low : low + 500] = ((value[place] * inside)[:, None] @ basis[row[place]])[:, 0]
    passage = np.repeat(np.arange(len(begins)), sizes)
    order = np.argsort(row, kind="stable")
    row, value, passage = row[order], value[order], passage[order]
    first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
    times = np.diff(first, append=len(row))
    for at in np.flatnonzero(times >= OFTEN):
        own = slice(first[at], first[at] + times[at])
        total[row[own.start]] += value[own] @ latent[passage[own]]
    # Of the other words, all first occurrences are added together, then all second ones, and so on.
    first, times = first[times < OFTEN], times[times < OFTEN]
    for k in range(times.max(initial=0)):
        own = first[times > k] + k
        for low in range(0, len(own), 1000):
            part = own[low : low + 1000]
            total[row[part]] += latent[passage[part]] * value[part, None]


class Items(NamedTuple):
    """A block of the benchmark: word hashes and answers by item, and an index of its passages.

    Row p of buckets and values is passage p's TF-IDF vector of unit length, word by word.
    The index leads from a bucket to the places in these rows where it stands; it leaves out
    each passage's lightest words, which together have the length `rest`."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[set[int]]
    owner: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    rest: np.ndarray
    begins: np.ndarray
    places: np.ndarray
    latent: np.ndarray


def _passages(n: int) -> list[tuple[int, int]]:
    """First and last word of an item's passages, as long as those of the documents."""
    return [(low, min(low + PASSAGE_WORDS, n)) for low in [*range(0, n - PASSAGE_WORDS, STEP_WORDS), max(n - PASSAGE_WORDS, 0)]]


def indexed_items(items: DataFrame, weights: np.ndarray, space: Space) -> Items:
    """Read a block of items (item_id, text); those of fewer than LEAST_WORDS words are left out."""
    table = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    last = [([x for x in re.split(r"[.?!\n]", text) if x.strip()] or [""])[-1] for text in table["text"].to_pylist()]
    words, answers = ([tokens(piece, PUNCTUATION).hash for piece in pieces(x, 1)] for x in (table["text"], pa.array(last, pa.string())))
    long = [k for k, x in enumerate(words) if len(x) >= LEAST_WORDS]
    parts = [(item, words[k][low:high]) for item, k in enumerate(long) for low, high in _passages(len(words[k]))]
    shape = len(parts), max((len(x) for _, x in parts), default=1)
    buckets, values, rest = np.full(shape, -1, dtype=np.int32), np.zeros(shape, dtype=np.float32), np.zeros(shape[0], dtype=np.float32)
    indexed = np.zeros(shape, dtype=bool)
    for p, (_, part) in enumerate(parts):
        own, place, times = np.unique(_buckets(part), return_inverse=True, return_counts=True)
        value = times * weights[own] / np.sqrt(((times * weights[own]) ** 2).sum())
        order = np.argsort(value)
        left_out = order[np.cumsum(value[order] ** 2) <= LEFT_OUT**2]
        rest[p] = np.sqrt((value[left_out] ** 2).sum())
        buckets[p, : len(part)], values[p, : len(part)] = own[place], (value / times)[place]
        indexed[p, : len(part)] = ~np.isin(place, left_out)
    places = np.flatnonzero(indexed)
    places = places[np.argsort(buckets.ravel()[places], kind="stable")]
    begins = np.searchsorted(buckets.ravel()[places], np.arange((1 << BUCKET_BITS) + 1))
    ids = table["item_id"].to_pylist()
    return Items([ids[k] for k in long], [words[k] for k in long], [set(answers[k].tolist()) for k in long], np.array([x for x, _ in parts], dtype=np.int64), buckets, values, rest, begins, places, space.project(buckets))


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for at, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    everything = (1 << len(item)) - 1
    state = everything
    for word in words.tolist():
        if found := state & places.get(word, 0):
            state = (state + found | state - found) & everything
    return len(item) - state.bit_count()


def _candidates(names: np.ndarray, items: Items, weights: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(first word, item, cosine) of the passages near an item, over words of many rows at once."""
    buckets = _buckets(names)
    weight = weights[buckets]
    energy = np.concatenate(([0.0], np.cumsum(weight.astype(np.float64) ** 2)))
    low = np.arange(0, len(names), STEP_WORDS)
    high = np.minimum(low + PASSAGE_WORDS, len(names))
    length = np.sqrt(energy[high] - energy[low])
    part, share = items.places // items.buckets.shape[1], items.values.ravel()[items.places]
    times = items.begins[buckets + 1] - items.begins[buckets]
    known, parts = np.flatnonzero(times), len(items.rest)
    count = max(CELLS // max(parts, 1), 1)
    for first in range(0, len(low) if parts else 0, count):
        # A passage is two steps, so the step behind the last one is read too.
        own = known[slice(*np.searchsorted(known, (first * STEP_WORDS, (first + count + 1) * STEP_WORDS)))]
        often = times[own]
        place = np.repeat(items.begins[buckets[own]] - np.cumsum(often) + often, often) + np.arange(often.sum())
        cell = np.repeat((own // STEP_WORDS - first) * parts, often) + part[place]
        steps = np.bincount(cell, np.repeat(weight[own], often) * share[place], (count + 1) * parts).reshape(-1, parts)
        here = length[first : first + count, None]
        near = np.flatnonzero((steps[:-1] + steps[1:])[: len(here)] >= (LEAST_COSINE - items.rest) * here)
        yield from _near_items(buckets, weight, low, length, first + near // parts, near % parts, items)


def _near_items(buckets: np.ndarray, weight: np.ndarray, low: np.ndarray, length: np.ndarray, passage: np.ndarray, part: np.ndarray, items: Items) -> Iterator[tuple[int, int, float]]:
    """The pairs of passages whose full cosine is high enough, once for each item."""
    best: dict[tuple[int, int], float] = {}
    for at in range(0, len(passage), 2000):
        here, there = passage[at : at + 2000], part[at : at + 2000]
        cosine = np.zeros(len(here))
        for k in range(PASSAGE_WORDS):
            word = np.minimum(low[here] + k, len(buckets) - 1)
            same = (items.buckets[there] == buckets[word][:, None]) & (low[here] + k < len(buckets))[:, None]
            cosine += (items.values[there] * same).sum(axis=1) * weight[word]
        cosine /= length[here]
        for k in np.flatnonzero(cosine >= LEAST_COSINE):
            pair = int(low[here[k]]), int(items.owner[there[k]])
            best[pair] = max(best.get(pair, 0.0), float(cosine[k]))
    for (first, item), cosine in best.items():
        yield first, item, cosine


def _latent_candidates(names: np.ndarray, items: Items, space: Space) -> Iterator[tuple[int, int, float]]:
    """(first word, item, cosine) of passages near an item's in the latent space, with half of its words around them."""
    buckets = _buckets(names)
    place = space.places[buckets]
    lookup = np.where(items.buckets < 0, 1 << LOOKUP_BITS, items.buckets & (1 << LOOKUP_BITS) - 1)
    least = PARAPHRASED * (items.buckets >= 0).sum(axis=1)
    steps = -(-len(names) // STEP_WORDS)
    for low in range(0, steps, 2000):
        count = min(2000, steps - low)
        own = np.full((count + 1) * STEP_WORDS, len(space.axes) - 1)
        part = place[low * STEP_WORDS : (low + count + 1) * STEP_WORDS]
        own[: len(part)] = part
        sums = space.axes[own].reshape(count + 1, STEP_WORDS, -1).sum(axis=1)
        latent = sums[:-1] + sums[1:]
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        cosine = latent @ items.latent.T
        passage, part = np.divmod(np.flatnonzero(cosine >= LATENT_COSINE), len(items.latent))
        # Words of the passage and of one step on either side.
        there = np.zeros((count + 3, (1 << LOOKUP_BITS) + 1), dtype=bool)
        around = np.arange(max(low - 1, 0) * STEP_WORDS, min((low + count + 2) * STEP_WORDS, len(names)))
        there[around // STEP_WORDS - low + 1, buckets[around] & (1 << LOOKUP_BITS) - 1] = True
        best: dict[tuple[int, int], float] = {}
        for at in range(0, len(passage), 20_000):
            here, other = passage[at : at + 20_000], part[at : at + 20_000]
            near = np.any([there[here[:, None] + k, lookup[other]] for k in range(4)], axis=0)
            for k in np.flatnonzero(near.sum(axis=1) >= least[other]):
                pair = int(low + here[k]) * STEP_WORDS, int(items.owner[other[k]])
                best[pair] = max(best.get(pair, 0.0), float(cosine[here[k], other[k]]))
        for (first, item), value in best.items():
            yield first, item, value


def item_matches(docs: DataFrame, items: Items, weights: np.ndarray, space: Space, id_col: str, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, weights, space))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, space = shared.value
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = tokens(piece, PUNCTUATION)
                found: dict[tuple[int, int], tuple[float, float]] = {}
                for first, item, cosine in chain(_candidates(words.hash, items, weights), _latent_candidates(words.hash, items, space)):
                    wanted = items.words[item]
                    rows = range(words.row[first], words.row[min(first + PASSAGE_WORDS, len(words.row)) - 1] + 1)
                    for row in rows:  # a passage may reach over the end of a text
                        if found.get((row, item), (0, 0))[1] == 1:
                            continue
                        low = max(first - len(wanted), words.bounds[row])
                        near = words.hash[low : min(first + PASSAGE_WORDS + len(wanted), words.bounds[row + 1])]
                        share = common_subsequence(wanted, near) / len(wanted)
                        answer = items.answers[item]
                        if share >= COPIED or share >= PARAPHRASED and len(answer.intersection(near.tolist())) >= ANSWERED * len(answer):
                            found[row, item] = max(found.get((row, item), (0, 0)), (cosine, share), key=lambda x: x[::-1])
                if found:
                    ids = batch.column(0).slice(piece.first, piece.rows).take(pa.array([row for row, _ in found]))
                    cosine, share = zip(*found.values(), strict=True)
                    yield pa.RecordBatch.from_arrays([ids, pa.array([items.ids[i] for _, i in found], pa.int64()), pa.array(cosine, pa.float64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "cosine", "common_share"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(match, "doc_id long, item_id long, cosine double, common_share double")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, cosine, common_share) for every benchmark item found in a document.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z. Items of
    fewer than LEAST_WORDS words, or without text, and documents without text match
    nothing. Repeated rows and items match each. Only the named columns are read, from the
    benchmark item_id and text."""
    weights, total = word_weights(docs, text_col)
    space = latent_space(docs, weights, total, text_col)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text IS NOT NULL")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        found.append(item_matches(docs, indexed_items(part, weights, space), weights, space, id_col, text_col))
    return reduce(DataFrame.unionByName, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, in which no benchmark item was found."""
    gone = contaminated(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col].cast("long") == gone["_gone"], "left_anti")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
