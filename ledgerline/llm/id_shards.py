"""Token ids in grammar-compressed shard files with random access.

Each shard replaces its most frequent adjacent id pairs by new symbols, again and again,
until hardly any pair repeats. It stores the remaining symbols, the two halves of every rule
and the number of ids that each rule expands to. From the running sum of those lengths a
reader finds the symbols that cover any range of ids and expands only them.

A pass replaces many pairs at once: where occurrences overlap, the more frequent pair takes
its place first and the others wait for the next pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.vocabularies import shared_file, tokenizer_file
from ledgerline.session import scratch_dir

SHARD_IDS = 1 << 19
#: A pair is frequent from so many occurrences on; passes end when one saves less than this share.
FREQUENT, LEAST_GAIN = 4, 0.05
SLOT_BITS = 18
REMEMBERED_WORDS = 1_200_000
SHARD_SCHEMA = (
    "part int, first_in_part long, n_ids long, base long, doc_ids binary, doc_lengths binary, "
    "rules binary, rule_lengths binary, symbols binary"
)
END_ID = 2


class Grammar(NamedTuple):
    """Symbols from `base` on stand for rules; rules[k] has the two halves of symbol base + k."""

    base: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs by rules, most frequent first, until passes gain little."""
    symbols = ids.astype(np.uint64)
    base = int(symbols.max(initial=0)) + 1
    rules: list[np.ndarray] = [np.zeros((0, 2), dtype=np.uint32)]
    known = 0
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        edges = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]))
        times = np.diff(edges)
        often = np.flatnonzero(times >= FREQUENT)
        often = often[np.argsort(-times[often], kind="stable")][: 1 << (SLOT_BITS - 1)]
        frequent = ordered[edges[often]]
        place = _slots(frequent)
        slots = np.full(1 << SLOT_BITS, len(frequent))
        slots[place[::-1]] = np.arange(len(frequent))[::-1]  # of two pairs with one slot the more frequent stays
        rank = slots[_slots(pairs)]
        rank[np.append(frequent, np.uint64(0))[rank] != pairs] = len(frequent)
        around = np.concatenate(([len(frequent)], rank, [len(frequent)]))
        taken = np.flatnonzero((rank < len(frequent)) & (rank < around[:-2]) & (rank <= around[2:]))
        uses = np.bincount(rank[taken], minlength=len(frequent))
        taken = taken[uses[rank[taken]] >= FREQUENT]
        if len(taken) < LEAST_GAIN * len(symbols):
            break
        used = np.flatnonzero(uses >= FREQUENT)
        number = np.zeros(len(frequent), dtype=np.uint64)
        number[used] = np.arange(len(used), dtype=np.uint64)
        symbols[taken] = number[rank[taken]] + np.uint64(base + known)
        keep = np.ones(len(symbols), dtype=bool)
        keep[taken + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([frequent[used] >> np.uint64(32), frequent[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        known += len(used)
    halves, lengths, done = np.concatenate(rules), np.ones(known, dtype=np.uint32), 0
    for part in rules:  # a pass only uses symbols of earlier passes
        lengths[done : done + len(part)] = _lengths(part, base, lengths).sum(axis=1)
        done += len(part)
    return Grammar(base, symbols.astype(np.uint32), halves, lengths)


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs ^ pairs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _lengths(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    found = np.ones(symbols.shape, dtype=np.int64)
    rule = symbols >= base
    found[rule] = lengths[symbols[rule] - base]
    return found


def expand(grammar: Grammar, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids first .. last - 1, reading only the symbols that cover them."""
    ends = np.cumsum(_lengths(grammar.symbols, grammar.base, grammar.lengths))
    last = int(ends[-1]) if last is None and len(ends) else last or 0
    low, high = np.searchsorted(ends, (first, max(last - 1, first)), side="right")
    symbols = grammar.symbols[low : high + 1]
    skipped = int(ends[low - 1]) if low else 0
    rule = symbols >= grammar.base
    needed, place = np.unique(symbols[rule], return_inverse=True)
    words = _unfold(needed, grammar)
    sizes = _lengths(needed, grammar.base, grammar.lengths)
    begins = np.cumsum(sizes) - sizes
    # Every symbol copies a run of the unfolded rules, or of the plain symbols put behind them.
    source = np.empty(len(symbols), dtype=np.int64)
    source[rule] = begins[place]
    source[~rule] = len(words) + np.arange(len(symbols) - int(rule.sum()))
    sizes = _lengths(symbols, grammar.base, grammar.lengths)
    shift = source - (np.cumsum(sizes) - sizes)
    ids = np.concatenate((words, symbols[~rule]))[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]
    return ids[first - skipped : last - skipped]


def _unfold(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Replace rules by their halves until only ids are left."""
    while (rule := symbols >= grammar.base).any():
        places = np.cumsum(1 + rule) - 1 - rule
        longer = np.empty(len(symbols) + int(rule.sum()), dtype=np.uint32)
        longer[places[~rule]] = symbols[~rule]
        halves = grammar.rules[symbols[rule] - grammar.base]
        longer[places[rule]], longer[places[rule] + 1] = halves[:, 0], halves[:, 1]
        symbols = longer
    return symbols


class WordIds(dict):
    """Ids by blank-separated part of a text, as little-endian 32-bit bytes, from the tokenizers library."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already take every core
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.library = Tokenizer.from_str(definition.decode())

    def of(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text with the end id."""
        split = [x.replace("\n", " ").split(" ") for x in texts]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        new = list(set().union(*split).difference(self))
        for word, found in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[word] = np.array(found.ids, dtype="<u4").tobytes()
        end = np.array([END_ID], dtype="<u4").tobytes()
        for words in split:
            yield np.frombuffer(b"".join([*map(self.__getitem__, words), end]), dtype="<u4")


@lru_cache(maxsize=1)
def word_ids(definition: bytes) -> WordIds:
    """A worker's ids by word, kept between tasks."""
    return WordIds(definition)


def _shard(part: int, first: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    everything = np.concatenate(ids)
    grammar = compress(everything)
    names = np.array([-1 if x is None else x for x in doc_ids], dtype="<i8")
    columns = [names, np.array([len(x) for x in ids], dtype="<i8"), grammar.rules, grammar.lengths, grammar.symbols]
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), *(pa.array([x], pa.int64()) for x in (first, len(everything), grammar.base)), *(pa.array([x.tobytes()], pa.binary()) for x in columns)],
        [x.split()[0] for x in SHARD_SCHEMA.split(", ")],
    )


def write_id_shards(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, in ascending id order, as grammar-compressed shards.

    The texts are range-partitioned by id; each task writes its documents as shards of about
    half a million ids. NULL and empty texts are written as the end id alone, rows that repeat an
    id one after the other, and rows without an id first, under the id -1. Only the two
    named columns are read. The folder is a Parquet table and must not exist yet."""
    definition = shared_file(docs.sparkSession, tokenizer_path)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_ids(definition.value), TaskContext.get().partitionId()
        doc_ids, ids, size, first = [], [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [x or "" for x in rows.column(1).to_pylist()]
                for doc_id, found in zip(rows.column(0).to_pylist(), tokenizer.of(texts), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(found)
                    size += len(found)
                    if size >= SHARD_IDS:
                        yield _shard(part, first, doc_ids, ids)
                        doc_ids, ids, size, first = [], [], 0, first + size
        if ids:
            yield _shard(part, first, doc_ids, ids)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_id_shards(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; start counts the ids of all documents before it.

    ids holds little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    starts = totals.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers = {k: np.frombuffer(row[k], dtype="<i8") for k in ("doc_ids", "doc_lengths")}
                words = {k: np.frombuffer(row[k], dtype="<u4") for k in ("rules", "rule_lengths", "symbols")}
                ids = expand(Grammar(row["base"], words["symbols"], words["rules"].reshape(-1, 2), words["rule_lengths"]))
                ends = np.cumsum(numbers["doc_lengths"])
                starts = ends - numbers["doc_lengths"]
                offsets = pa.py_buffer((np.append(starts, ends[-1]) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers["doc_ids"]), pa.array(starts + row["start"]), pa.array(numbers["doc_lengths"]),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = shards.join(starts, "part").withColumn("start", F.col("part_start") + F.col("first_in_part"))
    return placed.drop("part", "part_start", "first_in_part", "n_ids").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents table as id shards, read them back, and digest each document's ids."""
    path = scratch_dir(spark, "id-shards")
    write_id_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), path)
    return read_id_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
