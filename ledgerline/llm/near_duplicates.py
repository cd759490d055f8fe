"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

1. Every text becomes its set of word shingles, a MinHash signature cut into bands, and an
   odd sketch: the signature's samples folded into a bitmap of parities. The share of bits
   in which two such bitmaps differ estimates high similarities closely.
2. Texts with equal sets form one class; only its smallest id goes on.
3. Within each band bucket the sketches of all pairs are compared by XOR and population
   count. A spanning forest of the likely pairs, not the pairs themselves, leaves the task.
4. The trees give candidate groups. Each group's full shingle sets are intersected as one
   matrix product, and pairs at or above the threshold are the links.

Buckets and groups of any size are dealt out as pairs of blocks of bounded size, so that no
task holds a whole large group and every pair of its members still meets in some task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import mix64, pieces, shingles, tokens
from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import stored

BANDS, BAND_ROWS = 24, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 256
#: Estimates this far below the threshold are still confirmed: 4.5 standard errors of SAMPLES draws.
MARGIN = 0.18
SKETCH_BLOCK, SET_BLOCK = 4096, 1024
FEATURE_CHUNK = 4096

_SEEDS = mix64(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_TIMES = (_SEEDS[:SAMPLES].astype(np.uint32) | np.uint32(1))[:, None]
_PLUS = _SEEDS[SAMPLES:].astype(np.uint32)[:, None]
_SAMPLE_CODES = _SEEDS[:SAMPLES]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every row; a row of fewer words is one shingle, without words none."""
    for piece in pieces(column):
        words = tokens(piece)
        names, first = shingles(words, width)
        cuts = np.searchsorted(first, words.bounds)
        for row in range(piece.rows):
            found = names[cuts[row] : cuts[row + 1]]
            if not len(found) and words.bounds[row] < words.bounds[row + 1]:
                short = words.hash[words.bounds[row] : words.bounds[row + 1]]
                found = mix64(np.bitwise_xor.reduce(short * mix64(np.arange(1, len(short) + 1, dtype=np.uint64)), keepdims=True))
            yield np.unique(found)


def min_hashes(names: np.ndarray) -> np.ndarray:
    """The smallest value of each of SAMPLES hash functions over a non-empty set."""
    low = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(names), 4096):
        low = np.minimum(low, (names[at : at + 4096].astype(np.uint32) * _TIMES + _PLUS).min(axis=1))
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of samples that fall on each of SKETCH_BITS places."""
    places = mix64(samples.astype(np.uint64) + _SAMPLE_CODES) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1)


def parity_limit(similarity: float) -> int:
    """Differing sketch bits that two sets of this similarity have on average."""
    changed = 2 * SAMPLES * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** changed)) + 1


def signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """One row per document: set size, two set fingerprints, band keys and odd sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, prints, bands, sketches = [], [], [], []
            for names in shingle_sets(batch.column(1), width):
                size.append(len(names))
                prints.append((names.sum(dtype=np.uint64), mix64(names).sum(dtype=np.uint64)))
                if len(names):
                    samples = min_hashes(names)
                    keys = samples.reshape(BANDS, BAND_ROWS).astype(np.uint64)
                    name = _SEEDS[:BANDS].copy()
                    for k in range(BAND_ROWS):
                        name = mix64(name + keys[:, k])
                    bands.append(name.view(np.int64))
                    sketches.append(odd_sketch(samples).tobytes())
                else:
                    bands.append(None)
                    sketches.append(None)
            prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
    )


def dealt_in_blocks(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Rows that share their key with another row, dealt to tasks by key; keys with more than `block` rows as every pair of their blocks."""
    shared = (
        rows.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
        .select(key, F.ceil(F.col("_rows") / block).cast("int").alias("_blocks"))
    )
    own, other = F.pmod(F.xxhash64(member), "_blocks").cast("int"), F.col("_other")
    return (
        rows.join(shared, key)
        .select(*rows.columns, own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
        .select(*rows.columns, F.xxhash64(key, F.least("_own", other), F.greatest("_own", other)).alias("_deal"))
        .repartition("_deal").sortWithinPartitions("_deal")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that end where the (sorted) key changes."""
    rest: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (rest and rest[-1].column(key)[-1].as_py() != keys[0]):
            if cut:
                rest.append(table.slice(0, cut))
            yield pa.concat_tables(rest).combine_chunks()
            rest = []
        rest.append(table.slice(cut))
    if rest:
        yield pa.concat_tables(rest).combine_chunks()


class Forest:
    """Disjoint sets over 0 .. n - 1, joined many pairs at a time."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, of: np.ndarray) -> np.ndarray:
        at = self.parent[of]
        while not np.array_equal(up := self.parent[at], at):
            at = up
        return at

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.roots(a), self.roots(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            self.parent[np.maximum(ra, rb)] = np.minimum(ra, rb)

    def links(self, names: np.ndarray) -> pa.RecordBatch:
        """One link from each member to the first of its set."""
        root = self.roots(np.arange(len(self.parent)))
        member = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(names[root[member]]), pa.array(names[member])], ["a", "b"])


def _likely(limit: int) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_deal"):
            group, n = table.column("_deal").to_numpy(), table.num_rows
            bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(n, -1)
            forest, at, step = Forest(n), np.arange(n), 1
            while len(at := at[at + step < n]) and len(at := at[group[at] == group[at + step]]):
                near = at[np.bitwise_count(bits[at] ^ bits[at + step]).sum(axis=1) <= limit]
                forest.join(near, near + step)
                step += 1
            yield forest.links(table.column("doc_id").to_numpy())

    return link


def _confirmed(width: int, percent: int) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_deal"):
            group = table.column("_deal").to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
            sets = shingle_sets(table.column("text"), width)
            forest = Forest(len(group))
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                own = [next(sets) for _ in range(high - low)]
                a, b = similar_pairs(own, percent)
                forest.join(a + low, b + low)
            yield forest.links(table.column("doc_id").to_numpy())

    return link


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with 100 * |intersection| >= percent * |union|, by exact counts."""
    size = np.array([len(x) for x in sets])
    member = np.repeat(np.arange(len(sets)), size)
    _, name, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    member, name = member[shared[name]], column[name[shared[name]]]
    order = np.argsort(name, kind="stable")
    member, name = member[order], name[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for first in range(0, int(shared.sum()), FEATURE_CHUNK):
        low, high = np.searchsorted(name, (first, first + FEATURE_CHUNK))
        part = np.zeros((len(sets), min(FEATURE_CHUNK, int(shared.sum()) - first)), dtype=np.float32)
        part[member[low:high], name[low:high] - first] = 1
        common += (part @ part.T).astype(np.int64)
    near = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    return np.nonzero(np.triu(near, 1))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest linked id), kept (it is that id).

    Words are runs without ASCII blanks, A-Z read as a-z; two documents are linked when
    their sets of `width`-word shingles have a similarity of at least `percent` per cent,
    and components follow links transitively. A text of fewer words is one shingle. NULL,
    empty and blank texts have no shingle and stay alone. Rows that repeat an id are the same
    document and each get its result; rows without an id are returned with a NULL component
    and are never dropped in favour of another. Only the two named columns are read, so
    others may have any name."""
    signed = stored(signatures(docs, id_col, text_col, width), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "classes",
    )
    buckets = classes.select(F.col("first_id").alias("doc_id"), "sketch", F.explode("bands").alias("bucket"))
    likely = dealt_in_blocks(buckets, "bucket", "doc_id", SKETCH_BLOCK).drop("bucket").mapInArrow(
        _likely(parity_limit(percent / 100 - MARGIN)), "a long, b long"
    )
    groups = connected_components(likely, "a", "b").withColumnsRenamed({"node": "doc_id", "component": "group"})
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The candidates are a share of all documents, so they are merged with the texts, never broadcast.
    members = stored(texts.join(groups.hint("merge"), "doc_id"), "candidates")
    links = dealt_in_blocks(members, "group", "doc_id", SET_BLOCK).drop("group").mapInArrow(_confirmed(width, percent), "a long, b long")
    linked = connected_components(links, "a", "b")
    named = (
        classes.select(*same, "first_id").join(linked, F.col("first_id") == F.col("node"), "left")
        .select(*same, F.coalesce("component", "first_id").alias("component_id"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, that are the first of their near-duplicate component."""
    spare = near_duplicates(docs, id_col, text_col, width=width, percent=percent).filter(~F.col("kept"))
    gone = spare.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone.hint("merge"), docs[id_col].cast("long") == gone["_gone"], "left_anti")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4)
