"""Exact copies of texts, found without shuffling the texts that occur once.

A first pass marks the hash of every text in a Bloom filter that also remembers which bits
were set more than once. A second pass looks every hash up: one with a bit that only a single
text has set cannot be repeated, and its row goes straight to the result. Only the remaining
rows, a few in a hundred besides the true copies, are shuffled and compared by digest.

The filter has 16 bits a row. It is cut into blocks by hash, and as many blocks as a broadcast
may hold are worked off at a time, each time with the rows that belong to them. So the
filter works alike at every size, and no row is read more often in a larger table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.operators.enrich import lookup_join
from ledgerline.session import scratch_dir

#: What texts may differ in and still be equal: blanks, tabs, line and page breaks of ASCII.
IGNORED = r"[\x20\x09-\x0D]+"
BLOCK_BITS = 1 << 20
ROWS_PER_BLOCK = BLOCK_BITS // 16
#: 512 blocks are a broadcast of 64 MB.
BLOCKS_AT_A_TIME = 512
HASHES_AT_A_TIME = 1 << 20


def text_digest(text: str) -> Column:
    """SHA-256 of a text without the characters that do not count; NULL reads as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), IGNORED, ""), 256)


def repeated_bits(keys: DataFrame) -> DataFrame:
    """(block, words): the bits of each block that several hashes have set, 64 to a word.

    keys has the columns block and hash. Tasks send the places of the bits they set, each
    once, so a hash that fills a third of the table costs no more than any other."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, hashes, size = [], [], 0
        for batch in batches:
            blocks.append(batch.column(0).to_numpy(zero_copy_only=False))
            hashes.append(batch.column(1).to_numpy(zero_copy_only=False))
            size += batch.num_rows
            if size >= HASHES_AT_A_TIME:
                yield _marked(np.concatenate(blocks), np.concatenate(hashes))
                blocks, hashes, size = [], [], 0
        if size:
            yield _marked(np.concatenate(blocks), np.concatenate(hashes))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, again = None, np.zeros(0, bool), np.zeros(0, bool)
        for batch in batches:
            for block, seen, repeated in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if block != current:
                    if current is not None:
                        yield _packed(current, again)
                    current, once, again = block, np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
                places = np.frombuffer(seen, np.uint32)
                again[places[once[places]]] = True
                again[np.frombuffer(repeated, np.uint32)] = True
                once[places] = True
        if current is not None:
            yield _packed(current, again)

    marked = keys.select("block", "hash").mapInArrow(mark, "block int, seen binary, repeated binary")
    return marked.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, words array<bigint>")


def _marked(blocks: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Per block, the places set by these hashes and those set more than once."""
    places = [blocks.astype(np.int64) * BLOCK_BITS + x for x in (hashes & (BLOCK_BITS - 1), (hashes >> 20) & (BLOCK_BITS - 1))]
    place, times = np.unique(np.concatenate(places), return_counts=True)
    block, first = np.unique(place // BLOCK_BITS, return_index=True)
    bits = (place % BLOCK_BITS).astype(np.uint32)
    parts = list(zip(np.split(bits, first[1:]), np.split(times, first[1:]), strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int32()), pa.array([x.tobytes() for x, _ in parts], pa.binary()), pa.array([x[n > 1].tobytes() for x, n in parts], pa.binary())],
        ["block", "seen", "repeated"],
    )


def _packed(block: int, bits: np.ndarray) -> pa.RecordBatch:
    words = np.packbits(bits, bitorder="little").view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([words], pa.list_(pa.int64()))], ["block", "words"])


def _is_set(place: Column) -> Column:
    return F.getbit(F.col("words")[F.shiftright(place, 6).cast("int")], place.bitwiseAND(63).cast("int")) == 1


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rows_per_block: int = ROWS_PER_BLOCK, blocks_at_a_time: int = BLOCKS_AT_A_TIME) -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they differ in blanks, tabs and line breaks only. Of equal texts the
    one with the most characters stays, then the one with the smallest id; keep_id names it.
    NULL texts equal empty ones. Rows alike in id and text share a verdict, and a row without
    an id stays only if no equal text has one. Only the two named columns are read."""
    spark = docs.sparkSession
    blocks = -(-docs.count() // rows_per_block) or 1
    keys = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"), text_digest(text_col).alias("text_sha256")
    ).withColumn("hash", F.xxhash64("text_sha256"))
    keys = keys.withColumn("block", (F.shiftrightunsigned("hash", 40) % blocks).cast("int"))
    path, judged = scratch_dir(spark, "text-keys"), scratch_dir(spark, "judged-texts")
    keys.withColumn("turn", F.floor(F.col("block") / blocks_at_a_time).cast("int")).write.partitionBy("turn").parquet(path)
    keys = spark.read.schema("doc_id long, n_chars int, text_sha256 string, hash long, block int, turn int").parquet(path)
    low, high = F.col("hash").bitwiseAND(BLOCK_BITS - 1), F.shiftright("hash", 20).bitwiseAND(BLOCK_BITS - 1)
    for turn in range(-(-blocks // blocks_at_a_time)):
        mine = keys.filter(F.col("turn") == turn)
        bits = stored(repeated_bits(mine), "repeated-bits")
        found = mine.join(F.broadcast(bits), "block", "left").select(
            "doc_id", "n_chars", "text_sha256", F.coalesce(_is_set(low) & _is_set(high), F.lit(False)).alias("maybe")
        )
        found.write.mode("append").partitionBy("maybe").parquet(judged)
    rows = spark.read.schema("doc_id long, n_chars int, text_sha256 string, maybe boolean").parquet(judged)
    single = rows.filter("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.unionByName(_compared(rows.filter("maybe")))


def _compared(rows: DataFrame) -> DataFrame:
    """The verdicts of rows whose text may be repeated, compared by digest."""
    order = F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("nameless"), "doc_id")
    groups = stored(rows.groupBy(F.col("text_sha256").alias("group")).agg(F.min(order).alias("best"), F.count("*").alias("group_size")), "equal-texts")
    best = groups.select("group", "group_size", F.col("best.doc_id").alias("keep_id"), (-F.col("best.chars")).alias("most_chars"))
    return lookup_join(rows, best, "text_sha256", "group").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("most_chars"))).alias("kept"), "text_sha256"
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the rows that have a better copy, all columns as they are."""
    dropped = exact_copies(docs, id_col, text_col).filter("NOT kept").select(F.col("doc_id").alias("_dropped_id"), F.col("text_sha256").alias("_dropped_text")).distinct()
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_dropped_id")) & (text_digest(text_col) == F.col("_dropped_text"))
    return docs.join(dropped, same, "left_anti")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies within the documents table."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
