"""Token counts of byte-level BPE vocabularies, without producing tokens.

Every word starts as its bytes. A heap gives the adjacent pair of lowest rank again and
again, and a linked list of the remaining symbols takes the merge. The count is the number
of bytes less the number of merges, so no identifier is ever emitted. Words repeat, so each
Python worker remembers the counts of short ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vocabularies import shared_file, tokenizer_file

#: How byte-level vocabularies cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 48
TOKEN_LIMIT = 512


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(hidden)) for b in range(0x100)]


class MergeCounter(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, definition: bytes):
        super().__init__()
        model = json.loads(definition)
        vocabulary = model["model"]["vocab"]
        self.special = [x["content"] for x in model["added_tokens"]]
        self.first = [vocabulary[x] for x in byte_letters()]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])

    def __missing__(self, word: str) -> int:
        count = self.count(word.encode())
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, word: bytes) -> int:
        """Symbols left of one word after all merges."""
        first, ranks, merged = self.first, self.ranks, self.merged
        symbols = [first[b] for b in word]
        n = left = len(symbols)
        # A heap entry is rank * n + place: lower ranks first, then places further left.
        heap = [ranks[pair] * n + i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            if j == n or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j] = merged[rank], -1
            left -= 1
            k = after[i] = after[j]
            after[j] = n
            if k < n:
                before[k] = i
                if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, new * n + i)
            h = before[i]
            if h >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, new * n + h)
        return left

    def tokens(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token and ends a word."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.tokens, parts))
        return sum(map(self.__getitem__, WORDS.findall(text)))


@lru_cache(maxsize=2)
def merge_counter(definition: bytes) -> MergeCounter:
    """A worker's counter, kept between tasks."""
    return MergeCounter(definition)


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8) and n_tokens under a byte-level BPE tokenizer file.

    Equals what the tokenizers library gives without added special tokens, truncation or
    padding. NULL and empty texts have none of either. Repeated rows are counted each, and
    only the two named columns are read."""
    definition = shared_file(docs.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(definition.value)
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            n_tokens = pa.array((counter.tokens(x.as_py()) for x in text), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(text).cast(pa.int64()), n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the documents table, and whether each is over the context limit."""
    counts = token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
