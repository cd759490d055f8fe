"""Encoding and decoding with merge-type SentencePiece vocabularies.

An agenda of adjacent symbol pairs, ordered by the score of the piece each would form and
then from left to right, is worked off until no pair forms a piece. Blanks become the mark
U+2581 at the head of words; as no piece has the mark behind another character, words do not
influence each other, and each worker remembers those it has met. The new words of every
Arrow batch are checked against the sentencepiece library in one call.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vocabularies import shared_file, tokenizer_file

MARK = "▁"
WORDS = regex.compile(f"{MARK}+[^{MARK}]*")
REMEMBERED_WORDS = 350_000
BATCH_CHARACTERS = 1_000_000
#: Longest word whose agenda is searched rather than kept as a heap.
SHORT_WORD = 40


def words_of(text: str) -> list[str]:
    """The words of a text that encode on their own, each without its first mark."""
    if not text:
        return []
    if "  " in text or MARK in text or text[0] == " ":
        return [x[1:] for x in WORDS.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


class PieceEncoder:
    """Ids by word for one vocabulary."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, library.id_to_piece(i)) for i in range(library.get_piece_size())]
        self.bytes = {int(x[3:5], 16): i for i, x in pieces if library.is_byte(i)}
        self.ids = {x: i for i, x in pieces if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        if len(self.bytes) != 256 or any(MARK in x.lstrip(MARK) for x in self.ids) or library.normalize(" ﬁ  x ") != f"{MARK * 2}ﬁ{MARK * 2}x{MARK}":
            raise ValueError("a vocabulary with byte fallback, the identity normaliser and marks at the head of pieces only is needed")
        by_score = sorted({library.get_score(i) for i in self.ids.values()}, reverse=True)
        place = {score: k for k, score in enumerate(by_score)}
        self.order = {x: place[library.get_score(i)] for x, i in self.ids.items()}
        self.never = len(by_score)
        #: By word without its first mark.
        self.words: dict[str, tuple[int, ...]] = {}
        #: Every id in decimal.
        self.decimals = [str(i) for i in range(len(pieces))]
        self.corrected = 0

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of one word with its leading marks."""
        symbols = self._long(word) if len(word) > SHORT_WORD else self._short(word)
        ids = self.ids
        return tuple(chain.from_iterable((ids[x],) if x in ids else (self.bytes[b] for b in x.encode()) for x in symbols))

    def _short(self, word: str) -> list[str]:
        """Merge with an agenda that has one entry a symbol, searched for its best; quick while it is short."""
        order, never = self.order, self.never
        symbols = list(word)
        agenda = [order.get(x, never) for x in map(str.__add__, symbols, symbols[1:])]
        agenda.append(never)
        while (best := min(agenda)) != never:
            i = agenda.index(best)
            joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i + 1 < len(symbols):
                agenda[i] = order.get(joined + symbols[i + 1], never)
            if i:
                agenda[i - 1] = order.get(symbols[i - 1] + joined, never)
        return symbols

    def _long(self, word: str) -> list[str]:
        """Merge with the agenda as a heap over a linked list, for words of any length."""
        order, symbols, n = self.order, list(word), len(word)
        # An agenda entry is place-by-score * n + position.
        agenda = [order[x] * n + i for i, x in enumerate(map(str.__add__, symbols, symbols[1:])) if x in order]
        heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while agenda:
            score, i = divmod(heappop(agenda), n)
            j = after[i]
            if j == n or not symbols[i] or order.get(joined := symbols[i] + symbols[j]) != score:
                continue
            symbols[i], symbols[j] = joined, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := order.get(joined + symbols[k])) is not None:
                    heappush(agenda, new * n + i)
            h = before[i]
            if h >= 0 and (new := order.get(symbols[h] + joined)) is not None:
                heappush(agenda, new * n + h)
        return [x for x in symbols if x]

    def learn(self, words: set[str]) -> None:
        """Encode new words and hold them against the library, whose ids count where they differ."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = [x for x in words if x not in self.words]
        for word, ids in zip(new, self.library.encode([x.replace(MARK, " ") for x in new], num_threads=1), strict=True):
            own = self.word(MARK + word)
            if word and own != (ids := tuple(ids)):
                self.corrected += 1
                own = ids
            self.words[word] = own

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text: number of ids with the end id, the ids as text, the text decoded from them."""
        end = self.library.eos_id()
        split = [words_of(x) for x in texts]
        self.learn(set(chain.from_iterable(split)))
        for words in split:
            ids = list(chain.from_iterable(map(self.words.__getitem__, words)))
            ids.append(end)
            yield len(ids), " ".join(map(self.decimals.__getitem__, ids)), self.library.decode(ids)


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """A worker's encoder, kept between tasks."""
    return PieceEncoder(model)


def encoded_and_decoded(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens, ids (decimal, one blank between) and decoded text.

    Ids equal those of the sentencepiece library, with the end id last and no begin id.
    NULL and empty texts give the end id alone and decode to ''. Repeated rows are encoded
    each, and only the two named columns are read."""
    model = shared_file(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            first = size = 0
            for last, text in enumerate(texts, 1):
                size += len(text)
                if size >= BATCH_CHARACTERS or last == len(texts):
                    n, ids, decoded = zip(*encoder.encode(texts[first:last]), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, last - first), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                        ["doc_id", "n_tokens", "ids", "decoded"],
                    )
                    first, size = last, 0

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids string, decoded string"
    )


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Digests of each document's ids and decoded text, by which stored encodings are verified."""
    return encoded_and_decoded(docs, model_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Id and round-trip digests of the documents table under the SentencePiece vocabulary."""
    return piece_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
