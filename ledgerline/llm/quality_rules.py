"""Quality rules: word statistics and a learned verdict on each text.

The base rules reject short and repetitive texts. For the others, a logistic regression on
hashed word and character n-grams, trained on documents with a quality label, gives the
probability of good quality. It is calibrated on labelled documents kept out of the training
and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import BLANKS, CHARACTER, EXACT_CODES, LINE_BREAK, SCAN_BYTES, Piece, byte_set, mix64, pieces, shingles, tokens
from ledgerline.llm.text_features import GramFamilies, dense

#: Labelled documents that the model learns from, at most about this many.
TRAINING_ROWS = 2000
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Texts whose probability of good quality is lower are rejected.
LEAST_PROBABILITY = 0.1
SYMBOLS = byte_set(*((ord(x), ord(x)) for x in "#*$%&|<>"))
GRAMS = GramFamilies(characters=(1, 2, 3), words=(1, 2), buckets=2048, lower=False)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class QualityModel(NamedTuple):
    """Weights by feature, and the slope and intercept that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, piece: Piece) -> np.ndarray:
        return _logistic(GRAMS.scores(piece, self.weights[:, None])[:, 0] * self.slope + self.intercept)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression with both classes of equal weight, by accelerated gradient descent."""
    share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    size = 4 / np.einsum("ij,ij->i", x, x).max(initial=1)
    weights = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    bias = bias_ahead = 0.0
    for step in range(steps):
        error = (share * (_logistic(x @ ahead + bias_ahead) - y)).astype(x.dtype)  # keeps the product from copying x
        new, new_bias = (ahead - size * (x.T @ error + penalty * ahead)).astype(x.dtype), bias_ahead - size * float(error.sum())
        pace = step / (step + 3)
        ahead, bias_ahead = (new + pace * (new - weights)).astype(x.dtype), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from about `rows` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored. Without documents of both labels the model is
    indifferent: every text gets the probability 0.5."""
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label"))
    share = min(1.0, rows / max(known.count(), 1))
    sample = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["_id"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = zip(*GRAMS.vectors(batch.column(2)), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["id", "label", "names", "shares"])

    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("text"))
    table = texts.join(F.broadcast(sample), "_id").select("_id", "_label", "text").mapInArrow(features, "id long, label int, names array<int>, shares array<float>").toArrow()
    order = np.argsort(mix64(table.column("id").to_numpy().astype(np.uint64)), kind="stable")
    y = table.column("label").to_numpy()[order]
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(GRAMS.size, dtype=np.float32), 1.0, 0.0)
    vectors = [(names.values.to_numpy(), shares.values.to_numpy()) for names, shares in ((table["names"][int(i)], table["shares"][int(i)]) for i in order)]
    x = dense(vectors, GRAMS.size)
    held = np.arange(len(y)) % 5 == 0
    weights, _ = _fit(x[~held], y[~held], 1e-5, 400)
    score = (x[held] @ weights)[:, None]
    middle, width = score.mean(), max(float(score.std()), 1e-9)
    slope, intercept = _fit((score - middle) / width, y[held], 1e-3, 400)
    return QualityModel(weights.astype(np.float32), float(slope[0] / width), float(intercept - slope[0] * middle / width))


def _repeated(names: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each name, its place among equal names of its row, and how many there are."""
    key = mix64(names + mix64(row.astype(np.uint64) + np.uint64(1)))
    _, first, place, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return np.stack([first[place] != np.arange(len(key)), times[place] > 1])


def word_statistics(piece: Piece) -> np.ndarray:
    """Rows x COUNTS. Lines and word windows are compared by 64-bit hashes."""
    words = tokens(piece, codes=EXACT_CODES)
    lines = tokens(piece, LINE_BREAK, EXACT_CODES)
    worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    row = lines.row[worded]
    later, _ = _repeated(lines.hash[worded], row)
    windows, first = shingles(words, 3)
    _, twice = _repeated(windows, words.row[first])
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(3):
        covered[first[twice] + k] = True
    return np.stack([
        np.diff(words.bounds), piece.count(CHARACTER, ~BLANKS[piece.data]), piece.count(SYMBOLS),
        np.bincount(row[later], minlength=piece.rows), np.bincount(words.row[covered], minlength=piece.rows),
    ], axis=1)


def judge(piece: Piece, model: QualityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, failure of the base rules, probability of good quality and final verdict per row."""
    counts = word_statistics(piece)
    n_words, n_repeated = counts[:, 0], counts[:, 4]
    failed = (n_words < LEAST_WORDS) | (100 * n_repeated > MOST_REPEATED_PERCENT * n_words)
    probability = model.probability(piece)
    return counts, failed, probability, ~failed & (probability >= LEAST_PROBABILITY)


def quality_verdicts(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, the word statistics, base_failed, probability and kept.

    NULL, empty and blank texts have no words and fail the base rules. Repeated rows are
    judged alike, and only the two named columns are read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1), SCAN_BYTES):
                counts, failed, probability, kept = judge(piece, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.rows), *(pa.array(x, pa.int64()) for x in counts.T), pa.array(failed), pa.array(probability), pa.array(kept)],
                    ["doc_id", *COUNTS, "base_failed", "probability", "kept"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"doc_id long, {', '.join(f'{x} long' for x in COUNTS)}, base_failed boolean, probability double, kept boolean"
    )


def good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns; nothing is shuffled."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(place), SCAN_BYTES):
                yield batch.slice(piece.first, piece.rows).filter(pa.array(judge(piece, shared.value)[3]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts on the documents table by a model of its labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_verdicts(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
