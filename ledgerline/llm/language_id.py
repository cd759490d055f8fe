"""Language identification in two steps: first the family, then the language within it.

Closely related languages share most of their character patterns, so a single classifier
spends its weights on telling families apart. Here a linear support vector machine per
family finds the family, and one machine for every two languages of a family decides
between just those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import Piece, mix64, pieces
from ledgerline.llm.text_features import GramFamilies, dense

#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: Documents that the machines learn from, at most about this many, shared evenly by the languages.
TRAINING_ROWS = 2000
UNKNOWN = "und"
GRAMS = GramFamilies(characters=(1, 2, 3), words=(1,), buckets=2048, lower=True)


class LanguageModel(NamedTuple):
    """Weight columns of the family machines come first, then those of the language pairs."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray


def _machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 150) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss and balanced classes; y is 1 or -1."""
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    size = np.float32(1 / (2 * np.einsum("ij,ij->i", x, x).max() + 2))
    weights, ahead, bias, bias_ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 0.0, 0.0
    for step in range(steps):
        slack = (2 * share * y * np.maximum(0, 1 - y * (x @ ahead + bias_ahead))).astype(np.float32)  # keeps the product from copying x
        new, new_bias = ahead + size * (x.T @ slack - np.float32(penalty) * ahead), bias_ahead + float(size * slack.sum())
        pace = np.float32(step / (step + 3))
        ahead, bias_ahead = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about `rows` documents with a language, chosen by a hash of their id.

    Rows without text or language are ignored. With a single language that one is always
    predicted, with none always `und`."""
    known = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")).filter("_text IS NOT NULL AND _lang IS NOT NULL AND _id IS NOT NULL")
    counts = {r["_lang"]: r["count"] for r in known.groupBy("_lang").count().collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(next((f for f, langs in FAMILIES.items() if lang in langs), lang), []).append(lang)
    if len(counts) < 2:
        return LanguageModel(families, [], np.zeros((GRAMS.size, 0), np.float32), np.zeros(0))
    share = F.lit(0)
    for lang, count in counts.items():
        share = F.when(F.col("_lang") == lang, int(1_000_000 * min(1.0, rows / len(counts) / count))).otherwise(share)
    sample = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = zip(*GRAMS.vectors(batch.column(1)), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(names, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["id", "lang", "names", "shares"])

    table = sample.mapInArrow(features, "id long, lang string, names array<int>, shares array<float>").toArrow()
    order = np.argsort(mix64(table.column("id").to_numpy().astype(np.uint64)), kind="stable")
    langs = np.array(table.column("lang").to_pylist(), dtype=object)[order]
    x = dense([(table["names"][int(i)].values.to_numpy(), table["shares"][int(i)].values.to_numpy()) for i in order], GRAMS.size)
    x *= 8  # brings margins of typical texts near one
    family = np.array([next(f for f, own in families.items() if lang in own) for lang in langs], dtype=object)
    machines = [_machine(x, np.where(family == f, 1, -1)) if 0 < (family == f).sum() < len(langs) else (np.zeros(GRAMS.size), 0.0) for f in families]
    pairs = [pair for own in families.values() for pair in combinations(own, 2)]
    for a, b in pairs:
        two = (langs == a) | (langs == b)
        machines.append(_machine(x[two], np.where(langs[two] == a, 1, -1)) if len(set(langs[two])) == 2 else (np.zeros(GRAMS.size), 0.0))
    return LanguageModel(families, pairs, np.stack([8 * w for w, _ in machines], axis=1).astype(np.float32), np.array([b for _, b in machines]))


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(3 * margin, -40, 40)))


def predict(piece: Piece, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each row: the family's share times the language's within it."""
    names = [lang for own in model.families.values() for lang in own]
    if len(names) < 2:
        return np.array([*(names or [UNKNOWN])] * piece.rows, dtype=object), np.full(piece.rows, float(len(names)))
    margins = GRAMS.scores(piece, model.weights) + model.biases
    families = _chance(margins[:, : len(model.families)])
    families /= families.sum(axis=1, keepdims=True)
    scores = np.zeros((piece.rows, len(names)))
    at = 0
    for k, own in enumerate(model.families.values()):
        votes = np.zeros((piece.rows, len(own)))
        for pair, (a, b) in enumerate(model.pairs):
            if a in own:
                for_a = _chance(margins[:, len(model.families) + pair])
                votes[:, own.index(a)] += for_a
                votes[:, own.index(b)] += 1 - for_a
        within = votes / votes.sum(axis=1, keepdims=True) if len(own) > 1 else np.ones((piece.rows, 1))
        chosen = families.argmax(axis=1) == k  # languages of other families are out of the running
        scores[:, at : at + len(own)] = np.where(chosen[:, None], families[:, k : k + 1] * within, 0)
        at += len(own)
    return np.array(names, dtype=object)[scores.argmax(axis=1)], np.clip(scores.max(axis=1), 0, 1)


def languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, lang_pred and score (0 to 1).

    NULL texts and texts without a letter are `und` with score 0. Repeated rows get the same
    answer, and only the two named columns are read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False)
            for piece in pieces(batch.column(1)):
                lang, score = predict(piece, shared.value)
                has_letter = lettered.slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.rows), pc.if_else(has_letter, pa.array(lang, pa.string()), UNKNOWN), pc.if_else(has_letter, pa.array(score), 0.0)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(classify, "doc_id long, lang_pred string, score double")


def _fold(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their id, is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, by machines that learnt from three quarters of the table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_languages(docs.filter(~_fold(F.col("doc_id"))))
    return languages(docs, model).select("doc_id", _fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
