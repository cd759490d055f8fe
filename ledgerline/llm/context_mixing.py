"""Log-probabilities of texts from an online logistic mix of hashed-context bit predictors.

A text is a sequence of lower-cased words and one end mark. A word is spelled letter by
letter with a closing blank, every letter in five bits and every other byte in ten.
For every bit, predictors look up how often it was 0 or 1 in the training texts after their
context: the last letters of the word, all of it so far, and all of it together with the one
or two words before. Their log-odds are summed with weights that depend on how many of the
contexts are known. The weights are learnt online by every task from all of its training
texts, each piece of text being predicted from those before it, and are then averaged.

A word's probability is a mix of its spelling and its share among all training words.
While a text is read, it is refined by the text itself: it moves towards the word's frequency
so far, as in a Dirichlet process. At each step the probabilities of all possible words and of
the end add up to one, so that the score is the log-probability of the whole text.

Counts of bits and words come from all training texts by one aggregation. The bit counts are
hashed to a table of fixed size. The word counts grow with the corpus, so only those of the
most frequent words are broadcast; all other words are joined with them. As the weights are
averages over tasks, scores may differ slightly if the training texts are split differently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import SCAN_BYTES, Piece, Tokens, mix64, pieces, tokens
from ledgerline.llm.storage import stored

PREDICTORS = 5
SLOT_BITS = 18
#: Slots of one predictor; the 32 slots of a context begin at its hash.
TABLE = (1 << SLOT_BITS) + 32
SLOTS = PREDICTORS * TABLE
#: Word counts broadcast to score common words without a join.
FREQUENT_WORDS = 100_000
#: Letters that are predicted at once, with the same weights.
SECTION_LETTERS = 16_384
#: Sections whose bits are counted together.
SECTIONS_COUNTED = 16
LEARNING_RATE, FIRST_WEIGHT = 0.1, 0.35
#: Bits are never predicted with more certainty than this, in natural log-odds.
LARGEST_ODDS = 15
#: Weights are summed over tasks as whole numbers of this fraction.
WEIGHT_UNIT = 1e-6
#: Share of the word counts in a word's probability; the rest is its spelling's.
KNOWN_SHARE = 0.7
#: Weight of the model against the text's own words, in words.
CONCENTRATION = 200.0

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_CLOSE, _END = 0x20, 0x0A
#: Kinds of counted lines.
_WORDS, _BITS, _WEIGHTS = range(3)
#: The end mark among word hashes.
END_WORD = np.uint64(0x5851F42D4C957F2D)
#: Bytes with a symbol of their own. Others are one of the last eight symbols, for the upper
#: three bits, and then the symbol of their lower five bits.
LETTERS = b" abcdefghijklmnoprstuvwy"
SYMBOL = (np.arange(256) >> 5) + len(LETTERS)
SYMBOL[list(LETTERS)] = np.arange(len(LETTERS))
BITS = np.arange(32)[:, None] >> np.arange(4, -1, -1) & 1
#: For each bit of a symbol, the number of the bits before it: 1, then 2 or 3, then 4 to 7, and so on.
NODE = (np.arange(32)[:, None] | 32) >> np.arange(5, 0, -1)
ROOT = 1
_SIGN = (1 - 2 * BITS).astype(np.float32)


class Mixer(NamedTuple):
    """Log-odds per slot (0: nothing known), and weights: predictors x number of known contexts."""

    odds: np.ndarray
    weights: np.ndarray


class Units(NamedTuple):
    """Words and end marks in reading order: row, first byte, letters with the closing one, hash."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    name: np.ndarray


class Section(NamedTuple):
    """Symbols of consecutive units: the unit of each (from 0), the symbol, and where its counts begin, by predictor."""

    part: slice
    unit: np.ndarray
    symbol: np.ndarray
    first: np.ndarray


def units(piece: Piece, words: Tokens) -> Units:
    """The words of all rows, each row followed by its end mark."""
    row = np.repeat(np.arange(piece.rows), np.diff(words.bounds) + 1)
    at = np.arange(len(words.row)) + words.row
    start, size, name = np.zeros(len(row), np.int64), np.ones(len(row), np.int64), np.full(len(row), END_WORD)
    start[at], size[at], name[at] = words.start, words.end - words.start + 1, words.hash
    return Units(row, start, size, name)


def sections(piece: Piece, read: Units) -> Iterator[Section]:
    """The symbols of all units, in runs of about SECTION_LETTERS letters."""
    before = np.concatenate(([END_WORD], read.name[:-1]))
    second = np.where(before == END_WORD, END_WORD, np.concatenate(([END_WORD], before[:-1])))
    past = np.stack([mix64(before), mix64(before * _STEP + second)])
    data = piece.data if len(piece.data) else np.zeros(1, np.uint8)
    ends = np.cumsum(read.size)
    low = 0
    while low < len(ends):
        high = max(int(np.searchsorted(ends, ends[low] - read.size[low] + SECTION_LETTERS, side="right")), low + 1)
        part, size = slice(low, high), read.size[low:high]
        last = np.cumsum(size) - 1
        unit = np.repeat(np.arange(high - low), size)
        at = np.arange(len(unit)) - (last - size + 1)[unit]
        letters = data[np.minimum(read.start[part][unit] + at, len(data) - 1)]
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
        letters[last] = np.where(read.name[part] == END_WORD, _END, _CLOSE)
        symbol = SYMBOL[letters]
        size = 1 + (symbol >= len(LETTERS))
        ends_at = np.cumsum(size)
        symbol, unit = np.repeat(symbol, size), np.repeat(unit, size)
        symbol[ends_at[size == 2] - 1] = letters[size == 2] & 31
        at = np.arange(len(unit)) - np.concatenate(([0], ends_at[last[:-1]]))[unit]
        yield Section(part, unit, symbol, _first_slots(symbol, at, past[:, part][:, unit]))
        low = high


def _first_slots(symbol: np.ndarray, at: np.ndarray, past: np.ndarray) -> np.ndarray:
    """Predictors x symbols: where the counts begin that belong to what a predictor sees before a symbol."""
    value = symbol.astype(np.uint64) + _U(1)
    last = np.zeros((3, len(symbol)), np.uint64)
    for k in range(3):
        last[k, k + 1 :] = np.where(at[k + 1 :] > k, value[: -k - 1], _U(0)) << _U(6 * k)
    code = mix64(value + at.astype(np.uint64) * _STEP)
    sums = np.cumsum(code, dtype=np.uint64) - code
    so_far = sums - sums[np.arange(len(at)) - at]
    two = last[0] + last[1]
    seen = mix64(np.stack([two, two + last[2] + _U(1 << 20), so_far, so_far + past[0], so_far + past[1]]))
    return (seen >> _U(64 - SLOT_BITS)).view(np.int64) + np.arange(PREDICTORS)[:, None] * TABLE


def _mixed(mixer: Mixer, section: Section) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The predictors' log-odds of each bit, how many contexts of each symbol are known, and the weighted sum."""
    node = NODE[section.symbol]
    odds = [mixer.odds.take(first[:, None] + node) for first in section.first]
    known = np.count_nonzero(mixer.odds[section.first + ROOT], axis=0)
    total = np.zeros(node.shape, np.float32)
    for x, weights in zip(odds, mixer.weights, strict=True):
        total += x * weights[known][:, None]
    return odds, known, np.clip(total, -LARGEST_ODDS, LARGEST_ODDS)


def unit_costs(piece: Piece, read: Units, mixer: Mixer) -> np.ndarray:
    """Natural log-probability of each unit's spelling after the words before it."""
    cost = np.zeros(len(read.row))
    for section in sections(piece, read):
        loss = np.log(1 + np.exp(_mixed(mixer, section)[2] * _SIGN[section.symbol]))
        cost[section.part] = -np.bincount(section.unit, np.einsum("ij->i", loss))
    return cost


def learn_mixing(mixer: Mixer, section: Section) -> None:
    """Move the weights for each number of known contexts along the mean gradient of the section's bits."""
    odds, known, total = _mixed(mixer, section)
    error = BITS[section.symbol].astype(np.float32) - 1 / (1 + np.exp(-total))
    share = LEARNING_RATE / np.maximum(5 * np.bincount(known, minlength=PREDICTORS + 1), 100)
    for x, weights in zip(odds, mixer.weights, strict=True):
        weights += share * np.bincount(known, np.einsum("ij,ij->i", error, x), PREDICTORS + 1)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds per slot from the numbers of zeros and ones, which alternate in counts."""
    smoothed = np.log(counts.astype(np.float32) + np.float32(0.2))
    return smoothed[1::2] - smoothed[::2]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of every piece and, at the end of the task, its bit counts and its mixing weights."""
    counts, scanned = np.zeros(2 * SLOTS, np.int64), 0
    weights = np.full((PREDICTORS, PREDICTORS + 1), FIRST_WEIGHT, np.float32)

    def add(met: list[Section]) -> None:
        if met:
            event = np.concatenate([(2 * NODE + BITS)[section.symbol] for section in met])
            for k in range(PREDICTORS):
                first = np.concatenate([section.first[k] for section in met]) - k * TABLE
                counts[2 * k * TABLE : 2 * (k + 1) * TABLE] += np.bincount((2 * first[:, None] + event).ravel(), minlength=2 * TABLE)

    def lines(kind: int, names: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(names), kind, np.int8)), *map(pa.array, (names, zeros, ones))], ["kind", "name", "zeros", "ones"])

    for batch in batches:
        for piece in pieces(batch.column(0), SCAN_BYTES):
            read = units(piece, tokens(piece))
            mixer, met = Mixer(log_odds(counts), weights), []
            for section in sections(piece, read):
                learn_mixing(mixer, section)
                met.append(section)
                if len(met) == SECTIONS_COUNTED:
                    add(met)
                    met = []
            add(met)
            scanned += 1
            names, times = np.unique(read.name, return_counts=True)
            yield lines(_WORDS, names.view(np.int64), times, np.zeros(len(names), np.int64))
    used = np.flatnonzero(counts[::2] + counts[1::2])
    yield lines(_BITS, used, counts[::2][used], counts[1::2][used])
    yield lines(_WEIGHTS, np.arange(weights.size), np.rint(weights.ravel() / WEIGHT_UNIT).astype(np.int64) * scanned, np.full(weights.size, scanned))


class TextModel(NamedTuple):
    """What is learnt from the training texts; counts holds (word, count) for every word."""

    mixer: Mixer
    counts: DataFrame
    train_tokens: int
    vocabulary: int


def learn_texts(docs: DataFrame, text_col: str = "text") -> TextModel:
    """Count the words and bits of all texts and learn the mixing weights from them, in one pass."""
    learnt = stored(
        docs.select(text_col).mapInArrow(_count, "kind byte, name long, zeros long, ones long").groupBy("kind", "name").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")),
        "text-counts",
    )
    words = learnt.filter(F.col("kind") == _WORDS).select(F.col("name").alias("word"), F.col("zeros").alias("count"))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # Both tables have a fixed size, whatever the corpus.
    bits = learnt.filter(F.col("kind") == _BITS).select("name", "zeros", "ones").toArrow()
    counts, slots = np.zeros(2 * SLOTS, np.int64), bits["name"].to_numpy()
    counts[2 * slots], counts[2 * slots + 1] = bits["zeros"].to_numpy(), bits["ones"].to_numpy()
    weights = np.full((PREDICTORS, PREDICTORS + 1), FIRST_WEIGHT, np.float32)
    for place, units_, scanned in learnt.filter((F.col("kind") == _WEIGHTS) & (F.col("ones") > 0)).select("name", "zeros", "ones").collect():
        weights.flat[place] = units_ * WEIGHT_UNIT / scanned
    return TextModel(Mixer(log_odds(counts), weights), words, total, distinct)


def _earlier(read: Units) -> np.ndarray:
    """How often each unit's word stands before it in its row."""
    key = mix64(read.name + read.row.astype(np.uint64) * _STEP)
    order = np.argsort(key, kind="stable")
    place = np.arange(len(key))
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    times = np.empty(len(key), np.int64)
    times[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return times


def text_scores(docs: DataFrame, model: TextModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    base_score is the smoothed unigram log10-probability, score the mixing model's. NULL and
    empty texts consist of the end mark. Repeated rows are scored each. bits_per_byte is NULL
    for texts without bytes. Only the two named columns are read."""
    common = model.counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(names := common["word"].to_numpy().view(np.uint64))
    total = model.train_tokens + 0.5 * (model.vocabulary + 1)
    known_share = math.log(KNOWN_SHARE / max(model.train_tokens, 1))
    shared = docs.sparkSession.sparkContext.broadcast((names[order], common["count"].to_numpy()[order], model.mixer))
    schema = "row long, word long, spelled float, earlier long, doc_id long, n_tokens long, n_known long, base double, score double, n_bytes long"
    columns = [field.split()[0] for field in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, mixer = shared.value
        for batch in batches:
            for piece in pieces(batch.column(2), SCAN_BYTES):
                read = units(piece, tokens(piece))
                spelled, earlier = unit_costs(piece, read, mixer) + math.log(1 - KNOWN_SHARE), _earlier(read)
                at = np.minimum(np.searchsorted(known, read.name), max(len(known) - 1, 0))
                here = known[at] == read.name if len(known) else np.zeros(len(at), dtype=bool)
                count, row = counts[at[here]], read.row[here]
                prior = np.logaddexp(known_share + np.log(count), spelled[here])
                sure = np.where(earlier[here] > 0, np.log(earlier[here] + CONCENTRATION * np.exp(prior)), math.log(CONCENTRATION) + prior)
                length = np.bincount(read.row, minlength=piece.rows)
                normal = np.concatenate(([0], np.cumsum(np.log(CONCENTRATION + np.arange(length.max())))))[length]
                rows, ids = (batch.column(k).slice(piece.first, piece.rows) for k in range(2))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(mix64(np.arange(piece.rows, dtype=np.uint64)).view(np.int64)), pa.nulls(piece.rows, pa.float32()), pa.nulls(piece.rows, pa.int64()),
                     ids, pa.array(length), pa.array(np.bincount(row, minlength=piece.rows)), pa.array(np.bincount(row, np.log10(count + 0.5), piece.rows).astype(float)),
                     pa.array(np.bincount(row, sure, piece.rows) - normal), pa.array(np.diff(piece.offsets))], columns)
                rare = np.flatnonzero(~here)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.to_numpy()[read.row[rare]]), pa.array(read.name[rare].view(np.int64)), pa.array(spelled[rare].astype(np.float32)), pa.array(earlier[rare]),
                     *(pa.nulls(len(rare), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))], columns)

    # One line of totals for each text, and one for each occurrence of a less common word.
    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, schema)
    joined = parts.join(model.counts.hint("merge"), "word", "left").withColumn("count", F.when(F.col("spelled").isNotNull(), F.coalesce("count", F.lit(0))))
    share = known_share + F.log("count")
    prior = F.when(F.col("count") > 0, F.greatest(share, "spelled") + F.log1p(F.exp(-F.abs(share - F.col("spelled"))))).otherwise(F.col("spelled").cast("double"))
    word_score = F.when(F.col("earlier") > 0, F.log(F.col("earlier") + CONCENTRATION * F.exp(prior))).otherwise(math.log(CONCENTRATION) + prior)
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), (F.max("n_known") + F.count(F.when(F.col("count") > 0, 1))).alias("n_known"),
        F.sum(F.coalesce("base", F.log10(F.col("count") + 0.5))).alias("base"), (F.sum(F.coalesce("score", word_score)) / math.log(10)).alias("score"), F.max("n_bytes").alias("n_bytes"),
    )
    base_score = F.col("base") - F.col("n_tokens") * math.log10(total)
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"), "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _fold(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of their id, is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model of the four fifths of the table that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = text_scores(docs, learn_texts(docs.filter(~_fold(F.col("doc_id")))))
    return scores.select("doc_id", _fold(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
