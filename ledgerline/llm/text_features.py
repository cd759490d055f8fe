"""Hashed word and character n-grams of whole texts, for linear models.

A text's features are the relative frequencies of its n-grams over a fixed number of
buckets, each family of n-grams summing to one. A linear model over them needs no feature
vector at scoring time: the score is the mean weight of the text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerline.llm.arrowtext import LOWER_CODES, EXACT_CODES, SCAN_BYTES, Piece, mix64, pieces, shingles, tokens

_U = np.uint64


class GramFamilies:
    """Character n-grams of the given lengths (in bytes) and word n-grams of the given widths."""

    def __init__(self, characters: tuple[int, ...], words: tuple[int, ...], buckets: int, lower: bool):
        self.characters, self.words, self.buckets, self.lower = characters, words, buckets, lower
        self.size = buckets * (len(characters) + len(words))

    def __iter__(self) -> Iterator[tuple[str, int]]:
        yield from (("characters", n) for n in self.characters)
        yield from (("words", n) for n in self.words)

    def grams(self, piece: Piece) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per family: the feature of every n-gram in reading order, and where each row's begin and end."""
        codes = LOWER_CODES if self.lower else EXACT_CODES
        found = tokens(piece, codes=codes) if self.words else None
        letters = codes[piece.data]
        for k, (kind, n) in enumerate(self):
            if kind == "characters":
                count = max(len(letters) - n + 1, 0)
                name = np.zeros(count, dtype=np.uint64)
                for i in range(n):
                    name = name * _U(0x9E3779B97F4A7C15) + letters[i : i + count]
                low = np.minimum(piece.offsets[:-1], count)
                high = np.maximum(np.minimum(piece.offsets[1:] - n + 1, count), low)
            else:
                name, first = shingles(found, n)
                cuts = np.searchsorted(first, found.bounds)
                low, high = cuts[:-1], cuts[1:]
            yield (mix64(name) % _U(self.buckets)).astype(np.int32) + k * self.buckets, np.stack([low, high])

    def vectors(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per row: its features and their relative frequencies."""
        for piece in pieces(column, SCAN_BYTES):
            families = list(self.grams(piece))
            for row in range(piece.rows):
                names, shares = [], []
                for grams, (low, high) in families:
                    found, times = np.unique(grams[low[row] : high[row]], return_counts=True)
                    names.append(found)
                    shares.append(times / max(times.sum(), 1))
                yield np.concatenate(names), np.concatenate(shares).astype(np.float32)

    def scores(self, piece: Piece, weights: np.ndarray) -> np.ndarray:
        """Rows x models: the sum over families of the mean weight of the row's n-grams."""
        total = np.zeros((piece.rows, weights.shape[1]))
        for grams, (low, high) in self.grams(piece):
            for model in range(weights.shape[1]):
                sums = np.concatenate(([0.0], np.cumsum(weights[grams, model])))
                total[:, model] += (sums[high] - sums[low]) / np.maximum(high - low, 1)
        return total


def dense(vectors: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Feature matrix of a bounded number of rows."""
    matrix = np.zeros((len(vectors), size), dtype=np.float32)
    for row, (names, shares) in zip(matrix, vectors, strict=True):
        row[names] = shares
    return matrix
