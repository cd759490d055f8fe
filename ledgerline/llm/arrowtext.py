"""Words, lines and shingles of Arrow text columns as numpy arrays.

Operators that read whole texts in Arrow batches share these helpers. A text column is cut
into pieces of whole rows of a few megabytes, and every piece is scanned byte-wise with
numpy, so that neither a long text nor a large batch needs more than a small multiple of
its own size. Tokens are named by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
SCAN_BYTES = 1 << 20

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


#: One random code per byte value, as it is and with A-Z read as a-z.
EXACT_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * _U(_STEP))
LOWER_CODES = EXACT_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = EXACT_CODES[ord("a") : ord("z") + 1]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 booleans, true within the inclusive ranges of byte values."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Blank, tab and the line and page breaks of ASCII.
BLANKS = byte_set((0x20, 0x20), (0x09, 0x0D))
LINE_BREAK = byte_set((0x0A, 0x0A))
#: Every ASCII character but letters and digits.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)) & ~byte_set((0x41, 0x5A))
#: UTF-8 bytes that begin a character.
CHARACTER = ~byte_set((0x80, 0xBF))

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SCAN_BYTES + 1)
        for name, step in (("up", _STEP), ("down", _UNSTEP)):
            table = np.full(size, step, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Piece(NamedTuple):
    """Rows first .. first + len(offsets) - 2 of a text column, as one run of UTF-8 bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def count(self, table: np.ndarray, where: np.ndarray | None = None) -> np.ndarray:
        """Bytes of each row that are in the table (and at which `where` holds)."""
        hit = table[self.data] if where is None else table[self.data] & where
        sums = np.concatenate(([0], np.cumsum(hit, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


class Tokens(NamedTuple):
    """Tokens in reading order: row within the piece, byte span, hash; bounds[r] .. bounds[r + 1] are row r's."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def pieces(column: pa.Array | pa.ChunkedArray, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Whole rows in runs of about piece_bytes; a longer text is a piece of its own. NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Piece(first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def tokens(piece: Piece, separators: np.ndarray = BLANKS, codes: np.ndarray = LOWER_CODES) -> Tokens:
    """Maximal runs of bytes outside `separators`; a token never spans two rows."""
    data, offsets = piece.data, piece.offsets
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    low = 0
    while low < len(data):
        high = _cut(data, offsets, separators, low)
        part = data[low:high]
        inside = ~separators[part]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, low, side="right") : np.searchsorted(offsets, high)] - low
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * up[: len(part)], out=sums[1:])
        name = (sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)
        found.append((start + low, end + low, mix64(name)))
        low = high
    if not found:
        nothing = np.zeros(0, dtype=np.int64)
        return Tokens(nothing, nothing, nothing, nothing.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    start, end, name = (np.concatenate(x) for x in zip(*found, strict=True))
    bounds = np.searchsorted(start, offsets)
    return Tokens(np.repeat(np.arange(piece.rows), np.diff(bounds)), start, end, name, bounds)


def _cut(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, low: int) -> int:
    """End of the next scan: the first place from low + SCAN_BYTES on at which no token is cut."""
    high = low + SCAN_BYTES
    while high < len(data):
        edge = int(offsets[np.searchsorted(offsets, high)])
        stop = separators[data[high : min(edge, high + SCAN_BYTES)]]
        if stop.any():
            return high + int(stop.argmax())
        if edge <= high + SCAN_BYTES:
            return edge
        high += SCAN_BYTES
    return len(data)


def shingles(words: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `width` consecutive words of a row, and the index of each one's first word."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    name = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        name = name * _U(_STEP) + words.hash[k : k + n]
    first = np.flatnonzero(words.row[:n] == words.row[width - 1 :])
    return mix64(name[first]), first
