"""Vectorised access to text columns inside Arrow functions.

Operators that look at every word or byte work on the UTF-8 buffer of an Arrow
column with numpy instead of building Python strings. ``text_chunks`` cuts the
incoming batches so that the arrays of one step stay small whatever the batch
size; a single text longer than the limit forms a chunk of its own.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D).
Hashes of byte or word sequences are polynomials modulo 2**64 over prefix sums,
so the hash of any span costs a few operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets (one more than rows); null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``limit`` bytes of text, each with its bytes and row offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
            own = offsets[first:last + 1]
            yield batch.slice(first, last - first), data[own[0]:own[-1]], own - own[0]
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every row the index of its first word (one more than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    blank = SPACE[data]
    begins = ~blank
    ends = ~blank
    begins[1:] &= blank[:-1]
    ends[:-1] &= blank[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = ~blank[edges]
    ends[edges - 1] = ~blank[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of spans of a sequence of integers; another ``seed`` gives independent hashes."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, seed: int = 1):
        up, down = self._power(seed, len(values) + 1)
        self.inverse = down
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        scrambled = BYTE_VALUES[seed][values] if values.dtype == np.uint8 else mix(values + np.uint64(seed))
        np.cumsum(scrambled * up[:len(values)], out=self.prefix[1:])

    @classmethod
    def _power(cls, seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        have = cls._powers.get(seed)
        if have is None or len(have[0]) < n:
            base = int(mix(np.array([seed], np.uint64))[0]) | 1
            size = max(n, CHUNK_BYTES + 1)
            have = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
                         for b in (base, pow(base, -1, 1 << 64)))
            if size <= 2 * CHUNK_BYTES:
                cls._powers[seed] = have
        return have

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans from ``start`` up to ``end``."""
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start] + (end - start).astype(np.uint64))


BYTE_VALUES = {seed: mix(np.arange(256, dtype=np.uint64) + np.uint64(seed << 32)) for seed in (1, 2)}


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return x.view(np.int64)
