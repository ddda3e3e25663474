"""Words, lines and n-grams of a batch of texts as NumPy arrays.

Python functions on Arrow columns use this to work on whole texts without making a
Python string for each word. Positions are byte positions in the UTF-8 text of the
batch, and a word's identity is a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_GENERATOR = np.random.default_rng(20240229)
_BYTE_CODE = _GENERATOR.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads 64-bit values evenly over all 64-bit values, differently for each seed."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Spans:
    """Stretches of text in order: first byte, byte after the last, and text number."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def per_text(self, n: int) -> np.ndarray:
        return np.bincount(self.text, minlength=n)


class TextBatch:
    """A few texts, with null read as the empty text."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        self.n = len(texts)
        _, offsets, data = texts.buffers()
        self.at = np.zeros(1, np.int64) if not self.n else np.frombuffer(
            offsets, np.int64, self.n + 1, texts.offset * 8)
        first, last = int(self.at[0]), int(self.at[-1])
        self.bytes = (np.frombuffer(data, np.uint8, last - first, first) if last > first
                      else np.zeros(0, np.uint8))
        self.at = self.at - first
        if lower:
            self.bytes = LOWER[self.bytes]
        self._sums: np.ndarray | None = None

    def runs(self, kind: np.ndarray) -> Spans:
        """The longest stretches of bytes with one kind, apart from kind 0, within each text."""
        if not len(kind):
            none = np.zeros(0, np.int64)
            return Spans(none, none, none)
        cut = np.empty(len(kind) + 1, bool)
        cut[0] = cut[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
        cut[self.at] = True
        cuts = np.flatnonzero(cut)
        start, end = cuts[:-1], cuts[1:]
        full = kind[start] != 0
        return self._spans(start[full], end[full])

    def _spans(self, start: np.ndarray, end: np.ndarray) -> Spans:
        texts = np.diff(np.searchsorted(start, self.at))
        return Spans(start, end, np.repeat(np.arange(self.n), texts))

    def words(self) -> Spans:
        """Longest stretches without ASCII white space."""
        return self.runs(~SPACE[self.bytes])

    def lines(self) -> Spans:
        """The parts between line feeds, empty ones left out."""
        return self.runs(self.bytes != 10)

    def hashes(self, spans: Spans) -> np.ndarray:
        """A 64-bit hash of each stretch's bytes."""
        if self._sums is None:
            n = len(self.bytes)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_CODE[self.bytes] * _power(_BASE, n), out=self._sums[1:])
        total = self._sums[spans.end] - self._sums[spans.start]
        return mix(total * _power(_INVERSE, len(self.bytes) + 1)[spans.start])


def windows(values: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `n` values in a row within one text, and the place of each first value."""
    count = len(values) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + values[i:i + count]
    inside = np.flatnonzero(text[:count] == text[n - 1:])
    return mix(out[inside]), inside


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """`texts` in stretches of about `limit` bytes; a longer text comes alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, total = 0, 0
    for i, n in enumerate(size):
        if i > first and total + n > limit:
            yield texts.slice(first, i - first)
            first, total = i, 0
        total += n
    if first < len(texts):
        yield texts.slice(first)

