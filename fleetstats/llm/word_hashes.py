"""Words of many texts as arrays of 64-bit hashes, computed on Arrow buffers without Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_draw = np.random.default_rng(20240229)
_BYTE = _draw.integers(1, 2**64 - 1, 256, np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]  # A-Z as a-z
#: Odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_PLACE = _draw.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True

#: Bytes that are hashed at once; a longer text is cut at white space.
STEP = 1 << 20
_powers = [np.ones(0, np.uint64), np.ones(0, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def _hash_words(data: np.ndarray, breaks: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of the words of a byte array; no word runs over a break."""
    inside = ~_GAP[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = breaks[(breaks > 0) & (breaks < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_FOLDED if fold else _BYTE)[data] * power[: len(data)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * inverse[starts])


def _last_gap(data: np.ndarray, at: int, end: int) -> int:
    """A place to cut near `end`: behind the last white space since `at`, else behind the next one."""
    gaps = np.flatnonzero(_GAP[data[at:end]])
    if len(gaps):
        return at + int(gaps[-1]) + 1
    while end < len(data):
        gaps = np.flatnonzero(_GAP[data[end : end + STEP]])
        if len(gaps):
            return end + int(gaps[0]) + 1
        end += STEP
    return len(data)


class Words:
    """The words of a run of texts.

    hashes, starts, ends: per word, its hash and bytes in `data`; first: per text, its first
    word, with the total at the end. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, fold: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        found, at = [], 0
        while at < len(self.data):
            end = min(at + STEP, len(self.data))
            if end < len(self.data):
                end = _last_gap(self.data, at, end)
            starts, ends, hashes = _hash_words(self.data[at:end], self.offsets - at, fold)
            found.append((starts + at, ends + at, hashes))
            at = end
        empty = np.zeros(0, np.int64)
        self.starts, self.ends, self.hashes = (
            np.concatenate([f[k] for f in found]) if found else empty.astype(kind)
            for k, kind in enumerate((np.int64, np.int64, np.uint64))
        )
        self.first = np.searchsorted(self.starts, self.offsets)

    def of(self, k: int) -> np.ndarray:
        return self.hashes[self.first[k] : self.first[k + 1]]


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` neighbours."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _PLACE[k]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = STEP) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about `most` text bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        sizes = np.array(pc.binary_length(column).fill_null(0), np.int64)
        start, total = 0, 0
        for k, size in enumerate(sizes.tolist()):
            if k > start and total + size > most:
                yield batch.slice(start, k - start)
                start, total = k, 0
            total += size
        yield batch.slice(start)
