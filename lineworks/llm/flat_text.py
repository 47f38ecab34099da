"""Whole Arrow text columns as flat numpy arrays: words, word hashes and window hashes.

A batch of texts is one byte array plus one offset per document, so every step
below is a handful of vectorised passes and no Python code runs per word. The
hash of any span comes from prefix sums of a polynomial in an odd base modulo
2**64 (a Karp-Rabin fingerprint): two prefix values and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes that separate words: space, TAB, LF, vertical tab, form feed and CR.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z; all other bytes, those of multi-byte characters included, stay.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20080612).integers(0, 1 << 64, (2, 256), dtype=np.uint64)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

# Bytes worked on at once; a longer document is a piece of its own.
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, _BASE_INVERSE, np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverse_powers = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    return _powers, _inverse_powers


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and len + 1 offsets into them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, bounds - bounds[0]


def pieces(bounds: np.ndarray, size: int = PIECE_BYTES, most: int = 4096) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``most`` documents of about ``size`` bytes together, at least one document each."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + most, n)
        yield first, last
        first = last


@dataclass
class SpanHasher:
    """Fingerprints of byte spans of one array, from prefix sums."""

    prefix: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, family: int = 0) -> SpanHasher:
        powers, _ = _power_tables(len(data))
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[family][data] * powers[: len(data)], out=prefix[1:])
        return cls(prefix)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * _inverse_powers[start]

    def every(self, length: int) -> np.ndarray:
        """The fingerprint of each span of ``length`` bytes."""
        n = len(self.prefix) - length
        return (self.prefix[length:] - self.prefix[:n]) * _inverse_powers[:n] if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Words:
    """Words of several documents: byte spans, and the first word of each document."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one entry per document and one more

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of bytes other than white space; no word crosses a document's end."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, bounds))


def word_spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of sequences of words, given as ranges of an array of word hashes."""
    powers, _ = _power_tables(len(hashes))
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * powers[: len(hashes)], out=prefix[1:])
    return mix((prefix[end] - prefix[start]) * _inverse_powers[start])


def word_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint for each run of ``width`` consecutive word hashes, documents ignored."""
    start = np.arange(max(len(hashes) - width + 1, 0))
    return word_spans(hashes, start, start + width)


def within_documents(first: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` window starts have all ``width`` words in one document."""
    last = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + width <= last


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut; a table holds several groups."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        waiting_key = waiting[-1][key][-1].as_py() if waiting else None
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and keys[0] != waiting_key:
            changes = np.append(0, changes)
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_ranges(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and past-the-last row of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]) if len(keys) else iter(())


# Low bits of a minimizer's sort key, for its place, as many as an Arrow text can need; the rest are of its hash.
_PLACE = np.uint64((1 << 32) - 1)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of its smallest one, the first if several are.

    Equal runs choose the same place within them, so an item that is chosen
    nowhere else proves that no run around it occurs elsewhere.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least, covered = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    return (least & _PLACE).astype(np.int64)


def mark(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges, which may overlap."""
    steps = np.bincount(start, minlength=n + 1)[: n + 1] - np.bincount(end, minlength=n + 1)[: n + 1]
    return np.cumsum(steps[:n]) > 0


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row of each; a null list is empty."""
    lengths = np.nan_to_num(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def slices_for(n_bytes: int, each: int = 32 << 20, least: int = 64) -> int:
    """Slices of a hash space for the fingerprints of ``n_bytes`` of text: enough for all cores, then one per ``each`` bytes."""
    return max(least, -(-n_bytes // each))
