"""Benchmark decontamination by greedy string tiling.

Texts that share a run of words with a benchmark item are compared with it: the
longest common run that is still unmarked is marked in both, again and again,
until none of the least length is left. The share of the item that the tiles
cover tells whether the document holds it, also when its parts are reordered or
far apart. Shared runs are found by Karp-Rabin fingerprints in one pass over the
documents; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.flat_text import (
    SpanHasher, group_ranges, mark, pieces, split_words, text_buffer, within_documents, word_spans, word_windows,
)
from lineworks.session import checkpoint_root

# Words of the shortest tile.
LEAST_TILE = 5
# Text of the benchmark items that one pass over the documents looks for.
ITEM_BYTES = 8 << 20


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the first word of each text."""
    words = split_words(data, bounds)
    return SpanHasher.of(data)(words.start, words.end), words.first


def _seeds(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of LEAST_TILE words inside a text, and the word at which each starts."""
    found = word_windows(hashes, LEAST_TILE)
    at = np.flatnonzero(within_documents(first, LEAST_TILE, len(found)))
    return found[at], at


def _room(free: np.ndarray) -> np.ndarray:
    """Free words from each word on, up to the next one that is taken."""
    taken = np.append(np.flatnonzero(~free), len(free))
    return taken[np.searchsorted(taken, np.arange(len(free)))] - np.arange(len(free))


def tile(text: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs of two sequences of word hashes: start in either and length.

    Again and again the longest common run of free words is marked, down to LEAST_TILE
    words. Of equally long runs the one with the smallest difference of its starts comes
    first, then the one that starts first in ``text``. A length is tried by fingerprints
    of all runs of that length, each side sorted by itself, so words that recur are never
    paired place by place and memory grows with the two texts, not with their product.
    """

    def first_common(length: int) -> tuple[int, int] | None:
        p, q = np.flatnonzero(rooms[0] >= length), np.flatnonzero(rooms[1] >= length)
        # Of equal runs, the first in the text and the last in the item are the least apart.
        left, i = np.unique(word_spans(text, p, p + length), return_index=True)
        right, j = np.unique(word_spans(item, q, q + length)[::-1], return_index=True)
        _, x, y = np.intersect1d(left, right, assume_unique=True, return_indices=True)
        if not len(x):
            return None
        p, q = p[i[x]], q[::-1][j[y]]
        k = np.lexsort((p, p - q))[0]
        return int(p[k]), int(q[k])

    # Only words of shared seeds can be in a tile.
    both = [word_windows(side, LEAST_TILE) for side in (text, item)]
    free = []
    for side, own, other in ((text, *both), (item, *both[::-1])):
        shared = np.flatnonzero(np.isin(own, other))
        free.append(mark(len(side), shared, shared + LEAST_TILE))
    rooms = [_room(f) for f in free]
    tiles, most = [], min((int(r.max(initial=0)) for r in rooms))
    while most >= LEAST_TILE:
        # No tile is longer than the one before it.
        best, least = first_common(most), LEAST_TILE
        if best is None:
            most -= 1
            while least <= most:
                middle = (least + most + 1) // 2
                found = first_common(middle)
                if found is None:
                    most = middle - 1
                else:
                    best, least = found, middle + 1
            most = least - 1
        if best is None:
            break
        tiles.append((*best, most))
        for k, start in enumerate(best):
            free[k][start : start + most] = False
            rooms[k] = _room(free[k])
    return tiles


class Benchmark:
    """Fingerprints of a block of benchmark items, sorted for lookup."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        self.hashes, self.first = _word_hashes(*text_buffer(pa.array(texts, pa.string())))
        seeds, at = _seeds(self.hashes, self.first)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at = seeds[order], at[order]

    def likely(self, seeds: np.ndarray, least: float) -> np.ndarray:
        """Items of which these seeds cover the share ``least`` or more; tiles never cover more."""
        seeds = np.unique(seeds)
        lo, hi = np.searchsorted(self.seeds, seeds, "left"), np.searchsorted(self.seeds, seeds, "right")
        size = hi - lo
        at = np.sort(self.at[np.repeat(lo - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())])
        item = np.searchsorted(self.first, at, "right") - 1
        covered = np.minimum(np.diff(at, append=at[-1:] + LEAST_TILE), LEAST_TILE)
        last = np.append(item[1:] != item[:-1], True)[: len(item)]
        covered[last] = LEAST_TILE
        items, begin = np.unique(item, return_index=True)
        return items[np.add.reduceat(covered, begin) >= least * np.diff(self.first)[items]] if len(items) else items

    def covered(self, texts: pa.Array, least: float) -> list[list[dict]]:
        """Per text, the items of which tiles cover at least the share ``least``."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        data, bounds = text_buffer(texts)
        for i, j in pieces(bounds):
            hashes, first = _word_hashes(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            seeds, at = _seeds(hashes, first)
            known = np.isin(seeds, self.seeds)
            seeds, doc = seeds[known], np.searchsorted(first, at[known], "right") - 1
            for a, b in group_ranges(doc):
                text = hashes[first[doc[a]] : first[doc[a] + 1]]
                for item in self.likely(seeds[a:b], least).tolist():
                    words = self.hashes[self.first[item] : self.first[item + 1]]
                    share = sum(n for _, _, n in tile(text, words)) / len(words)
                    if share >= least:
                        out[i + doc[a]].append({"item_id": int(self.ids[item]), "coverage": float(share)})
        return out


_MATCHES = "array<struct<item_id:bigint,coverage:double>>"


def _finder(part: Benchmark, least: float):
    """The covered items of each text, as a column function."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))

    @F.arrow_udf(_MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(part.covered(texts, least), kind)

    return find


def _finders(benchmark: DataFrame, least: float) -> Iterator[Callable[[Column], Column]]:
    """A column function for each block of benchmark items, of about ITEM_BYTES."""
    items = benchmark.dropna(subset=["item_id", "text"]).select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    n_blocks = -(-(items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // ITEM_BYTES)
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        find = _finder(Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows]), least)
        yield lambda text, find=find: find(F.coalesce(F.lower(text), F.lit("")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Benchmark items that each document holds: ``doc_id``, ``matches`` (of ``item_id`` and ``coverage``).

    ``benchmark`` has ``item_id`` and ``text``; rows without either are left out,
    and items shorter than LEAST_TILE words match nothing. Case is ignored in every alphabet.
    ``coverage`` is the share of the item's words under tiles, ``least`` or more.
    The array is empty for clean documents, null texts among them. Each block of
    items is a pass over the documents, with one block in a task's memory.
    """
    checkpoint_root(docs.sparkSession)
    out = docs.select("doc_id", "text", F.array().cast(_MATCHES).alias("matches"))
    for block, find in enumerate(_finders(benchmark, least)):
        if block:
            out = out.checkpoint()
        out = out.withColumn("matches", F.concat("matches", find(F.col("text"))) if block else find(F.col("text")))
    return out.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows and columns of ``docs`` without those that hold a benchmark item; see ``benchmark_matches``."""
    checkpoint_root(docs.sparkSession)
    for block, find in enumerate(_finders(benchmark, least)):
        docs = (docs.checkpoint() if block else docs).filter(F.size(find(F.col("text"))) == 0)
    return docs
