"""Removal of passages that occur more than once, found behind a count-min prefilter.

A passage is a window of consecutive words. Each window is represented by one
shorter word run inside it, its minimizer, which equal windows choose alike; a
window can only repeat if its minimizer does. First, each task counts its minimizers in a
count-min sketch with a fixed number of counters for every slice of the hash space, and the
sketches of all tasks are added up slice by slice. Their counts are never too low, so
windows whose minimizer is counted once are settled. Second, the other windows are
grouped exactly.

Runs that already repeat within a task's batch are marked there, and only one of
them is sent on, so a passage that very many documents share loads no single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.flat_text import (
    SpanHasher, Words, flat_lists, group_ranges, mark, minimizers, mix, pieces, slices_for, split_words, text_buffer, within_documents,
    word_spans, word_windows,
)
from lineworks.session import checkpoint_root

# Words of the runs that represent windows.
_RUN = 8
# Count-min rows, and bytes of text per counter in each: several counters for a minimizer of ordinary text.
_DEPTH, _COUNTED_BYTES = 3, 16
# Entries of a sketch that are held before it is sent on.
_HELD = 1 << 22
# Sketches travel without their zeros; a task's counter stops at 255.
_COUNTER = np.dtype([("cell", "<u4"), ("n", "u1")])

_SENT = "slice int, keys binary, checks binary, places binary, docs binary, prints binary, sure boolean, sketch binary"
_FOUND = "doc_id long, print long, places array<int>"


def _runs(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and their hashes, run hashes, the windows inside documents and the minimizer of each."""
    words = split_words(data, bounds)
    hashes = SpanHasher.of(data)(words.start, words.end)
    runs = word_windows(hashes, _RUN)
    chosen = minimizers(runs, window - _RUN + 1)
    whole = np.flatnonzero(within_documents(words.first, window, len(chosen)))
    return words, hashes, runs, whole, chosen[whole]


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * 5, pa.bool_(), pa.binary()]
    names = ["slice", "keys", "checks", "places", "docs", "prints", "sure", "sketch"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _cells(keys: np.ndarray, width: int) -> np.ndarray:
    """The counter of each key in each row of a sketch."""
    return np.stack([mix(keys, row) % np.uint64(width) + np.uint64(row * width) for row in range(_DEPTH)]).astype(np.int64)


class Sketch:
    """A task's count-min sketch: rows of ``width`` counters for every slice."""

    def __init__(self, width: int):
        self.width, self.held, self.n_held = width, [], 0

    def add(self, slices: np.ndarray, keys: np.ndarray) -> None:
        self.held.append((slices.astype(np.int64) * (_DEPTH * self.width) + _cells(keys, self.width)).ravel())
        self.n_held += len(keys)

    def take(self) -> dict[int, bytes]:
        """The counters of each slice that are not zero; the sketch is empty afterwards."""
        cells, n = np.unique(np.concatenate([np.zeros(0, np.int64), *self.held]), return_counts=True)
        self.held, self.n_held = [], 0
        slices, cells = np.divmod(cells, _DEPTH * self.width)
        counters = np.empty(len(cells), _COUNTER)
        counters["cell"], counters["n"] = cells, np.minimum(n, 255)
        return {int(slices[a]): counters[a:b].tobytes() for a, b in group_ranges(slices)}


def _send(found: list[tuple], ids: np.ndarray, prints: np.ndarray, slices: int, sketch: Sketch | None = None) -> Iterator[pa.RecordBatch]:
    """Entries of a batch by slice; ``found`` has arrays of routes, keys, checks, documents and places.

    Equal keys have equal routes, which choose the slice. ``sketch`` counts each key once.
    """
    if not found:
        return
    route, keys, checks, doc, place = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
    again = ~new | np.append(~new[1:], False)
    target = (route >> np.uint64(32)) % np.uint64(slices)
    if sketch is not None:
        sketch.add(target[order[new]], keys[order[new]])
    rows = []
    # What repeats in this batch is settled and goes to any slice; one of each goes to its own slice, too.
    for sure, pick in ((False, order[new]), (True, order[again])):
        to = target[pick].astype(np.int64) if not sure else doc[pick] % slices
        by = np.argsort(to, kind="stable")
        pick, to = pick[by], to[by]
        cuts = np.flatnonzero(np.diff(to, prepend=-1, append=-1)) if len(to) else np.zeros(1, np.int64)
        for a, b in zip(cuts[:-1], cuts[1:]):
            e = pick[a:b]
            empty = b"" if sure else None
            rows.append((
                int(to[a]), empty if sure else keys[e].tobytes(), empty if sure else checks[e].tobytes(), place[e].astype(np.int32).tobytes(),
                ids[doc[e]].tobytes(), prints[doc[e]].tobytes(), sure, None,
            ))
    yield _sent(rows)


def _count_min(width: int):
    def repeats(keys: np.ndarray, checks: np.ndarray, sketches: list[bytes]) -> np.ndarray:
        """Which keys the sum of the sketches counts more than once: all that repeat, and a few others."""
        total = np.zeros(_DEPTH * width, np.int32)
        for sketch in sketches:
            counters = np.frombuffer(sketch, _COUNTER)
            total[counters["cell"]] += counters["n"]
        return total[_cells(keys, width)].min(0) > 1

    return repeats


def _exact(keys: np.ndarray, checks: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """Which keys, told apart by 96 bits, occur more than once."""
    order = np.lexsort((checks, keys))
    same = (np.diff(keys[order]) == 0) & (np.diff(checks[order]) == 0)
    out = np.zeros(len(keys), bool)
    out[order] = np.append(same, False) | np.append(False, same)
    return out


def _merge(repeats: Callable[[np.ndarray, np.ndarray, list[bytes]], np.ndarray]):
    """Entries of a slice that repeat, by document."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        join = lambda name, kind, rows: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
        open_, sure = (table.filter(pa.array(f)) for f in (~np.array(table["sure"].to_pylist(), bool), np.array(table["sure"].to_pylist(), bool)))
        again = repeats(join("keys", np.uint64, open_), join("checks", np.uint32, open_), table["sketch"].drop_null().to_pylist())
        doc, print_, place = (
            np.append(join(n, k, open_)[again], join(n, k, sure)) for n, k in (("docs", np.int64), ("prints", np.int64), ("places", np.int32))
        )
        order = np.lexsort((place, print_, doc))
        doc, print_, place = doc[order], print_[order], place[order]
        new = np.flatnonzero((np.diff(doc, prepend=0) != 0) | (np.diff(print_, prepend=0) != 0) | (np.arange(len(doc)) == 0))
        lists = pa.ListArray.from_arrays(np.append(new, len(place)).astype(np.int32), place)
        yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(print_[new]), lists], ["doc_id", "print", "places"])

    return merge


def _sketch_runs(window: int, slices: int, width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(width)
        counted = lambda: _sent([(to, *[b""] * 5, False, part) for to, part in sketch.take().items()])
        for batch in batches:
            data, bounds = text_buffer(batch["text"])
            found = []
            for i, j in pieces(bounds):
                words, _, runs, _, chosen = _runs(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], window)
                chosen = chosen[np.diff(chosen, prepend=-1) != 0]
                doc = np.searchsorted(words.first, chosen, "right") - 1
                found.append((runs[chosen], runs[chosen], np.zeros(len(chosen), np.uint32), doc + i, chosen - words.first[doc]))
            yield from _send(found, batch["doc_id"].to_numpy(), batch["print"].to_numpy(), slices, sketch)
            if sketch.n_held >= _HELD:
                yield counted()
        if sketch.n_held:
            yield counted()

    return count


def _windows_to_check(window: int, slices: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch["text"])
            places, owner = flat_lists(batch["places"])
            found = []
            for i, j in pieces(bounds):
                x = data[bounds[i] : bounds[j]]
                words, hashes, runs, whole, chosen = _runs(x, bounds[i : j + 1] - bounds[i], window)
                a, b = np.searchsorted(owner, [i, j])
                suspect = np.zeros(len(runs) + 1, bool)
                suspect[words.first[owner[a:b] - i] + places[a:b]] = True
                start, route = whole[suspect[chosen]], runs[chosen[suspect[chosen]]]
                second = SpanHasher.of(x, 1)(words.start, words.end)
                checks = (word_spans(second, start, start + window) >> np.uint64(32)).astype(np.uint32)
                doc = np.searchsorted(words.first, start, "right") - 1
                found.append((route, word_spans(hashes, start, start + window), checks, doc + i, start - words.first[doc]))
            yield from _send(found, batch["doc_id"].to_numpy(), batch["print"].to_numpy(), slices)

    return emit


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch["text"])
            places, owner = flat_lists(batch["places"])
            for i, j in pieces(bounds):
                x, own = data[bounds[i] : bounds[j]].copy(), bounds[i : j + 1] - bounds[i]
                words = split_words(x, own)
                a, b = np.searchsorted(owner, [i, j])
                start = words.first[owner[a:b] - i] + places[a:b]
                gone = mark(len(words.start), start, start + window)
                kept = np.flatnonzero(~gone)
                # One space follows each kept word but a document's last; there the text has white space.
                doc = np.searchsorted(words.first, kept, "right") - 1
                follows = kept[:-1][doc[1:] == doc[:-1]]
                keep = mark(len(x), words.start[kept], words.end[kept])
                x[words.end[follows]] = 0x20
                keep[words.end[follows]] = True
                offsets = np.append(0, np.cumsum(keep))[own].astype(np.int32)
                removed = np.append(0, np.cumsum(gone))[words.first]
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(i, j - i), pa.array(words.counts), pa.array(np.diff(removed)),
                    pa.StringArray.from_buffers(j - i, pa.py_buffer(offsets), pa.py_buffer(x[keep])),
                ], ["doc_id", "n_words", "n_removed", "text"])

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Texts without the words that lie in a repeated window: ``doc_id``, ``n_words``, ``n_removed``, ``text``.

    Windows of ``window`` words (at least 9) that start at two places, in one
    document or two, are removed at all of them; windows are judged on the input.
    Words are runs of characters other than ASCII white space; those that stay are
    joined by one space. Null texts have no words. Two rows that are the same are
    two documents with the same text.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    # Rows are told apart by id and a hash of the text, so ids may be null or repeat.
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.xxhash64(text).alias("print"), text.alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = slices_for(n_bytes)
    width = 1024 + n_bytes // slices // _COUNTED_BYTES
    together = ["doc_id", "print"]

    def gather(sent: DataFrame, repeats) -> DataFrame:
        found = sent.groupBy("slice").applyInArrow(_merge(repeats), _FOUND)
        return found.groupBy(*together).agg(F.flatten(F.collect_list("places")).alias("places"))

    suspects = gather(texts.select("doc_id", "print", "text").mapInArrow(_sketch_runs(window, slices, width), _SENT), _count_min(width))
    # Both joins take the same columns of the texts by the same keys, so one shuffle serves both.
    windows = texts.join(suspects, together).mapInArrow(_windows_to_check(window, slices), _SENT)
    return texts.join(gather(windows, _exact), together, "left").mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, text string"
    )
