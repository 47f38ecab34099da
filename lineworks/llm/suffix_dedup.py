"""Removal of long strings that an earlier document holds, by merging Burrows-Wheeler transforms.

Of equal texts only the first takes part; the others are repeated as a whole. Which
texts have to meet is decided first. Every string of the least length is
represented by a shorter one inside it, its minimizer; where minimizers recur, the
text around them is sent to a group. The more documents share a minimizer, the less
of their text a group holds, so a page that very many documents share is spread over
many groups, and equal parts of it are sent once. In a group, the texts are divided into shards,
each shard's suffixes are sorted once, and the shards' transforms are merged: the
interleave of their rows is refined round by round, without sorting suffixes of
different shards together. Neighbours in the merged order give the common prefixes,
and intervals with a common prefix of the least length are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.flat_text import SpanHasher, flat_lists, group_ranges, mark, minimizers, mix, pieces, slices_for, text_buffer, whole_groups
from lineworks.session import checkpoint_root

# Bytes of the strings that represent longer ones: enough to recur by chance only rarely.
_SEED = 24
# Text merged at once, if groups allow, and of a shard.
_MERGED_BYTES, _SHARD_BYTES = 2 << 20, 1 << 20
# Text of a group, about; what is larger all the same is merged part by part.
_GROUP_BYTES = 8 << 20
# A document that holds a passage, and where.
_HOLDER = np.dtype([("doc", "<i8"), ("row", "<i8"), ("start", "<i4")])


def _eights(x: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; the text goes round."""
    n = len(x)
    around = np.resize(x, n + 7)
    out = np.zeros(n, np.uint64)
    for j in range(8):
        out <<= np.uint64(8)
        out |= around[j : j + n]
    return out


def sort_suffixes(x: np.ndarray, length: int) -> np.ndarray:
    """Places of a text that goes round, ordered by at least ``length`` bytes from there on."""
    key, width = _eights(x), 8
    while True:
        order = np.argsort(key)
        rank = np.empty(len(x), np.uint64)
        rank[order] = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        if width >= length or rank[order[-1]] == len(x) - 1:
            return order.astype(np.int32)
        key = rank << np.uint64(32) | np.roll(rank, -width)
        width *= 2


def interleave(heads: list[np.ndarray], transforms: list[np.ndarray], length: int) -> np.ndarray:
    """The shard of each row when the rows of all shards are ordered by ``length`` letters or more.

    ``heads`` has the first eight letters of each shard's sorted suffixes, which
    give the first interleave; ``transforms`` has the two letters before them. If
    rows are in order by h letters, dealing them out by the two letters before
    them, each pair's in turn, puts them in order by h + 2.
    """
    shard = np.repeat(np.arange(len(heads), dtype=np.uint16), [len(h) for h in heads])
    shard = shard[np.argsort(np.concatenate(heads), kind="stable")]
    heads.clear()
    letters = np.empty(len(shard), np.uint16)
    for _ in range(8, length, 2):
        for s, transform in enumerate(transforms):
            letters[shard == s] = transform
        finer = shard[np.argsort(letters, kind="stable")]
        if np.array_equal(finer, shard):
            break
        shard = finer
    return shard


def first_holders(texts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document that holds the string of ``length`` bytes at each place of the joined texts.

    Also returns where each text begins. Places too near a text's end have the largest number.
    """
    sizes = np.array([len(t) for t in texts])
    first = np.append(0, np.cumsum(sizes))
    x = np.frombuffer(b"".join(texts), np.uint8)
    n_shards = max(2, -(-len(x) // _SHARD_BYTES))
    cuts = np.linspace(0, len(x), n_shards + 1).astype(np.int64)
    # Shards overlap by the length of a string, so that each string lies in the one where it begins.
    shards = [x[a : b + length - 1] for a, b in zip(cuts[:-1], cuts[1:])]
    orders = [sort_suffixes(shard, length) for shard in shards]
    before = [shard[order - 2].astype(np.uint16) << 8 | shard[order - 1] for shard, order in zip(shards, orders)]
    source = interleave([_eights(shard)[order] for shard, order in zip(shards, orders)], before, length)
    place = np.empty(len(source), np.int32)
    for s, order in enumerate(orders):
        place[source == s] = np.where(order < cuts[s + 1] - cuts[s], order + cuts[s], -1)
    del shards, orders, before, source
    place = place[place >= 0]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    place = place[first[1:][text[place]] - place >= length]
    holder = np.full(len(x), np.iinfo(np.int64).max)
    if len(place):
        eights = _eights(x)
        same = np.ones(len(place) - 1, bool)
        for j in [*range(0, length - 8, 8), length - 8]:
            part = eights[place + j]
            same &= part[1:] == part[:-1]
        start = np.flatnonzero(np.append(True, ~same))
        holder[place] = np.repeat(np.minimum.reduceat(docs[text[place]], start), np.diff(start, append=len(place)))
    return holder, first


def _seeds(data: np.ndarray, bounds: np.ndarray, length: int, seed: int = _SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed hashes, the strings inside documents and the minimizer of each."""
    hashes = mix(SpanHasher.of(data).every(seed))
    chosen = minimizers(hashes, length - seed + 1)
    whole = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds))[: len(chosen)] - np.arange(len(chosen)) >= length)
    return hashes, whole, chosen[whole]


def _neighbours(start: np.ndarray, length: int, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins strings that begin at neighbouring places and have equal labels: the first string and the end of each passage."""
    apart = np.diff(start) != 1
    for label in labels:
        apart |= np.diff(label) != 0
    new = np.flatnonzero(np.append(True, apart))
    return new, start[np.append(new[1:], len(start)) - 1] + length


def first_holders_by_parts(texts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``first_holders``; of much text, strings that share a longer minimizer are merged at a time."""
    first = np.append(0, np.cumsum([len(t) for t in texts]))
    if first[-1] <= 2 * _GROUP_BYTES:
        return first_holders(texts, docs, length)
    x = np.frombuffer(b"".join(texts), np.uint8)
    hashes, whole, chosen = _seeds(x, first, length, (length + _SEED) // 2)
    # Passages overlap, so together they are several times as long as the text.
    n_parts = int(-(-8 * first[-1] // _GROUP_BYTES))
    part = (hashes[chosen] >> np.uint64(32)) % np.uint64(n_parts)
    holder = np.full(len(x), np.iinfo(np.int64).max)
    for p in range(n_parts):
        start = whole[part == p]
        if not len(start):
            continue
        text = np.searchsorted(first, start, "right") - 1
        new, end = _neighbours(start, length, text)
        found, at = first_holders([x[a:b].tobytes() for a, b in zip(start[new], end)], docs[text[new]], length)
        passage = np.repeat(np.arange(len(new)), np.diff(new, append=len(start)))
        holder[start] = found[at[passage] + start - start[new][passage]]
    return holder, first


def _send_seeds(length: int, slices: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch["text"])
            rows = batch["row"].to_numpy()
            found = []
            for i, j in pieces(bounds):
                own = bounds[i : j + 1] - bounds[i]
                hashes, _, chosen = _seeds(data[bounds[i] : bounds[j]], own, length)
                chosen = chosen[np.diff(chosen, prepend=-1) != 0]
                doc = np.searchsorted(own, chosen, "right") - 1
                found.append((hashes[chosen], rows[i + doc], (chosen - own[doc]).astype(np.int32)))
            if not found:
                continue
            keys, docs, places = (np.concatenate(f) for f in zip(*found))
            to = ((keys >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            parts = [(int(to[order[a]]), order[a:b]) for a, b in group_ranges(to[order])]
            yield pa.RecordBatch.from_arrays([
                pa.array([s for s, _ in parts], pa.int32()), pa.array([keys[p].astype(np.uint32).tobytes() for _, p in parts], pa.binary()),
                pa.array([docs[p].tobytes() for _, p in parts], pa.binary()), pa.array([places[p].tobytes() for _, p in parts], pa.binary()),
            ], ["slice", "keys", "docs", "places"])

    return send


def _group_names(docs: np.ndarray, places: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Groups of seeds, from the first document and place of each and its number of holders.

    Neighbouring seeds of a document share a group, which covers less of it the more holders they have.
    """
    bits = np.clip(np.log2(_GROUP_BYTES / holders).astype(np.int64) // 4 * 4, 4, 28)
    return mix(docs.view(np.uint64) ^ mix(((places >> bits) << 5 | bits).astype(np.uint64))).view(np.int64)


def _shared_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a slice, the seeds that several documents hold, and their groups."""
    table = pa.Table.from_batches(batches)
    keys, docs, places = (np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (("keys", np.uint32), ("docs", np.int64), ("places", np.int32)))
    order = np.lexsort((places, docs, keys))
    keys, docs, places = keys[order], docs[order], places[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if len(start):
        size = np.diff(start, append=len(keys))
        shared = np.repeat(docs[start] < docs[start + size - 1], size)
        group = np.repeat(_group_names(docs[start], places[start].astype(np.int64), size), size)
        docs, places, group = docs[shared], places[shared], group[shared]
        order = np.argsort(docs, kind="stable")
        docs, places, group = docs[order], places[order], group[order]
        new = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
        cuts = np.append(new, len(docs)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[new]), pa.ListArray.from_arrays(cuts, places), pa.ListArray.from_arrays(cuts, group)], ["row", "places", "groups"]
        )


def _send_passages(length: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch["text"])
            places, owner = flat_lists(batch["places"])
            groups, _ = flat_lists(batch["groups"])
            docs, rows = batch["doc_id"].to_numpy(), batch["row"].to_numpy()
            for i, j in pieces(bounds):
                x, own = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
                _, whole, chosen = _seeds(x, own, length)
                a, b = np.searchsorted(owner, [i, j])
                at = own[owner[a:b] - i] + places[a:b]
                shared, group = np.zeros(len(x) + 1, bool), np.zeros(len(x) + 1, np.int64)
                shared[at], group[at] = True, groups[a:b]
                pick = shared[chosen]
                start, group = whole[pick], group[chosen[pick]]
                if not len(start):
                    continue
                # Neighbouring strings of one group travel as one passage, and equal passages once.
                doc = np.searchsorted(own, start, "right") - 1
                new, end = _neighbours(start, length, group, doc)
                first, doc = start[new], doc[new]
                held = np.empty(len(new), _HOLDER)
                held["doc"], held["row"], held["start"] = docs[i + doc], rows[i + doc], first - own[doc]
                equal: dict[tuple[int, bytes], list[int]] = {}
                for k, (g, a, b) in enumerate(zip(group[new].tolist(), first.tolist(), end.tolist())):
                    equal.setdefault((g, x[a:b].tobytes()), []).append(k)
                yield pa.RecordBatch.from_arrays([
                    pa.array([g for g, _ in equal], pa.int64()), pa.array([body for _, body in equal], pa.binary()),
                    pa.array([held[k].tobytes() for k in equal.values()], pa.binary()),
                ], ["group", "body", "holders"])

    return send


def _find_repeats(length: int):
    """Ranges of each passage that a smaller document holds, too."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        holders = table["holders"].to_pylist()
        held = np.frombuffer(b"".join(holders), _HOLDER)
        # Equal passages are merged once, for the smallest document among theirs.
        texts: dict[bytes, int] = {}
        text = np.array([texts.setdefault(body, len(texts)) for body in table["body"].to_pylist()])
        text = np.repeat(text, [len(h) // _HOLDER.itemsize for h in holders])
        least = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(least, text, held["doc"])
        holder, first = first_holders_by_parts(list(texts), least, length)
        strings = np.stack([first[:-1], first[1:] - length + 1], 1)
        low, high = (f.reduceat(holder, strings.ravel())[::2] for f in (np.minimum, np.maximum))
        whole = np.flatnonzero(held["doc"] > high[text])
        owner, begin, end = [whole], [np.zeros(len(whole), np.int64)], [np.diff(first)[text[whole]]]
        for k in np.flatnonzero((held["doc"] > low[text]) & (held["doc"] <= high[text])):
            a, b = strings[text[k]]
            earlier = np.flatnonzero(holder[a:b] < held["doc"][k])
            gaps = np.flatnonzero(np.diff(earlier) > length)
            begin.append(earlier[np.append(0, gaps + 1)])
            end.append(earlier[np.append(gaps, -1)] + length)
            owner.append(np.full(len(gaps) + 1, k))
        owner, begin, end = (np.concatenate(c) for c in (owner, begin, end))
        order = np.lexsort((held["row"][owner], held["doc"][owner]))
        owner, begin, end = owner[order], begin[order], end[order]
        doc, row, start = (held[c][owner] for c in ("doc", "row", "start"))
        new = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(row) != 0))) if len(doc) else np.zeros(0, np.int64)
        cuts = np.append(new, len(doc)).astype(np.int32)
        ranges = [pa.ListArray.from_arrays(cuts, (start + c).astype(np.int32)) for c in (begin, end)]
        return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(row[new]), *ranges], ["doc_id", "row", "starts", "ends"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            sizes = np.cumsum(pa.compute.binary_length(table["body"]).to_numpy())
            begin = 0
            for a, b in group_ranges(table["group"].to_numpy()):
                if b == len(table) or sizes[b - 1] - (sizes[begin - 1] if begin else 0) >= _MERGED_BYTES:
                    yield settle(table.slice(begin, b - begin))
                    begin = b

    return find


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch["text"])
            starts, owner = flat_lists(batch["starts"])
            ends, _ = flat_lists(batch["ends"])
            # Ranges of another document whose row has the same hash are not this one's.
            own_id = flat_lists(batch["docs"])[0] == batch["doc_id"].to_numpy()[owner]
            starts, ends, owner = starts[own_id], ends[own_id], owner[own_id]
            firsts, holder = flat_lists(batch["firsts"])
            copy = np.diff(bounds) >= length
            copy[holder[firsts == batch["doc_id"].to_numpy()[holder]]] = False
            for i, j in pieces(bounds):
                x, own = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
                a, b = np.searchsorted(owner, [i, j])
                base = own[owner[a:b] - i]
                gone = mark(len(x), (base + starts[a:b]).astype(np.int64), (base + ends[a:b]).astype(np.int64)) | np.repeat(copy[i:j], np.diff(own))
                edge = np.zeros(len(x) + 1, bool)
                edge[own] = True
                opens = gone & (edge[:-1] | ~np.append(False, gone[:-1])) if len(x) else gone
                total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[own])
                offsets = np.append(0, np.cumsum(~gone))[own].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(i, j - i), pa.array(np.diff(own)), pa.array(total(gone)), pa.array(total(opens)),
                    pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(offsets), pa.py_buffer(x[~gone])]),
                ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the strings that a document with a smaller id holds, too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    ranges) and ``kept``, the bytes that stay, which may cut a character. Every
    string of ``length`` bytes (at least 24) counts, overlaps too, and strings are
    judged on the input. Null texts are empty. Rows without an id come after all
    others; rows that share an id take nothing from each other.
    """
    checkpoint_root(docs.sparkSession)
    text, doc_id = F.coalesce(F.col("text"), F.lit("")), F.col("doc_id").cast("long")
    row = F.xxhash64("doc_id", "digest")
    texts = docs.select(
        doc_id.alias("id"), F.coalesce(doc_id, F.lit((1 << 63) - 1)).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")
    )
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", row.alias("row"))
    texts = texts.select("id", "doc_id", row.alias("row"), "text")
    slices = slices_for(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    # All three joins take the same columns of the texts by the same key, so one shuffle serves them.
    distinct = texts.join(firsts.select("row").hint("shuffle_hash"), "row", "left_semi")
    sent = distinct.mapInArrow(_send_seeds(length, slices), "slice int, keys binary, docs binary, places binary")
    seeds = sent.groupBy("slice").applyInArrow(_shared_seeds, "row long, places array<int>, groups array<long>")
    seeds = seeds.groupBy("row").agg(F.flatten(F.collect_list("places")).alias("places"), F.flatten(F.collect_list("groups")).alias("groups"))
    passages = texts.join(seeds, "row").mapInArrow(
        _send_passages(length), "group long, body binary, holders binary"
    )
    repeats = passages.repartition("group").sortWithinPartitions("group").mapInArrow(
        _find_repeats(length), "doc_id long, row long, starts array<int>, ends array<int>"
    )
    none = F.array().cast("array<int>")
    found = repeats.withColumn("first", F.lit(None).cast("long")).unionAll(
        firsts.select("doc_id", "row", none.alias("starts"), none.alias("ends"), F.col("doc_id").alias("first"))
    )
    owners = F.flatten(F.collect_list(F.transform("starts", lambda _: F.col("doc_id")))).alias("docs")
    removed = found.groupBy("row").agg(
        owners, F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"),
        F.collect_list("first").alias("firsts"),
    )
    return texts.join(removed, "row", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
