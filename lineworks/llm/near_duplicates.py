"""Near-duplicate groups by MinHash bands, odd sketches and exact confirmation.

1. Each text becomes its set of five-word shingles, of which only a MinHash
   signature is kept, cut into bands, and an odd sketch: the samples folded into a
   bitmap by parity, so the bits in which two sketches differ tell how many
   samples do. Texts with equal sets go on as one.
2. Texts that share a band are candidates. Their odd sketches are compared inside
   the tasks, where no pair leaves; texts that may be similar form clusters.
3. The full shingle sets of clustered texts meet once per cluster and confirm the
   links. Connected links are a group.

Buckets and clusters above a fixed size are compared block by block, each pair of
blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.flat_text import (
    ASCII_LOWER, SpanHasher, group_ranges, mix, pieces, split_words, text_buffer, whole_groups, within_documents, word_spans,
    word_windows,
)
from lineworks.operators.components import connected_components
from lineworks.session import checkpoint_root

SHINGLE_WORDS = 5
# 32 bands of 4 samples: a pair at similarity 0.8 shares no band once in 10 million.
BANDS, ROWS = 32, 4
_SAMPLES = BANDS * ROWS
_SKETCH_BITS = 1024
# Sketches may underestimate a similarity by this much (over four standard errors at 0.8).
_SKETCH_MARGIN = 0.17
# Texts of a block, and bytes of their shingle sets; a task compares two blocks at once.
_BLOCK, _BLOCK_BYTES = 2048, 32 << 20

_seeds = np.random.default_rng(19970601)
_FACTORS = _seeds.integers(0, 1 << 32, _SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _seeds.integers(0, 1 << 32, _SAMPLES, dtype=np.uint32)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, in order, and where each document's begin.

    A text with fewer words than a shingle has one, all its words; a text without words has none.
    """
    data = ASCII_LOWER[data]
    words = split_words(data, bounds)
    hashes = SpanHasher.of(data)(words.start, words.end)
    shingles = word_windows(hashes, SHINGLE_WORDS)
    whole = np.flatnonzero(within_documents(words.first, SHINGLE_WORDS, len(shingles)))
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    shingles = np.append(shingles[whole], word_spans(hashes, words.first[short], words.first[short + 1]))
    doc = np.append(np.searchsorted(words.first, whole, "right") - 1, short)
    order = np.lexsort((shingles, doc))
    shingles, doc = shingles[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(doc[new], np.arange(len(bounds)))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash samples, a row per document; every document has a shingle."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, _SAMPLES), np.uint32)
    for i in range(_SAMPLES):
        out[:, i] = np.minimum.reduceat(short * _FACTORS[i] + _SHIFTS[i], first[:-1])
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    parts = samples.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mix(keys ^ parts[:, :, i], i)
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples, a row of 64-bit words per document."""
    at = mix(samples.astype(np.uint64) | np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)) % np.uint64(_SKETCH_BITS)
    row = np.arange(len(samples), dtype=np.int64)[:, None] * _SKETCH_BITS
    odd = np.bincount((row + at.astype(np.int64)).ravel(), minlength=len(samples) * _SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(-1, _SKETCH_BITS), axis=1).view(np.uint64)


def differing_bits(similarity: float) -> float:
    """Bits in which the sketches of two sets of this similarity differ on average."""
    samples = 2 * _SAMPLES * (1 - similarity)
    return _SKETCH_BITS / 2 * (1 - np.exp(-2 * samples / _SKETCH_BITS))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffer(batch["text"])
        for i, j in pieces(bounds):
            shingles, first = shingle_sets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            count = np.diff(first)
            some = np.flatnonzero(count)
            first = np.append(first[some], len(shingles))
            n = len(some)
            keys, sketches, digests = np.zeros((0, BANDS), np.int64), np.zeros((0, _SKETCH_BITS // 64), np.uint64), np.zeros((0, 2), np.uint64)
            if n:
                samples = signatures(shingles, first)
                keys, sketches = band_keys(samples), odd_sketches(samples)
                digests = np.stack([np.add.reduceat(mix(shingles, k), first[:-1]) for k in (7, 8)], axis=1)
            places = np.full(j - i, -1)
            places[some] = np.arange(n)
            pick = pa.array(places, mask=places < 0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(i, j - i), "n_shingles": pa.array(count.astype(np.int64)),
                "digest": pa.array([d.tobytes() for d in digests], pa.binary()).take(pick),
                "bands": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, keys.ravel()).take(pick),
                "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()).take(pick),
            })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffer(batch["text"])
        for i, j in pieces(bounds):
            shingles, first = shingle_sets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_pydict({"doc": batch["doc"].slice(i, j - i), "body": pa.array(sets, pa.binary())})


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key``, those whose key is not alone."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        keys = batch["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        paired = np.append(same, False) | np.append(False, same)
        if last is not None and last_paired:
            paired[0] = True
        yield batch.slice(0, len(keys) - 1).filter(pa.array(paired[:-1])) if len(keys) else batch
        last, last_paired = batch.slice(len(keys) - 1), bool(len(keys) and paired[-1])
    if last is not None and last.num_rows and last_paired:
        yield last


def _stars(links: Callable[[list[bytes], np.ndarray], np.ndarray]):
    """A map over sorted cells: (document, smallest document linked with it) for each cell."""

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells, docs = table["cell"].to_numpy(), table["doc"].to_numpy()
            sides, bodies = table["side"].to_numpy(), table["body"]
            node, root = [], []
            for a, b in group_ranges(cells):
                if b - a > 1:
                    order = np.argsort(docs[a:b], kind="stable")
                    label = links([bodies[a + int(k)].as_buffer() for k in order], sides[a:b][order])
                    linked = np.flatnonzero(label != np.arange(b - a))
                    node.append(docs[a:b][order][linked])
                    root.append(docs[a:b][order][label[linked]])
            if node:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(node)), pa.array(np.concatenate(root))], ["doc", "root"])

    return stars


def _components(n: int, sides: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each member's component; only pairs not yet connected are compared.

    ``sides`` is 0 and 1 where two blocks meet, and only pairs across count; 2 where a block meets itself.
    """
    label = np.arange(n)
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        others = others[(label[others] != label[i]) & ((sides[others] != sides[i]) | (sides[i] == 2))]
        if len(others):
            found = np.unique(label[others[linked(i, others)]])
            if len(found):
                found = np.append(found, label[i])
                label[np.isin(label, found)] = found.min()
    return label


def _by_sketch(similarity: float):
    most = differing_bits(similarity - _SKETCH_MARGIN)

    def links(bodies: list, sides: np.ndarray) -> np.ndarray:
        sketches = np.stack([np.frombuffer(b, np.uint64) for b in bodies])
        return _components(len(bodies), sides, lambda i, js: np.bitwise_count(sketches[js] ^ sketches[i]).sum(1, dtype=np.int64) <= most)

    return links


def _by_set(percent: int):
    def links(bodies: list, sides: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(b, np.uint64) for b in bodies]
        sizes = np.array([len(s) for s in sets])
        names, ids = np.unique(np.concatenate(sets), return_inverse=True)
        first = np.append(0, np.cumsum(sizes))
        own = np.zeros(len(names), bool)

        def linked(i: int, js: np.ndarray) -> np.ndarray:
            mine = ids[first[i] : first[i + 1]]
            own[mine] = True
            js_fit = js[100 * np.minimum(sizes[js], sizes[i]) >= percent * np.maximum(sizes[js], sizes[i])]
            common = np.array([np.count_nonzero(own[ids[first[j] : first[j + 1]]]) for j in js_fit]) if len(js_fit) < 64 else (
                np.add.reduceat(own[ids], first[:-1], dtype=np.int64)[js_fit]
            )
            own[mine] = False
            out = np.zeros(len(js), bool)
            if len(js_fit):
                out[np.searchsorted(js, js_fit)] = 100 * common >= percent * (sizes[js_fit] + sizes[i] - common)
            return out

        return _components(len(bodies), sides, linked)

    return links


def _compare(members: DataFrame, bodies: DataFrame, links) -> DataFrame:
    """Links inside groups: ``members`` has ``key``, ``doc`` and ``size``, ``bodies`` has ``doc`` and ``body``.

    A group above _BLOCK members or _BLOCK_BYTES is cut into blocks by a hash; each pair of blocks is a cell.
    """
    blocks = F.greatest(F.count(F.lit(1)) / _BLOCK, F.sum("size") / _BLOCK_BYTES)
    blocks = members.groupBy("key").agg(F.ceil(blocks).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    cells = members.join(blocks, "key").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1)
    # Two blocks meet in one cell; a block meets itself in another.
    cells = cells.select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"), "doc", side.alias("side"))
    placed = cells.join(bodies, "doc").repartition("cell").sortWithinPartitions("cell")
    return placed.select("cell", "doc", "side", "body").mapInArrow(_stars(links), "doc long, root long")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their shingles are the same to ``percent`` or more
    (intersection over union; 80 at least, for which the bands are laid out), and
    ``component_id`` is the smallest ``doc_id`` that links lead to. The document
    with that id is ``kept``. Null texts and texts without words are linked with
    nothing. Rows that repeat an id stand for one document; rows without an id
    join a group of equal texts but never lead it.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    profiles = texts.mapInArrow(_profile, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary").checkpoint()
    # Equal sets have equal bands and sketches, so any row of a set can speak for it.
    sets = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("sketch").alias("body"), F.first("n_shingles").alias("n_shingles")
    ).checkpoint()
    keys = sets.select(F.explode("bands").alias("key"), "doc").repartition("key").sortWithinPartitions("key")
    buckets = keys.mapInArrow(_shared_keys, "key long, doc long").checkpoint()
    likely = connected_components(_compare(buckets.withColumn("size", F.lit(_SKETCH_BITS // 8)), sets.select("doc", "body"), _by_sketch(percent / 100)))
    sizes = sets.select("doc", (8 * F.col("n_shingles")).alias("size"))
    clusters = likely.select(F.col("component").alias("key"), F.col("node").alias("doc")).join(sizes, "doc").checkpoint()
    clustered = texts.withColumnRenamed("doc_id", "doc").join(clusters.select("doc"), "doc", "left_semi")
    bodies = clustered.mapInArrow(_sets, "doc long, body binary")
    groups = connected_components(_compare(clusters, bodies, _by_set(percent)))
    leaders = sets.select("digest", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    leaders = leaders.select("digest", F.coalesce("component", "doc").alias("component_id")).checkpoint()
    return profiles.select("doc_id", "n_shingles", "digest").join(leaders, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.col("component_id").isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows and columns of ``docs`` with one document left of each group; see ``near_duplicate_groups``.

    Of rows that repeat an id one stays. Rows without an id all stay: nothing tells them apart.
    """
    groups = near_duplicate_groups(docs, percent)
    kept = groups.filter("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_kept_id")).distinct()
    one = docs.join(kept, F.col("doc_id") == F.col("_kept_id"), "left_semi").dropDuplicates(["doc_id"])
    return one.unionAll(docs.filter("doc_id IS NULL"))
