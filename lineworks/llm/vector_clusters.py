"""k-means over vectors in blocks, whose bounding boxes tell which centroids can be nearest.

Vectors are laid out once along a Hilbert curve through the components that vary
most, and cut into blocks that know their bounding box. In each round a block first
drops the centroids that are farther than another one from every point of its box,
then compares its vectors with those left. All arithmetic is in integers, so the
result depends neither on the blocks nor on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.vectors import integer_matrix, is_whole
from lineworks.session import checkpoint_root

BLOCK = 1024
# The curve runs through so many components, each cut into 2**4 steps: a key of 60 bits.
_CURVE_DIMENSIONS, _CURVE_BITS = 15, 4


class Clusters(NamedTuple):
    """``vectors``: vec_id, cluster, distance; ``centroids``: cluster, centroid, n, inertia, a row per cluster."""

    vectors: DataFrame
    centroids: DataFrame


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of each row of ``cells``, whose columns count from 0 to 2**bits - 1.

    From the coarsest bit down, each half-space is mirrored or turned so that the curve
    inside it begins where the one before has ended; the Gray code of what remains is the place.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for row in x:
            upper = (row >> bit & 1).astype(bool)
            turned = np.where(upper, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(upper, below, turned)
            row ^= turned
    x = np.bitwise_xor.accumulate(x)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def _moments(batches: Iterator[pa.RecordBatch], scale: int, width: int) -> Iterator[pa.RecordBatch]:
    """Number, sums and sums of squares of a task's vectors."""
    n, sums, squares = 0, np.zeros(width), np.zeros(width)
    for batch in batches:
        rows = integer_matrix(batch["vector"], scale, width).astype(np.float64)
        n, sums, squares = n + len(rows), sums + rows.sum(0), squares + (rows * rows).sum(0)
    yield pa.RecordBatch.from_pydict({"dimension": np.arange(width), "n": np.full(width, n), "s": sums, "s2": squares})


def _place(batches: Iterator[pa.RecordBatch], scale: int, width: int, along: list[int], low: np.ndarray, step: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = integer_matrix(batch["vector"], scale, width)
        cells = np.clip((rows[:, along] - low) // step, 0, (1 << _CURVE_BITS) - 1)
        yield pa.RecordBatch.from_pydict({
            "vec_id": batch["vec_id"], "key": hilbert_keys(cells, _CURVE_BITS), "body": pa.array([r.tobytes() for r in rows.astype(np.int32)], pa.binary()),
        })


def _matrix(bodies: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(bodies.to_pylist()), np.int32).reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            rows = _matrix(part["body"], width)
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), "body": [rows.tobytes()],
                "low": [rows.min(0).tobytes()], "high": [rows.max(0).tobytes()],
            })


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some point between ``low`` and ``high``.

    How much farther centroid c is than another one, r, is linear in the point, so
    its least value over the box is found component by component. With the centroid
    nearest to the box's middle as r, c stays unless it is farther everywhere.
    """
    reference = centroids[((2 * centroids - low - high) ** 2).sum(1).argmin()]
    slope = 2 * (centroids - reference)
    nearer_by = np.where(slope > 0, slope * high, slope * low).sum(1) + (reference**2).sum() - (centroids**2).sum(1)
    return np.flatnonzero(nearer_by >= 0)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the nearest centroid, the first of several, and its squared distance.

    Up to 512 components of the largest size, every number here is an exact float.
    """
    rows, centroids = rows.astype(np.float64), centroids.astype(np.float64)
    distance = (rows * rows).sum(1)[:, None] - 2 * (rows @ centroids.T) + (centroids * centroids).sum(1)
    best = distance.argmin(1)
    return best, distance[np.arange(len(rows)), best].astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            low, high = (np.frombuffer(batch[c][i].as_py(), np.int32).astype(np.int64) for c in ("low", "high"))
            rows = np.frombuffer(batch["body"][i].as_py(), np.int32).reshape(-1, len(low)).astype(np.int64)
            some = candidates(low, high, centroids)
            best, distance = nearest(rows, centroids[some])
            yield batch["ids"][i].values, rows, some[best], distance


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for _, rows, cluster, _ in _assigned(batches, centroids):
        n += np.bincount(cluster, minlength=len(n))
        np.add.at(total, cluster, rows)
    some = np.flatnonzero(n)
    yield pa.RecordBatch.from_pydict({"cluster": some.astype(np.int32), "n": n[some], "total": pa.array(total[some].tolist(), pa.list_(pa.int64()))})


def _labels(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster, distance in _assigned(batches, centroids):
        yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": cluster.astype(np.int32), "distance": distance})


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 2, scale: int = 256, width: int = 64) -> Clusters:
    """k-means of ``vectors`` (``vec_id``, ``embedding``) on the integers ``floor(scale * x)``.

    Only vectors of ``width`` components (512 at most), all of them finite, take part. The first
    centroids are the ``k`` vectors whose SHA-256 of ``<seed>:<vec_id>`` is smallest. Each
    of ``rounds`` rounds assigns every vector to the nearest one (the smaller number if
    several are) and moves centroids to the mean of their vectors, rounded down; one
    without vectors stays. With fewer than ``k`` vectors there are as many clusters, with
    none no rows. Rows that repeat an id count each; rows without an id begin no cluster
    while others can.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    rows = rows.where((F.size("vector") == width) & is_whole(F.col("vector")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(k).toArrow()
    if not len(first):
        empty = spark.createDataFrame([], "cluster int, centroid array<long>, n long, inertia long")
        return Clusters(spark.createDataFrame([], "vec_id long, cluster int, distance long"), empty)
    centroids = integer_matrix(first["vector"].combine_chunks(), scale, width)

    moments = rows.mapInArrow(partial(_moments, scale=scale, width=width), "dimension long, n long, s double, s2 double")
    spread = moments.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("s2").alias("s2")).select(
        "dimension", (F.col("s") / F.col("n")).alias("mean"), F.sqrt(F.greatest(F.col("s2") / F.col("n") - (F.col("s") / F.col("n")) ** 2, F.lit(0.0))).alias("sd")
    ).orderBy(F.desc("sd"), "dimension").limit(_CURVE_DIMENSIONS).collect()
    along = [r.dimension for r in spread]
    low = np.array([r.mean - 2 * r.sd for r in spread])
    step = np.array([max(4 * r.sd, 1.0) for r in spread]) / (1 << _CURVE_BITS)
    placed = rows.mapInArrow(partial(_place, scale=scale, width=width, along=along, low=low, step=step), "vec_id long, key long, body binary")
    # The id also divides the order, so that very many copies of a vector don't meet in one task.
    ordered = placed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    blocks = ordered.mapInArrow(partial(_blocks, width=width), "ids array<long>, body binary, low binary, high binary").checkpoint()

    for _ in range(rounds):
        sums = blocks.mapInArrow(partial(_sums, centroids=centroids), "cluster int, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")
        )
        centroids = centroids.copy()
        for r in sums.collect():
            centroids[r.cluster] = np.array(r.total) // r.n
    labelled = blocks.mapInArrow(partial(_labels, centroids=centroids), "vec_id long, cluster int, distance long").checkpoint()
    found = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia"))
    none = F.lit(0).cast("long")
    return Clusters(labelled, found.join(sizes, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("n", none).alias("n"), F.coalesce("inertia", none).alias("inertia")
    ))
