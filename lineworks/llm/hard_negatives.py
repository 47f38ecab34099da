"""Hard negatives for contrastive training: rows of another label that look much like the anchor.

Scores are exact integer inner products. Vectors are reduced modulo a few small primes,
so that a matrix product in single precision is exact for each prime, and the signed
score is rebuilt from its remainders (Chinese remaindering). Anchors are taken in pages
of bounded size that every task gets whole; a task sends only its best rows for each
anchor, and a window over those selects the final ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.vectors import LARGEST, integer_matrix, is_whole
from lineworks.session import checkpoint_root

# Anchors that all tasks hold at once, and the rows and anchors of one matrix product.
PAGE, _ROWS, _ANCHORS = 8192, 1024, 512
# Below all scores: not a score.
_NONE = -(1 << 62)


def moduli(width: int, largest: int) -> list[int]:
    """Primes for products of vectors of ``width`` components, with results up to ``largest`` in size.

    Sums of ``width`` products of remainders stay below 2**24, where single precision is exact.
    """
    top = 2 * math.isqrt((1 << 24) // width)
    primes = [p for p in range(top, 2, -1) if all(p % d for d in range(2, math.isqrt(p) + 1))]
    for n in range(1, len(primes) + 1):
        if math.prod(primes[:n]) > 2 * largest:
            return primes[:n]
    raise ValueError(f"vectors of {width} components are too wide")


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders between -p/2 and p/2."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def remainders(rows: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [((rows + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of the rows of two matrices, given as remainders.

    Digits of the result in a mixed radix follow one from another: what is left after the
    first digits, divided by their primes, has the next digit as its remainder.
    """
    digits: list[np.ndarray] = []
    for i, p in enumerate(primes):
        rest = _centred(_centred(a[i] @ b[i].T, p), p)
        for digit, q in zip(digits, primes):
            inverse = pow(q, -1, p)
            rest = _centred((rest - digit) * np.float32(inverse - p if 2 * inverse > p else inverse), p)
        digits.append(rest)
    return reduce(lambda value, i: value * primes[i] + digits[i].astype(np.int64), reversed(range(len(primes))), np.int64(0))


class _Best:
    """The ``k`` highest scores of each of ``n`` anchors, equal ones by smaller id, best first."""

    def __init__(self, k: int, n: int):
        self.scores, self.ids = np.full((k, n), _NONE), np.zeros((k, n), np.int64)

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each of up to _ROWS ids, which rise, and a column for each of ``anchors``."""
        k, highest = len(self.scores), scores.max(0)
        better = np.flatnonzero((highest > _NONE) & (highest >= self.scores[-1, anchors]))
        if not len(better):
            return
        at, scores = anchors[better], scores[:, better]
        # With the row in the low digits no two keys are equal, so exactly k are taken.
        keys = np.where(scores > _NONE, scores * _ROWS + np.arange(_ROWS - 1, _ROWS - 1 - len(ids), -1)[:, None], _NONE)
        if len(ids) > k:
            keys = np.partition(keys, len(ids) - k, axis=0)[-k:]
        scores = np.concatenate([self.scores[:, at], np.where(keys > _NONE, keys // _ROWS, _NONE)])
        ids = np.concatenate([self.ids[:, at], ids[np.where(keys > _NONE, _ROWS - 1 - keys % _ROWS, 0)]])
        order = np.lexsort((ids, -scores), axis=0)[:k]
        self.scores[:, at], self.ids[:, at] = np.take_along_axis(scores, order, 0), np.take_along_axis(ids, order, 0)


@dataclass
class _Page:
    """Anchors that tasks compare with all rows."""

    ids: np.ndarray
    labels: np.ndarray
    parts: list[np.ndarray]
    primes: list[int]
    scale: int

    def scores(self, anchors: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
        return products(rows, [p[anchors] for p in self.parts], self.primes)

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Ids, labels and remainders of up to _ROWS rows at a time, by rising id."""
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids = part["vec_id"].to_numpy()
                order = np.argsort(ids, kind="stable")
                rows = integer_matrix(part["vector"], self.scale, self.parts[0].shape[1])[order]
                yield ids[order], part["label"].to_numpy()[order], remainders(rows, self.primes)


def _positives(batches: Iterator[pa.RecordBatch], page: _Page, k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's own label among a task's rows."""
    best = _Best(k, len(page.ids))
    for ids, labels, rows in page.chunks(batches):
        for label in np.intersect1d(labels, page.labels):
            own, anchors = np.flatnonzero(labels == label), np.flatnonzero(page.labels == label)
            for at in range(0, len(anchors), _ANCHORS):
                some = anchors[at : at + _ANCHORS]
                scores = page.scores(some, [r[own] for r in rows])
                best.offer(some, np.where(ids[own, None] == page.ids[some], _NONE, scores), ids[own])
    found = best.scores > _NONE
    _, anchor = np.nonzero(found)
    yield pa.RecordBatch.from_pydict({"anchor": anchor, "positive_id": best.ids[found], "positive_score": best.scores[found]})


def _negatives(
    batches: Iterator[pa.RecordBatch], page: _Page, positives: _Best, k: int, low: int, high: int
) -> Iterator[pa.RecordBatch]:
    """For each anchor and positive, the best rows of other labels within the bounds among a task's rows."""
    real = positives.scores > _NONE
    least = np.where(real, -(-low * positives.scores // 100), 1)
    most = np.where(real, high * positives.scores // 100, 0)
    best = [_Best(k, len(page.ids)) for _ in real]
    for ids, labels, rows in page.chunks(batches):
        for at in range(0, len(page.ids), _ANCHORS):
            some = np.arange(at, min(at + _ANCHORS, len(page.ids)))
            scores = np.where(labels[:, None] == page.labels[some], _NONE, page.scores(some, rows))
            for own, a, b in zip(best, least[:, some], most[:, some]):
                own.offer(some, np.where((scores >= a) & (scores <= b), scores, _NONE), ids)
    for place, own in enumerate(best):
        found = own.scores > _NONE
        _, anchor = np.nonzero(found)
        yield pa.RecordBatch.from_pydict({
            "anchor_id": page.ids[anchor], "place": np.full(len(anchor), place, np.int32), "positive_id": positives.ids[place, anchor],
            "negative_id": own.ids[found], "positive_score": positives.scores[place, anchor], "negative_score": own.scores[found],
        })


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Rows of other labels that score between ``low`` and ``high`` percent of a positive, best first.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner product of the
    integers ``floor(scale * x)``; equal scores go by ``vec_id``. An anchor's positives are the
    ``positives`` best other rows of its label. Returns ``anchor_id``, ``positive_id``, ``rank`` (up to
    ``negatives``), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector or a component that is null or not finite take no part;
    a shorter vector counts as if it went on with zeros. Rows that repeat an id count each, but
    are one anchor. A positive with a score below zero has no negatives.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_whole(F.col("vector")))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.least(F.abs(x.cast("double")) * scale + 1, F.lit(float(LARGEST))), 2))
    width, largest = rows.agg(F.max(F.size("vector")), F.max(size)).first()
    # One task a core: each sends its best rows for every anchor.
    rows_by_core = rows.select("vec_id", "label", "vector").coalesce(spark.sparkContext.defaultParallelism)
    anchors = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).checkpoint()
    pages = -(-anchors.count() // PAGE)
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not pages or not width:
        return found
    anchors = anchors.repartition(pages).select("vec_id", "row.*", F.spark_partition_id().alias("page")).checkpoint()
    primes = moduli(width, int(largest))
    for number in range(pages):
        table = anchors.where(F.col("page") == number).toArrow().combine_chunks()
        parts = remainders(integer_matrix(table["vector"].combine_chunks(), scale, width), primes)
        page = _Page(table["vec_id"].to_numpy(), table["label"].to_numpy(), parts, primes, scale)
        near = rows_by_core.mapInArrow(partial(_positives, page=page, k=positives), "anchor long, positive_id long, positive_score long")
        order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
        chosen = near.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives).toArrow()
        best = _Best(positives, len(page.ids))
        at = chosen["place"].to_numpy(), chosen["anchor"].to_numpy()
        best.scores[at], best.ids[at] = chosen["positive_score"].to_numpy(), chosen["positive_id"].to_numpy()
        hard = rows_by_core.mapInArrow(
            partial(_negatives, page=page, positives=best, k=negatives, low=low, high=high),
            "anchor_id long, place int, positive_id long, negative_id long, positive_score long, negative_score long",
        )
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
        ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        found = found.unionAll(ranked.select(*found.columns).checkpoint())
    return found
