"""Quality filtering by importance resampling.

Two generative models over hashed n-grams, one of text labelled as good and one of
all labelled text, give each document the logarithm of their likelihood ratio. The
documents are then resampled by Gumbel top-k: random keys that favour likely good
text, of which the k largest stay. Documents without a label are no evidence, so a
text is not rejected for being frequent and unlabelled. Both models come from one
pass over the labelled documents; only their fixed-size tables of ratios travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.flat_text import ASCII_LOWER, SpanHasher, mix, pieces, text_buffer
from lineworks.session import checkpoint_root

BUCKET_BITS = 20
_SLICES = 64
# A word this often in a row is one n-gram of its own, whatever the word.
_REPEATS = 5
_REPEATED = np.uint64(0x5DEECE66D5DEECE6)
# An n-gram speaks against a document only if good text has it e ** MARGIN times less
# often than expected, and chance would do that less than once in e ** CERTAINTY n-grams.
CERTAINTY, MARGIN = 14.0, 2.0
# Labelled documents used to fit; the number of documents scored has no limit.
MAX_LABELS = 1_000_000

_KIND = np.full(256, 2, np.uint8)  # 0 white space, 1 letters and digits, 2 punctuation
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def hashed_ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and document of each distinct n-gram: lower-cased words, runs of punctuation, repetition.

    An n-gram has a bucket in each of two tables, which rarely shares both with another.
    """
    if not len(data):
        return np.zeros((2, 0), np.int64), np.zeros(0, np.int64)
    kind = _KIND[data]
    new = np.zeros(len(data) + 1, bool)
    new[bounds] = True
    new[1:-1] |= kind[1:] != kind[:-1]
    start = np.flatnonzero(new[:-1])
    end = np.append(start[1:], len(data))
    start, end = start[kind[start] > 0], end[kind[start] > 0]
    grams = mix(SpanHasher.of(ASCII_LOWER[data])(start, end))
    doc = np.searchsorted(bounds, start, "right") - 1
    words = kind[start] == 1
    word, owner = grams[words], doc[words]
    n = max(len(word) - _REPEATS + 1, 0)
    same = owner[:n] == owner[len(owner) - n :]
    for i in range(1, _REPEATS):
        same &= word[:n] == word[i : i + n]
    grams = np.append(grams, np.full(same.sum(), _REPEATED))
    doc = np.append(doc, owner[:n][same])
    key = np.unique(doc.astype(np.uint64) << np.uint64(2 * BUCKET_BITS) | grams >> np.uint64(64 - 2 * BUCKET_BITS)).astype(np.int64)
    return np.stack([key >> BUCKET_BITS, key]) & ((1 << BUCKET_BITS) - 1), key >> 2 * BUCKET_BITS


def _batch_ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = text_buffer(texts)
    for i, j in pieces(bounds):
        yield i, j, *hashed_ngrams(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])


def _against(good: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """Log ratio of each bucket from its good and bad texts, 0 where they are no evidence against a text."""
    n = good + bad
    expected = n * share
    ratio = np.log((good + 0.5) / (expected + 0.5)) + MARGIN
    # The Chernoff bound on the chance of so few good texts among n.
    surprise = good * np.log(np.maximum(good, 1) / np.maximum(expected, 1e-9)) + bad * np.log(np.maximum(bad, 1) / np.maximum(n - expected, 1e-9))
    return np.where((good < expected) & (surprise >= CERTAINTY), np.minimum(ratio, 0), 0).astype(np.float32)


def log_ratios(docs: DataFrame, good_ids: np.ndarray, bad_ids: np.ndarray) -> np.ndarray:
    """Per table and n-gram bucket, the log of its frequency in good documents over that in good and bad ones."""
    share = len(good_ids) / max(len(good_ids) + len(bad_ids), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            for kind, chosen in enumerate((good_ids, bad_ids)):
                for _, _, buckets, _ in _batch_ngrams(batch["text"].filter(pa.array(np.isin(ids, chosen)))):
                    for table in range(2):
                        np.add.at(counts[kind, table], buckets[table], 1)
        parts = counts.reshape(2, 2, _SLICES, -1).transpose(2, 0, 1, 3)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(range(_SLICES), pa.int32()), "counts": pa.array([p.tobytes() for p in parts], pa.binary()),
        })

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, at = 0, None
        for part in parts:
            for at, counts in zip(part["slice"].to_pylist(), part["counts"].to_pylist()):
                total = total + np.frombuffer(counts, np.int32).astype(np.int64)
        ratio = _against(*total.reshape(2, -1), share)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([at], pa.int32()), "ratios": pa.array([ratio.tobytes()], pa.binary())})

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = counted.mapInArrow(count, "slice int, counts binary")
    merged = counted.groupBy("slice").applyInArrow(merge, "slice int, ratios binary").collect()  # 8 MB at any size
    ratios = np.zeros((2, _SLICES, (1 << BUCKET_BITS) // _SLICES), np.float32)
    for row in merged:
        ratios[:, row["slice"]] = np.frombuffer(row["ratios"], np.float32).reshape(2, -1)
    return ratios.reshape(2, -1)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of a whole text: 0 for text like the good one, below 0 for the rest."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for i, j, buckets, doc in _batch_ngrams(texts):
            # Only what both tables hold against an n-gram counts.
            out[i:j] = np.bincount(doc, np.maximum(ratios[0][buckets[0]], ratios[1][buckets[1]]), minlength=j - i)
        return pa.array(out)

    return weigh(F.coalesce(text, F.lit("")))


def _boundary(weights: DataFrame, labels: DataFrame) -> float:
    """The log weight that best separates labelled good documents from the others."""
    step = 0.1
    steps = (
        weights.join(labels, "doc_id").groupBy(F.greatest(F.round(F.col("log_weight") / step), F.lit(-500.0)).alias("at"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("at").collect()  # 501 rows at most
    )
    at = np.array([r["at"] for r in steps])
    good, bad = (np.array([r[k] for r in steps], float) for k in ("good", "bad"))
    if not good.sum() or not bad.sum():
        return -np.inf
    # Lost good share and kept bad share for a boundary below each step.
    loss = np.append(0, np.cumsum(good)[:-1]) / good.sum() + np.cumsum(bad[::-1])[::-1] / bad.sum()
    best = int(np.argmin(loss))
    return float((at[best] + (at[best - 1] if best else at[best] - 1)) / 2 * step)


def sampling(docs: DataFrame, labels: DataFrame, temperature: float = 0.05, seed: int = 0) -> tuple[Column, Column]:
    """Log importance weight of the rows of ``docs``, and whether the resampled corpus has them.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; good documents have 1 and
    0, and rows with a null are left out. Up to MAX_LABELS labelled documents,
    chosen by a hash of their id, fit the models. k is the number of documents on
    the good side of the boundary that separates the labelled ones best. The keys
    are the log weight over ``temperature`` plus Gumbel noise, so a low temperature
    keeps nearly the k best and a high one samples more freely. The k-th key comes
    from a distributed quantile; k is met within a millionth of all documents. Null
    and empty texts weigh 0. Without labels of both kinds every document stays.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    share = min(1.0, 0.99 * MAX_LABELS / max(labels.count(), 1))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed + 1)), 11) / F.lit(float(1 << 53))
    labels = labels.filter(chance < share).checkpoint()
    doc_id = F.col("doc_id").cast("long")
    # Copies of a text are one piece of evidence.
    texts = docs.select(doc_id.alias("doc_id"), F.xxhash64("text").alias("digest")).join(labels, "doc_id")
    fitted = texts.groupBy("digest", "good").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "good").toArrow()  # MAX_LABELS rows at most
    ids, good = fitted["doc_id"].to_numpy(), fitted["good"].to_numpy()
    weight = log_weight(F.col("text"), log_ratios(docs, np.sort(ids[good]), np.sort(ids[~good])))
    weights = docs.select(doc_id.alias("doc_id"), weight.alias("log_weight")).checkpoint()
    noise = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53)) + F.lit(2.0**-54)
    key = lambda log_weight: log_weight / F.lit(temperature) - F.log(-F.log(noise))
    boundary = _boundary(weights, labels)
    n, k = weights.agg(F.count(F.lit(1)), F.count_if(F.col("log_weight") >= boundary)).first()
    if k == n:
        return weight, F.lit(True)
    least = weights.agg(F.percentile_approx(key(F.col("log_weight")), F.lit(1 - k / n), F.lit(1_000_000))).first()[0]
    return weight, key(weight) > F.lit(float(least))


def resample(docs: DataFrame, labels: DataFrame, temperature: float = 0.05, seed: int = 0) -> DataFrame:
    """The rows and columns of ``docs`` that the resampled corpus has; see ``sampling``."""
    return docs.filter(sampling(docs, labels, temperature, seed)[1])
