"""Approximate and sampled answers with stated error bounds, all mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import whitespace_tokens, word_tokens

# Groups in which the sketches of all tasks are merged before the last merge.
_SKETCH_GROUPS = 64


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct word tokens (the empty token included).

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside 5% while each task holds a fixed-size register array.
    """
    words = lines.select(F.explode(word_tokens("line")).alias("word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct_words_estimate")
    )


def approx_top_words(
    lines: DataFrame,
    support: float = 0.001,
    max_error: float = 0.0005,
    tracked: int = 32768,
) -> DataFrame:
    """Frequent whitespace tokens with approximate counts, from a bounded sketch.

    Each task keeps a frequent-items sketch of ``tracked`` counters; the sketches are merged in
    groups and the groups' in a last task. The count error is below about ``3.5 / tracked`` of all
    occurrences (about 0.0001 here). Every word whose count reaches ``support``
    of all tokens is kept, and words are reported only when their estimate
    clears ``support - (support - max_error) / 2``, which excludes any word below
    ``max_error`` of all tokens.
    """
    k = int(2.0 / support) + 1
    words = lines.select(F.explode(whitespace_tokens("line")).alias("word"))
    groups = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)).alias("part")).agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch")
    )
    # Grouped by a constant, so that there is nothing to merge without any words.
    sketch = groups.groupBy(F.lit(0).alias("all")).agg(
        F.sum("n").alias("total"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})").alias("top"),
    )
    cut = support - (support - max_error) / 2.0
    items = sketch.select("total", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("total") * F.lit(cut)).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n_estimate")
    )


def line_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of lines, reproducible for a seed regardless of partitioning.

    A row is kept when a 64-bit hash of its line_id and the seed, mapped to
    [0, 1), falls below ``fraction``; the test is a plain filter that runs in
    the scan's task.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col("line_id"), F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    return lines.where(u < F.lit(fraction))


def approx_quantiles_by(
    df: DataFrame, key: str, value: str, quantiles: tuple[float, ...], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``; each result is an actual value.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group with rank
    error at most ``1 / accuracy`` of the group's rows.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(key).agg(q.alias("q"))
    return out.select(key, *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)])
