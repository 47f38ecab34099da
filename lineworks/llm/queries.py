"""Corpus jobs bound to the tables of a data folder: ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.llm import (
    decontamination, digest_index, host_trust, kd_sharding, near_duplicates, quality_resampling, quality_rules, repeated_passages,
    source_mixing, suffix_dedup, token_counts, vector_clusters,
)
from lineworks.session import checkpoint_root
from lineworks.sources.tables import read_table


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str, index: str | None = None) -> DataFrame:
    """Which document stays for each distinct text.

    ``index`` is the location of a digest index that later batches go on using;
    without it a new one is made in the shared checkpoint folder.
    """
    index = index or f"{checkpoint_root(spark)}/digest-index-{uuid.uuid4().hex}"
    found = digest_index.deduplicate(read_table(spark, sf_dir, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of sources weighing 1, 2, 3 in turn takes from each document."""
    return source_mixing.mix_sources(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def balanced_shards(spark: SparkSession, sf_dir: str, n_shards: int = 8) -> DataFrame:
    """Shards of near equal bytes, along the metadata of documents."""
    placed = kd_sharding.shard_documents(read_table(spark, sf_dir, "documents"), n_shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log importance weight of every document, and whether the resampled corpus keeps it."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    weight, kept = quality_resampling.sampling(docs, labels)
    return docs.select("doc_id", weight.alias("log_weight"), kept.alias("kept"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that each document holds, in one piece or in several."""
    docs, items = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.benchmark_matches(docs, items)
    return found.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), F.array_max("matches.coverage").alias("coverage"),
        F.array_sort("matches.item_id").alias("item_ids"),
    )


# Hosts and paths that are decided by hand; the link graph judges all others.
URL_RULES = (
    host_trust.Rule("com", "/", True),
    host_trust.Rule("example.com", "/en/", False),
    host_trust.Rule("www.example.com", "/en/", True),
    host_trust.Rule("net", "/es/", False),
    host_trust.Rule("net", "/fr/", False),
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by rule or by the trust of its host."""
    return host_trust.judge_pages(read_table(spark, sf_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"), percent=85)


def repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in a 35-word window which occurs elsewhere, and what stays."""
    clean = repeated_passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"), window=35)
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 50-byte string of an earlier one, and what stays."""
    clean = suffix_dedup.remove_earlier_strings(read_table(spark, sf_dir, "documents"), length=50)
    return clean.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, sf_dir: str, k: int = 40, rounds: int = 5) -> DataFrame:
    """Cluster of every embedding and its squared distance from the centroid, with the sums over cluster and all."""
    found = vector_clusters.cluster_vectors(read_table(spark, sf_dir, "embeddings"), k, rounds)
    total = F.sum("inertia").over(Window.partitionBy())  # a row per cluster
    centroids = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )
    return found.vectors.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    judged = quality_rules.judge(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )
