"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted
by digest. A new batch is reduced to its distinct digests, anti-joined with the
index by sort-merge (the index side needs neither exchange nor collection), and
what is new is appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.session import checkpoint_root
from lineworks.sinks.text import hadoop_fs

# Runs of space, TAB, LF, vertical tab, form feed and CR count as one space.
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_digest(text) -> F.Column:
    """SHA-256 (binary) of a text whose white-space runs are single spaces; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " "), 256))


def open_index(spark: SparkSession, location: str, buckets: int = 64) -> str:
    """Name of the index table stored at ``location``, created empty where there is none.

    ``buckets`` is fixed for the life of an index: take about one per GB of
    digests expected (30 million texts). The number is kept beside the data, as
    files read by another number would hide known texts: a ValueError.
    """
    fs, mark, _ = hadoop_fs(spark, f"{location}/_{int(buckets)}_buckets")
    if not fs.exists(mark):
        if fs.exists(mark.getParent()) and len(fs.listStatus(mark.getParent())):
            raise ValueError(f"the index at {location} was not made with {buckets} buckets")
        fs.create(mark).close()
    name = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
    )
    return name


def deduplicate(docs: DataFrame, index_location: str, buckets: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    Equal texts share ``keep_id``: the document an earlier batch has put into the
    index, else the smallest ``doc_id`` of this batch, which is added to it.
    ``group_size`` counts the batch's documents with the text. A row is ``kept``
    if it is that document (rows that repeat its id as well as its text are the
    same document). Null texts are equal to empty ones; a text whose ids are all
    null has a null ``keep_id`` and its rows are kept.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    index = open_index(spark, index_location, buckets)
    batch = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")).checkpoint()
    texts = batch.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    new = texts.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("first_id").alias("keep_id")).write.insertInto(index)
    # Both sides are plain exchanges, so a digest that very many rows share is split at run time.
    groups = texts.join(spark.table(index).hint("merge"), "digest").select("digest", "keep_id", "group_size").checkpoint()
    # The catalog forgets the table; its files stay at their location.
    spark.sql(f"DROP TABLE {index}")
    return batch.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
