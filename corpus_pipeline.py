"""From raw documents to sharded training text, one stage after another.

Each stage takes what its predecessor has kept, as a table of ``documents``, and
the data folder with the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lineworks.llm.decontamination import drop_contaminated
from lineworks.llm.kd_sharding import with_shards
from lineworks.llm.near_duplicates import drop_near_duplicates
from lineworks.llm.quality_resampling import resample
from lineworks.llm.source_mixing import take_mixture
from lineworks.session import checkpoint_root
from lineworks.sources.tables import read_table

SHARD_BYTES = 64 << 20


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and junk, as the labelled documents show them."""
    return resample(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that share 80 % of their five-word shingles."""
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return take_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document a shard of about SHARD_BYTES of text."""
    return with_shards(docs, target_bytes=SHARD_BYTES)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages; each stage's result is a table in the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
