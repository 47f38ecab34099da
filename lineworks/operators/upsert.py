"""Merging batches into a curated Parquet table keyed by a business key.

The table is partitioned by a column derived from the key alone, so all rows of a
key lie in the same partition. A merge reads the partitions that its batch touches,
combines their rows with the batch and writes the result into new folders. Then one
small file, which names the current folder of each partition, is replaced. A merge that
stops anywhere before has changed nothing, so it can simply be run again; readers see
the table before or after a merge, never between.

The rule that combines rows must give the same result when a batch is merged twice.
A table has one writer at a time. Folders that a merge has replaced are removed by the
next merge of the same process; those of earlier runs stay for the table's owner to
clear away.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from lineworks.operators.weather import latest_versions
from lineworks.session import checkpoint_root
from lineworks.sinks.text import hadoop_fs, move_onto

_POINTER = "_current.json"
# Folders that this process has written, and those of them that its last merge has replaced.
_written: set[str] = set()
_replaced: dict[str, list[str]] = {}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table: a folder with at least one visible entry."""
    fs, p, _ = hadoop_fs(spark, path)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def _current_folders(spark: SparkSession, target: str) -> dict[str, str]:
    """Folder, below ``target``, of each partition by its name; none where there is no table yet."""
    fs, pointer, jvm = hadoop_fs(spark, f"{target}/{_POINTER}")
    if not fs.exists(pointer):
        return {}
    stream = fs.open(pointer)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, target: str, folders: dict[str, str]) -> None:
    """Make ``folders`` the table's current ones, in one step."""
    staged = f"{target}/_next-{uuid.uuid4().hex}"
    fs, path, _ = hadoop_fs(spark, staged)
    stream = fs.create(path)
    stream.write(bytearray(json.dumps(folders), "utf-8"))
    stream.close()
    move_onto(spark, staged, f"{target}/{_POINTER}")


def merge_rows(
    batch: DataFrame, target: str, partition: Column, partition_name: str, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge ``batch`` into the table at ``target``.

    ``combine`` gets the table's rows and the batch's together, for the partitions that the
    batch touches, and returns what these partitions hold from then on. ``partition``
    is computed from key columns only.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    batch = batch.checkpoint()
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    touched = [r[0] for r in batch.select(partition.cast("string")).distinct().collect()]  # a value per partition
    if not touched:
        return
    folders = _current_folders(spark, target)
    old = [folders[n] for n in (names.getPartitionPathString(partition_name, v) for v in touched) if n in folders]
    rows = spark.read.parquet(*[f"{target}/{f}" for f in old]).unionByName(batch) if old else batch
    version = f"version-{uuid.uuid4().hex}"
    # Small partitions share a task, large ones are cut into several.
    merged = combine(rows).withColumn(partition_name, partition).hint("rebalance", partition_name)
    merged.write.partitionBy(partition_name).parquet(f"{target}/{version}")
    fs, path, jvm = hadoop_fs(spark, f"{target}/{version}")
    new = {s.getPath().getName(): f"{version}/{s.getPath().getName()}" for s in fs.listStatus(path) if s.isDirectory()}
    _switch(spark, target, folders | new)
    _written.update(f"{target}/{f}" for f in new.values())
    for folder in _replaced.pop(target, []):
        fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)
    _replaced[target] = [f for f in (f"{target}/{f}" for f in old) if f in _written]
    _written.difference_update(_replaced[target])


def merge_into(
    batch: DataFrame, target: str, keys: list[str], order: list[str], partition: Callable[[], Column], partition_name: str = "part"
) -> None:
    """Merge ``batch`` into the table at ``target``: insert new keys, replace older versions.

    ``order`` names the columns that decide the current version (greatest wins,
    compared in sequence).
    """
    merge_rows(batch, target, partition(), partition_name, partial(latest_versions, keys=keys, order=order))


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a merged table."""
    folders = _current_folders(spark, target)
    if not folders:
        raise FileNotFoundError(f"no merged table at {target}")
    return spark.read.parquet(*[f"{target}/{f}" for f in folders.values()])
