"""Stream sources, triggers and result tables shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lineworks.operators.upsert import merge_into


def landing_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path``, oldest first; a micro-batch takes ``files_per_batch`` or all that wait."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def run(writer: DataStreamWriter, checkpoint: str, catch_up: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Start a query; ``catch_up`` processes what has landed and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=every)
    return writer.start()


def upsert_absolute(target: str, keys: list[str], order: list[str], buckets: int = 16):
    """A ``foreachBatch`` function that upserts absolute values by key.

    The partition of a row is a hash bucket of its key, so every version of a
    key is rewritten in place; the greatest ``order`` value wins, which makes a
    replayed batch harmless.
    """

    def partition():
        return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, target, keys, order, partition, "key_bucket")

    return merge
