"""Streaming weather jobs: running yearly extremes and the curated readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from lineworks.operators.upsert import merge_rows
from lineworks.plans.weather import merge_weather_batch
from lineworks.sources.weather import parse_weather_lines
from lineworks.streaming.common import landing_stream, run

WEATHER_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])


def extremes_batch(target: str, quarantine: str):
    """``foreachBatch`` step: fold a batch's yearly extremes into ``target``.

    The table itself is the state: a year's row is merged with the batch's
    maximum and minimum, and ``max``/``min`` give the same row when a batch is
    applied again, so late readings update old years and replays are harmless.
    Malformed lines go to ``quarantine/batch=<id>``, overwritten on replay.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_weather_lines(batch)
        parsed.where(F.col("status") == "malformed").select(
            "file_name", "line", "ingested_at", F.lit(batch_id).alias("batch")
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine)
        per_year = parsed.where(F.col("status") == "valid").groupBy("year").agg(
            F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature")
        )
        merge_extremes(per_year, target)

    return step


def merge_extremes(per_year: DataFrame, target: str) -> None:
    """Merge (year, max, min) rows into the extremes table by taking max and min per year."""

    def widest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("year").agg(
            F.max("max_temperature").alias("max_temperature"), F.min("min_temperature").alias("min_temperature")
        )

    # A prefix keeps partition values text when they are read back.
    merge_rows(per_year, target, F.concat(F.lit("y"), F.col("year")), "year_part", widest)


def start_temperature_extremes(
    spark: SparkSession, landing: str, checkpoint: str, target: str, quarantine: str, catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep yearly extremes in ``target`` current; malformed lines go to ``quarantine``."""
    lines = landing_stream(spark, landing, WEATHER_LINES_SCHEMA, files_per_batch)
    writer = lines.writeStream.foreachBatch(extremes_batch(target, quarantine))
    return run(writer, checkpoint, catch_up)


def start_weather_upsert(
    spark: SparkSession, landing: str, checkpoint: str, target: str, catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Merge each arriving batch into the curated readings table (latest version per key)."""
    lines = landing_stream(spark, landing, WEATHER_LINES_SCHEMA, files_per_batch)
    writer = lines.writeStream.foreachBatch(lambda batch, _id: merge_weather_batch(batch, target))
    return run(writer, checkpoint, catch_up)
