"""Streaming incident jobs: running offense counts, assault alerts, the live map
layer and hourly windows closed by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from lineworks.functions import incidents as I
from lineworks.operators.history import merge_bursts
from lineworks.operators.incidents import incidents_by_offense, incidents_within_radius
from lineworks.operators.kml import kml_documents, kml_placemarks
from lineworks.operators.upsert import table_exists
from lineworks.sinks.text import write_single_text_file
from lineworks.sources.incidents import parse_incident_lines
from lineworks.streaming.common import landing_stream, run, upsert_absolute

INCIDENT_LINES_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])


def start_offense_counts(
    spark: SparkSession, landing: str, checkpoint: str, target: str, catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Running rows per exact offense text, kept in the state store and upserted."""
    records = parse_incident_lines(landing_stream(spark, landing, INCIDENT_LINES_SCHEMA, files_per_batch))
    counts = records.where(F.col("status") == "ok").groupBy("offense").agg(F.count("*").alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_absolute(target, ["offense"], ["n"]))
    return run(writer, checkpoint, catch_up)


def _qualifying(records: DataFrame, radius_m: float = 200.0) -> DataFrame:
    return incidents_within_radius(incidents_by_offense(records), radius_m=radius_m)


def alert_batch(target: str):
    """``foreachBatch`` step: alert once per distinct qualifying line.

    A batch's lines are reduced to their first arrival, then lines already
    alerted by earlier batches are removed with an anti-join; the alerts land in
    ``target/batch=<id>``, overwritten if the batch is replayed, and earlier
    batches are the only ones consulted, so a replay cannot suppress itself.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hits = _qualifying(parse_incident_lines(batch)).groupBy("line").agg(
            F.min("ingested_at").alias("ingested_at"),
            F.first("ccr").alias("ccr"),
            F.first("distance_m").alias("distance_m"),
        )
        if table_exists(spark, target):
            seen = spark.read.parquet(target).where(F.col("batch") < batch_id).select("line")
            hits = hits.join(seen, "line", "left_anti")
        hits.select("line", "ccr", "distance_m", "ingested_at", F.lit(batch_id).alias("batch")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target)

    return step


def start_assault_alerts(
    spark: SparkSession, landing: str, checkpoint: str, target: str, catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append one alert per distinct qualifying line to ``target`` as extracts arrive."""
    lines = landing_stream(spark, landing, INCIDENT_LINES_SCHEMA, files_per_batch)
    return run(lines.writeStream.foreachBatch(alert_batch(target)), checkpoint, catch_up)


def kml_refresh_batch(placemark_store: str, document: str, radius_m: float = 200.0):
    """``foreachBatch`` step: store the batch's placemarks and, when there are new
    ones, rebuild the document from the whole store and swap the file in place."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = kml_placemarks(_qualifying(parse_incident_lines(batch), radius_m)).withColumn(
            "batch", F.lit(batch_id)
        ).checkpoint()
        if fresh.isEmpty():
            return
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
            placemark_store
        )
        everything = spark.read.parquet(placemark_store).where(F.col("batch") <= batch_id)
        doc = kml_documents(everything, shards=1).select("kml")
        write_single_text_file(spark, doc, document, replace=True)

    return step


def start_kml_refresh(
    spark: SparkSession, landing: str, checkpoint: str, placemark_store: str, document: str, catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Rebuild and atomically replace ``document`` whenever new qualifying incidents arrive."""
    lines = landing_stream(spark, landing, INCIDENT_LINES_SCHEMA, files_per_batch)
    return run(lines.writeStream.foreachBatch(kml_refresh_batch(placemark_store, document)), checkpoint, catch_up)


def hourly_window_stream(records: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Incidents per offense and hour of report time; a window closes once the
    watermark (latest report time seen minus ``lateness``) passes its end, and
    reports older than the watermark are dropped.

    Watermarks need a zoned timestamp, so the zone-less report time is read as
    UTC for windowing (exact, no daylight-saving shifts) and window bounds are
    turned back into zone-less times.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = records.where((F.col("status") == "ok") & F.col("reported").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.col("reported")))
    )
    windowed = rows.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", "1 hour").alias("w"), "offense"
    ).agg(F.count("*").alias("n"))
    return windowed.select(
        "offense",
        F.timestamp_add("SECOND", F.unix_seconds(F.col("w.start")), epoch).alias("window_start"),
        F.timestamp_add("SECOND", F.unix_seconds(F.col("w.end")), epoch).alias("window_end"),
        "n",
    )


def start_hourly_windows(
    spark: SparkSession, landing: str, checkpoint: str, target: str, lateness: str = "1 day", catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append closed hourly windows to the Parquet folder ``target``."""
    records = parse_incident_lines(landing_stream(spark, landing, INCIDENT_LINES_SCHEMA, files_per_batch))
    writer = hourly_window_stream(records, lateness).writeStream.format("parquet").option("path", target)
    return run(writer.outputMode("append"), checkpoint, catch_up)


def start_offense_bursts(
    spark: SparkSession, landing: str, checkpoint: str, target: str, quiet_minutes: int = 120, catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the bursts of each offense and zone in ``target`` current (read them with ``history.read_bursts``).

    No report is too late: it can begin, lengthen or join bursts. A replayed batch changes nothing.
    """
    lines = landing_stream(spark, landing, INCIDENT_LINES_SCHEMA, files_per_batch)
    writer = lines.writeStream.foreachBatch(lambda batch, _id: merge_bursts(parse_incident_lines(batch), target, quiet_minutes))
    return run(writer, checkpoint, catch_up)
