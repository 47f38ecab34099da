"""Streaming text jobs: running word counts and watched-word alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from lineworks.functions.text import ascii_lower, clean_line, fold_term, whitespace_tokens, word_tokens
from lineworks.streaming.common import landing_stream, run, upsert_absolute

TEXT_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running occurrences per whitespace token of arriving raw lines."""
    words = lines.select(F.explode(whitespace_tokens(clean_line("line", "line_no"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def start_word_count(
    spark: SparkSession, landing: str, checkpoint: str, target: str, catch_up: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep ``target`` (word, n) current. Counts live in Spark's state store and are
    emitted as absolute values per batch, then upserted; a restart resumes from
    the checkpoint without counting a file twice."""
    counts = word_count_stream(landing_stream(spark, landing, TEXT_LINES_SCHEMA, files_per_batch))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_absolute(target, ["word"], ["n"]))
    return run(writer, checkpoint, catch_up)


def search_alert_stream(lines: DataFrame, watch=("sorrow", "error", "ferry")) -> DataFrame:
    """(term, line_id, path, line_no, ingested_at) for arriving lines holding a watched word."""
    watch = list(watch)
    clean = lines.select("line_id", "path", "line_no", "ingested_at", clean_line("line", "line_no").alias("line"))
    folded = word_tokens(ascii_lower("line"), keep_empty=False)
    terms = F.array(*[F.struct(F.lit(t).alias("term"), fold_term(F.lit(t)).alias("folded")) for t in watch])
    hits = F.filter(terms, lambda t: F.array_contains(folded, t["folded"]))
    return clean.select("line_id", "path", "line_no", "ingested_at", F.explode(hits).alias("t")).select(
        F.col("t.term").alias("term"), "line_id", "path", "line_no", "ingested_at"
    )


def start_search_alerts(
    spark: SparkSession, landing: str, checkpoint: str, target: str, watch=("sorrow", "error", "ferry"),
    catch_up: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append matches to the Parquet folder ``target``; the file sink's log makes each batch land once."""
    alerts = search_alert_stream(landing_stream(spark, landing, TEXT_LINES_SCHEMA, files_per_batch), watch)
    writer = alerts.writeStream.format("parquet").option("path", target).outputMode("append")
    return run(writer, checkpoint, catch_up)
