"""What incident reports said, and when: versions of each report, and bursts of offenses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.operators.incidents import is_ok
from lineworks.operators.upsert import merge_rows, read_merged

_PARSED = ["x", "y", "reported", "offense", "lat", "lon"]


def deliveries(records: DataFrame) -> DataFrame:
    """Each report's text at each time it arrived, and the version that it belongs to.

    Of several lines of a report at one time the greatest counts. ``begins`` marks the
    deliveries that change the text; ``valid_to`` is when the next one does.
    """
    rows = records.groupBy("ccr", "ingested_at").agg(F.max(F.struct("line", *_PARSED)).alias("r")).select("ccr", "ingested_at", "r.*")
    in_time = Window.partitionBy("ccr").orderBy("ingested_at")
    back = Window.partitionBy("ccr").orderBy(F.desc("ingested_at")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("begins", F.coalesce(F.col("line") != F.lag("line").over(in_time), F.lit(True)))
    return rows.withColumn("valid_to", F.last(F.when(F.col("begins"), F.col("ingested_at")), ignorenulls=True).over(back))


def _reports(records: DataFrame) -> DataFrame:
    return records.where(is_ok() & (F.col("ccr") != ""))


def _versions(delivered: DataFrame) -> DataFrame:
    return delivered.where("begins").select("ccr", F.col("ingested_at").alias("valid_from"), "valid_to", *_PARSED)


def report_history(records: DataFrame) -> DataFrame:
    """Every version of each report with the time it was current: ``valid_from``, and ``valid_to`` or null."""
    return _versions(deliveries(_reports(records)))


def merge_history(records: DataFrame, target: str, buckets: int = 32) -> None:
    """Merge arriving records into the history table at ``target``, in any order and any number of times.

    The table keeps repeated deliveries too, as a line that arrives late can lie between them.
    """
    bucket = F.pmod(F.xxhash64("ccr"), F.lit(buckets)).cast("int")
    merge_rows(deliveries(_reports(records)), target, bucket, "ccr_bucket", deliveries)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The versions in a history table, as ``report_history`` gives them."""
    return _versions(read_merged(spark, target))


# ---------------------------------------------------------------- bursts


def _continued(started: Column, before: Column, quiet_minutes: int) -> Column:
    gap = F.timestamp_diff("SECOND", before, started)
    return F.coalesce(gap <= quiet_minutes * 60, F.lit(False))


def burst_reports(records: DataFrame, quiet_minutes: int = 120) -> DataFrame:
    """Distinct timed reports, numbered by burst within their month.

    Returns ``ccr``, ``offense``, ``zone``, ``reported``, ``month``, ``burst``.
    """
    key = ["offense", "zone", "month"]
    rows = records.select("ccr", "offense", "zone", "reported").distinct().withColumn("month", F.trunc("reported", "month"))
    in_time = Window.partitionBy(*key).orderBy("reported", "ccr")
    rows = rows.withColumn("burst", F.when(_continued(F.col("reported"), F.lag("reported").over(in_time), quiet_minutes), 0).otherwise(1))
    return rows.withColumn("burst", F.sum("burst").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))


def join_bursts(reports: DataFrame, quiet_minutes: int = 120, least: int = 2) -> DataFrame:
    """Bursts of at least ``least`` reports, from ``burst_reports``: joined where they go on over the end of a month.

    Only the first and the last burst of a month can, so two rows a month are put in order, however many reports there are.
    """
    parts = reports.groupBy("offense", "zone", "month", "burst").agg(
        F.min("reported").alias("started_at"), F.max("reported").alias("ended_at"), F.count("*").alias("n_reports")
    )
    last = F.max("burst").over(Window.partitionBy("offense", "zone", "month"))
    parts = parts.withColumn("edge", (F.col("burst") == 1) | (F.col("burst") == last))
    in_time = Window.partitionBy("offense", "zone", "edge").orderBy("started_at")
    edges = parts.where("edge").withColumn(
        "chain", F.when(_continued(F.col("started_at"), F.lag("ended_at").over(in_time), quiet_minutes), 0).otherwise(1)
    ).withColumn("chain", F.sum("chain").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy("offense", "zone", "chain").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_reports").alias("n_reports")
    )
    columns = ["offense", "zone", "started_at", "ended_at", "n_reports"]
    return joined.select(columns).unionAll(parts.where("NOT edge").select(columns)).where(F.col("n_reports") >= least)


def timed_reports(records: DataFrame) -> DataFrame:
    """Records that can belong to a burst."""
    return records.where(is_ok() & F.col("reported").isNotNull() & (F.col("ccr") != "") & F.col("zone").isNotNull())


def offense_bursts(records: DataFrame, quiet_minutes: int = 120) -> DataFrame:
    """Runs of reports of one offense in one zone, each at most ``quiet_minutes`` after the one before."""
    return join_bursts(burst_reports(timed_reports(records), quiet_minutes), quiet_minutes)


def merge_bursts(records: DataFrame, target: str, quiet_minutes: int = 120) -> None:
    """Merge arriving records into the table of reports and their bursts at ``target``; only their months are renumbered."""
    fresh = burst_reports(timed_reports(records), quiet_minutes)
    merge_rows(fresh, target, F.date_format("month", "yyyy-MM"), "report_month", lambda rows: burst_reports(rows, quiet_minutes))


def read_bursts(spark: SparkSession, target: str, quiet_minutes: int = 120) -> DataFrame:
    """The bursts of two reports or more in a table that ``merge_bursts`` keeps."""
    return join_bursts(read_merged(spark, target), quiet_minutes)
