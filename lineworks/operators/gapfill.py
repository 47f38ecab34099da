"""Estimates for readings marked missing or rejected, from the same station's
neighbouring valid readings (linear interpolation in time).

Neighbours are found in two bounded levels, like the running records: inside a
station-day, range windows over the minute of observation; across days, a
window over one row per station and day that carries each day's first and last
valid reading. No window holds a station's whole history of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATION = ["usaf", "wban"]


def _seconds(ts):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, ts)


def fill_missing_temperatures(readings: DataFrame) -> DataFrame:
    """One row per missing or rejected reading with a time: its interpolated estimate.

    Valid readings at one minute are averaged first, so neighbours are
    deterministic. The previous neighbour is the latest valid minute at or
    before the reading, the next one the earliest at or after it; with both,
    the estimate is the straight line between them, with one, its value.
    Columns: file_name, usaf, wban, observed_at, status, temperature (as read),
    estimate, prev_observed_at, next_observed_at.
    """
    rows = readings.where(
        F.col("observed_at").isNotNull() & F.col("usaf").isNotNull() & F.col("wban").isNotNull()
        & F.col("status").isin("valid", "missing", "rejected")
    ).select(
        "file_name", *STATION, "observed_at", "status", "temperature",
        F.to_date("observed_at").alias("day"), _seconds(F.col("observed_at")).alias("t"),
    )
    valid_t = F.when(F.col("status") == "valid", F.col("temperature").cast("double"))
    # All windows share the (station, day) partitioning and the order by time,
    # so one shuffle and one sort serve them all; the minute's valid mean is a
    # range frame over the rows with the same time.
    in_day = Window.partitionBy(*STATION, "day").orderBy("t")
    rows = rows.withColumn("vm", F.avg(valid_t).over(in_day.rangeBetween(0, 0)))
    point = F.when(
        F.col("vm").isNotNull(),
        F.struct(F.col("t").alias("t"), F.col("vm").alias("v"), F.col("observed_at").alias("at")),
    )
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Frames that grow from the start are updated row by row; the next valid
    # minute is found on the reversed order for the same reason.
    backwards = Window.partitionBy(*STATION, "day").orderBy(F.col("t").desc())
    rows = (
        rows.withColumn("p", F.last(point, ignorenulls=True).over(in_day.rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.last(point, ignorenulls=True).over(backwards.rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("day_last", F.max(point).over(whole_day))
        .withColumn("day_first", F.min(point).over(whole_day))
    )
    # One row per station and day, which carries the day's readings to fill, then a
    # window over days per station: lines are parsed, shuffled and sorted once.
    gap = F.struct("file_name", "observed_at", "status", "temperature", "t", "p", "n")
    days = rows.groupBy(*STATION, "day").agg(
        F.max("day_last").alias("day_last"), F.min("day_first").alias("day_first"),
        F.collect_list(F.when(F.col("status") != "valid", gap)).alias("gaps"),
    )
    across = Window.partitionBy(*STATION).orderBy("day")
    days = days.withColumn(
        "prev_day", F.last("day_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn(
        "next_day", F.last("day_first", ignorenulls=True).over(
            Window.partitionBy(*STATION).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    targets = days.select(*STATION, "prev_day", "next_day", F.explode("gaps").alias("gap")).select(
        *STATION, "prev_day", "next_day", "gap.*"
    )
    targets = targets.withColumn("pp", F.coalesce(F.col("p"), F.col("prev_day"))).withColumn(
        "nn", F.coalesce(F.col("n"), F.col("next_day"))
    )
    span = F.col("nn.t") - F.col("pp.t")
    line = F.col("pp.v") + (F.col("nn.v") - F.col("pp.v")) * (F.col("t") - F.col("pp.t")) / span
    estimate = (
        F.when(F.col("pp").isNotNull() & F.col("nn").isNotNull(), F.when(span == 0, F.col("pp.v")).otherwise(line))
        .when(F.col("pp").isNotNull(), F.col("pp.v"))
        .when(F.col("nn").isNotNull(), F.col("nn.v"))
    )
    return targets.select(
        "file_name", *STATION, "observed_at", "status", "temperature",
        estimate.alias("estimate"),
        F.col("pp.at").alias("prev_observed_at"), F.col("nn.at").alias("next_observed_at"),
    )
