"""As-of join: each event with the latest state at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import broadcast_if_small, checkpoint_root


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def asof_join(
    events: DataFrame, event_time: str, states: DataFrame, state_time: str, by: Sequence[str] = (), slice_seconds: int = 86_400
) -> DataFrame:
    """The columns of ``events`` and ``state``: the row of ``states`` that held at ``event_time``, else null.

    That is the latest one at or before the event, however old, with equal ``by`` columns; of
    several at that time the greatest. Both sides are merged in time order within slices of
    ``slice_seconds``, and the last state of each slice is carried on through a table with
    one row per slice, so that a key with very many rows is divided by time.
    """
    checkpoint_root(events.sparkSession)
    known = states.where(F.col(state_time).isNotNull()).select(*by, _micros(F.col(state_time)).alias("_t"), F.struct(state_time, *[c for c in states.columns if c != state_time]).alias("state"))
    known = known.groupBy(*by, "_t").agg(F.max("state").alias("state")).withColumn("_event", F.lit(None).cast(events.schema))
    asked = events.select(*by, _micros(F.col(event_time)).alias("_t"), F.struct("*").alias("_event")).withColumn("state", F.lit(None).cast(known.schema["state"].dataType))
    both = known.unionByName(asked).withColumn("_slice", F.floor(F.col("_t") / (slice_seconds * 1_000_000))).checkpoint()
    # States come before events of the same time.
    order = Window.partitionBy(*by, "_slice").orderBy("_t", F.col("_event").isNotNull())
    inside = both.withColumn("state", F.last("state", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = both.groupBy(*by, "_slice").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("_t"))).alias("_end"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*by, "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = inside.where(F.col("_event").isNotNull()).join(broadcast_if_small(ends.checkpoint()), [*by, "_slice"], "left")
    return found.select("_event.*", F.coalesce("state", "_before").alias("state"))
