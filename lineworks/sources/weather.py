"""Typed readings from fixed-width observation lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions import weather as W


def parse_weather_lines(raw: DataFrame) -> DataFrame:
    """One typed row per input line, repeated rows kept.

    Columns: file_name, usaf, wban, observed_at, year, temperature, quality,
    status, ingested_at, plus the raw ``line`` and its ``report_type`` for the
    jobs that need them. Nothing is dropped here; ``status`` says what a row is
    good for (malformed, missing, rejected or valid).
    """
    line = F.col("line")
    return raw.select(
        "file_name",
        W.usaf(line).alias("usaf"),
        W.wban(line).alias("wban"),
        W.observed_at(line).alias("observed_at"),
        W.year(line).alias("year"),
        W.temperature(line).alias("temperature"),
        W.quality(line).alias("quality"),
        W.status(line).alias("status"),
        "ingested_at",
        "line",
        W.report_type(line).alias("report_type"),
    )
