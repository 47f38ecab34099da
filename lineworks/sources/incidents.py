"""Typed incident records from tab-separated extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions import incidents as I


def parse_incident_lines(raw: DataFrame) -> DataFrame:
    """One typed row per input line, repeated rows kept.

    status is ``blank`` for an empty line, ``header`` for the column header,
    ``short`` with fewer than five fields and ``ok`` otherwise. Unparsable
    numbers and times become null rather than failing the job. The raw line and
    the zone (field 6) are kept for the jobs that need them.
    """
    f = I.fields("line")
    parsed = raw.select(
        "source_file", "line", "ingested_at", f.alias("_f")
    )
    fx = F.col("_f")
    status = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when((I.field(fx, 4) == "OFFENSE") & (I.field(fx, 0) == "X"), F.lit("header"))
        .when(F.size(fx) < 5, F.lit("short"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        "source_file",
        I.decimal(I.field(fx, 0)).alias("x"),
        I.decimal(I.field(fx, 1)).alias("y"),
        I.field(fx, 2).alias("ccr"),
        I.reported(I.field(fx, 3)).alias("reported"),
        I.field(fx, 4).alias("offense"),
        I.field(fx, 7).alias("lat"),
        I.field(fx, 8).alias("lon"),
        status.alias("status"),
        "ingested_at",
        "line",
        I.field(fx, 6).alias("zone"),
        F.size(fx).alias("n_fields"),
    )
