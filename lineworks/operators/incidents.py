"""Incident operators over parsed records (see ``lineworks.sources.incidents``).

Offense matching is exact: case, inner and outer spaces and no-break spaces
all count. Distances are planar on the state plane ``x, y`` in feet, scaled to
metres afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions import incidents as I
from lineworks.session import broadcast_if_small


def is_ok():
    """Rows parsed as incidents (not blank, header or short)."""
    return F.col("status") == "ok"

AGGRAVATED_ASSAULT = "AGGRAVATED ASSAULT"


def incidents_by_offense(records: DataFrame, offenses=(AGGRAVATED_ASSAULT,), strict: bool = False) -> DataFrame:
    """Rows whose offense field equals one of ``offenses``; headers never match.

    Blank and short lines have no offense field: they are skipped, or with
    ``strict`` the job fails on the first one.
    """
    keep = is_ok() & F.col("offense").isin(*offenses)
    if strict:
        keep = F.when(
            F.col("status").isin("blank", "short"),
            F.raise_error(F.concat(F.lit("incident line without an offense field: "), F.col("line"))),
        ).otherwise(keep)
    return records.where(keep)


def incidents_within_radius(
    records: DataFrame,
    cx: float = I.CENTRE_X,
    cy: float = I.CENTRE_Y,
    radius_m: float = 200.0,
    metres_per_unit: float = I.METRES_PER_FOOT,
    strict: bool = False,
) -> DataFrame:
    """Rows strictly inside the planar circle, with ``distance_m``.

    Any row with numeric ``x`` and ``y`` qualifies; headers and blank lines have
    none.
    A padded bounding box on ``x, y`` comes first: it is a cheap range test
    that also prunes Parquet row groups when records are stored typed.
    """
    pad = radius_m / metres_per_unit * 1.000001 + 1e-6
    box = F.col("x").between(cx - pad, cx + pad) & F.col("y").between(cy - pad, cy + pad)
    d = I.distance_m("x", "y", cx, cy, metres_per_unit)
    if strict:
        # One CASE keeps the order of the tests: a row without usable
        # coordinates fails the job instead of being skipped.
        check = F.when(
            F.col("x").isNull() | F.col("y").isNull(),
            F.raise_error(F.concat(F.lit("incident without usable coordinates: "), F.col("line"))),
        ).otherwise(d < radius_m)
        return records.where(check).withColumn("distance_m", d)
    inside = records.where(F.col("x").isNotNull() & F.col("y").isNotNull() & box)
    return inside.withColumn("distance_m", d).where(F.col("distance_m") < radius_m)


def offense_count(records: DataFrame, offenses=("RAPE", "ROBBERY"), label: str = "RapesPlusRobberies") -> DataFrame:
    """One combined count of the given offenses under ``label``; no row when none."""
    n = incidents_by_offense(records, offenses).agg(F.count("*").alias("n"))
    return n.where(F.col("n") > 0).select(F.lit(label).alias("key"), "n")


def offense_count_within_radius(
    records: DataFrame,
    offenses=(AGGRAVATED_ASSAULT,),
    label: str = "Record",
    **circle,
) -> DataFrame:
    """Number of matching incidents inside the circle, under ``label``; no row when none."""
    near = incidents_within_radius(incidents_by_offense(records, offenses), **circle)
    n = near.agg(F.count("*").alias("n"))
    return n.where(F.col("n") > 0).select(F.lit(label).alias("key"), "n")


def unusable_coordinates(records: DataFrame, offenses=(AGGRAVATED_ASSAULT,)) -> DataFrame:
    """Matching rows whose ``x`` or ``y`` is missing or not a number."""
    return incidents_by_offense(records, offenses).where(F.col("x").isNull() | F.col("y").isNull())


def offense_counts(records: DataFrame) -> DataFrame:
    """Rows per exact offense text."""
    return records.where(is_ok()).groupBy("offense").agg(F.count("*").alias("n"))


def offense_counts_by_month(records: DataFrame) -> DataFrame:
    """Rows per offense and month of report time."""
    rows = records.where(is_ok() & F.col("reported").isNotNull())
    return rows.groupBy("offense", F.trunc("reported", "month").alias("month")).agg(F.count("*").alias("n"))


def offense_hour_profile(records: DataFrame) -> DataFrame:
    """Incidents per offense and hour of day, with the hour's share of the offense."""
    rows = records.where(is_ok() & F.col("reported").isNotNull())
    per_hour = rows.groupBy("offense", F.hour("reported").alias("hour")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("offense"))
    return per_hour.select(
        "offense", F.col("hour").cast("int"), "n", (F.col("n") / total).cast("double").alias("share")
    )


def incident_grid_heatmap(records: DataFrame, cell: float = 500.0) -> DataFrame:
    """Rows per grid cell of ``cell`` feet, with the assault count."""
    rows = records.where(is_ok() & F.col("x").isNotNull() & F.col("y").isNotNull())
    cx = F.floor(F.col("x") / cell).cast("bigint").alias("cell_x")
    cy = F.floor(F.col("y") / cell).cast("bigint").alias("cell_y")
    return rows.groupBy(cx, cy).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("offense") == AGGRAVATED_ASSAULT).alias("n_aggravated_assault"),
    )


def zone_offense_ranking(records: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most frequent offenses per zone; the window runs on counts, not rows."""
    counts = records.where(is_ok() & F.col("zone").isNotNull()).groupBy("zone", "offense").agg(
        F.count("*").alias("n")
    )
    w = Window.partitionBy("zone").orderBy(F.col("n").desc(), F.col("offense").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("zone", F.col("rank").cast("int"), "offense", "n")


def duplicate_reports(records: DataFrame) -> DataFrame:
    """Report numbers in more than one row, with copies, versions and arrival range."""
    rows = records.where(is_ok() & F.col("ccr").isNotNull() & (F.col("ccr") != ""))
    agg = rows.groupBy("ccr").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("line").alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return agg.where(F.col("n_rows") > 1)


def offense_normal_form(offense) -> F.Column:
    """Upper case, no-break spaces as spaces, trimmed, space runs collapsed."""
    t = F.upper(F.translate(offense, "\u00a0", " "))
    return F.regexp_replace(F.trim(t), " {2,}", " ")


def offense_spelling_variants(records: DataFrame) -> DataFrame:
    """Offense texts that differ from their group's most common spelling only by case or spacing."""
    counts = records.where(is_ok()).groupBy("offense").agg(F.count("*").alias("n_rows"))
    counts = counts.withColumn("norm", offense_normal_form(F.col("offense")))
    best = counts.groupBy("norm").agg(
        F.min(F.struct((-F.col("n_rows")).alias("neg"), F.col("offense").alias("o"))).alias("best")
    )
    joined = counts.join(best, "norm")
    return joined.where(F.col("offense") != F.col("best.o")).select(
        "offense", F.col("best.o").alias("canonical"), "n_rows"
    )


def curated_incidents(records: DataFrame) -> DataFrame:
    """Current row per report number: latest ``ingested_at``, then greatest line."""
    from lineworks.operators.weather import latest_versions

    rows = records.where(is_ok() & F.col("ccr").isNotNull() & (F.col("ccr") != "")).select(
        "ccr", "x", "y", "reported", "offense", "lat", "lon", "ingested_at", "line"
    )
    latest = latest_versions(rows, ["ccr"], ["ingested_at", "line"])
    return latest.select("ccr", "x", "y", "reported", "offense", "lat", "lon", "ingested_at")


def incident_coordinates(records: DataFrame) -> DataFrame:
    """Coordinate text for every non-header row with all nine fields."""
    rows = records.where(
        (F.col("n_fields") >= 9) & ~((F.col("offense") == "OFFENSE") & F.col("offense").isNotNull())
    )
    return rows.select("source_file", "line", I.coordinates("lat", "lon").alias("coordinates"))


def offenses_by_warmth(reports: DataFrame, daily_maximum: DataFrame) -> DataFrame:
    """Incidents per offense and band of five degrees: ``(offense, band_c, n_days, n_incidents, incidents_per_day)``.

    ``reports`` has one row per report; ``daily_maximum`` has ``day`` and the day's
    highest temperature in tenths of a degree. Days between the first and the last
    report count, with or without incidents; every offense that occurs on one of
    them gets a row for every band.
    """
    per_day = reports.where(F.col("reported").isNotNull()).groupBy("offense", F.to_date("reported").alias("day")).agg(
        F.count("*").alias("n")
    ).checkpoint()
    first, last = per_day.agg(F.min("day"), F.max("day")).first()
    days = daily_maximum.where(F.col("day").between(F.lit(first), F.lit(last))).select(
        "day", (F.floor(F.col("temperature") / 50) * 5).cast("int").alias("band_c")
    ).checkpoint()
    bands = days.groupBy("band_c").agg(F.count("*").alias("n_days"))
    counts = per_day.where(F.col("offense").isNotNull()).join(broadcast_if_small(days), "day").groupBy("offense", "band_c").agg(F.sum("n").alias("n_incidents"))
    all_bands = bands.agg(F.collect_list(F.struct("band_c", "n_days")).alias("b")).scalar()  # one entry per five degrees
    grid = counts.select("offense").distinct().select("offense", all_bands.alias("b")).select("offense", F.inline("b"))
    n = F.coalesce("n_incidents", F.lit(0)).cast("bigint")
    return grid.join(counts, ["offense", "band_c"], "left").select(
        "offense", "band_c", "n_days", n.alias("n_incidents"), (n / F.col("n_days")).alias("incidents_per_day")
    )


def incident_summary(records: DataFrame) -> DataFrame:
    """Rows and distinct reports by offense, zone and month, with every subtotal and the total.

    ``level`` names the columns that a row is broken down by; ``total`` is none of them. Reports
    are counted once per row of the result, however often they were delivered.
    """
    by = ["offense", "zone", "month"]
    rows = records.where(is_ok()).select("offense", "zone", F.trunc("reported", "month").alias("month"), F.when(F.col("ccr") != "", F.col("ccr")).alias("ccr"))
    # One row per report first: the subtotals then carry counts instead of rows.
    rows = rows.groupBy(*by, "ccr").agg(F.count("*").alias("n"))
    parts = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    summary = rows.cube(*by).agg(parts.alias("parts"), F.sum("n").alias("n_rows"), F.count_distinct("ccr").alias("n_reports"))
    return summary.select(F.when(F.col("parts") == "", "total").otherwise(F.col("parts")).alias("level"), *by, "n_rows", "n_reports")
