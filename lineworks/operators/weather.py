"""Weather operators over parsed readings (see ``lineworks.sources.weather``).

Per-year and per-station aggregates are plain ``groupBy`` with partial
aggregation, so a shuffle carries about one row per key and partition instead
of every reading. Time-ordered questions (records, spells, gap filling) first
reduce a station to one row per day or per minute, which bounds every window
partition by the calendar, not by how many rows one station delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import broadcast_if_small


def is_valid():
    """Rows whose status is valid."""
    return F.col("status") == "valid"


def valid_readings(
    readings: DataFrame, missing: int = 9999, qualities: str = "01459", strict: bool = False
) -> DataFrame:
    """Readings whose temperature parsed, is not ``missing`` and whose quality is in ``qualities``.

    With the defaults this equals ``status == 'valid'``; other parameters
    re-decide validity from the parsed temperature and quality code. Malformed
    lines are skipped, or with ``strict`` the job fails on the first one.
    """
    ok = (
        (F.length("line") >= 93)
        & F.col("temperature").isNotNull()
        & (F.col("temperature") != missing)
        & F.col("quality").isin(*list(qualities))
    )
    if strict:
        ok = F.when(
            (F.length("line") < 93) | F.col("temperature").isNull(),
            F.raise_error(F.concat(F.lit("malformed observation line: "), F.col("line"))),
        ).otherwise(ok)
    return readings.where(ok)


def valid_with_time(readings: DataFrame) -> DataFrame:
    """Valid readings with an observation time."""
    return readings.where(is_valid() & F.col("observed_at").isNotNull())


def max_temperature_by_year(readings: DataFrame) -> DataFrame:
    """Highest valid reading per year."""
    return readings.where(is_valid()).groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def min_temperature_by_year(readings: DataFrame) -> DataFrame:
    """Lowest valid reading per year."""
    return readings.where(is_valid()).groupBy("year").agg(F.min("temperature").alias("min_temperature"))


def temperature_extremes_by_year(readings: DataFrame) -> DataFrame:
    """Highest and lowest valid reading per year from one scan."""
    return readings.where(is_valid()).groupBy("year").agg(
        F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature")
    )


def yearly_extremes_with_status(readings: DataFrame) -> DataFrame:
    """Per year (null year included): extremes of valid readings and malformed count.

    One aggregate answers both the yearly report and the malformed-line count,
    so a job that writes both reads its input once.
    """
    t = F.when(is_valid(), F.col("temperature"))
    return readings.groupBy("year").agg(
        F.max(t).alias("max_temperature"),
        F.min(t).alias("min_temperature"),
        F.count_if(F.col("status") == "malformed").alias("n_malformed"),
    )


def status_counts(readings: DataFrame) -> DataFrame:
    """Rows per parse status."""
    return readings.groupBy("status").agg(F.count("*").alias("n_rows"))


def reading_status_by_year(readings: DataFrame) -> DataFrame:
    """Rows per year and parse status."""
    return readings.groupBy("year", "status").agg(F.count("*").alias("n_rows"))


def station_temperature_extremes_by_year(readings: DataFrame) -> DataFrame:
    """Highest, lowest and count of valid readings per station and year."""
    return readings.where(is_valid()).groupBy("usaf", "wban", "year").agg(
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.count("*").alias("n_valid"),
    )


def monthly_station_temperature(readings: DataFrame) -> DataFrame:
    """Monthly count, minimum, maximum and mean of valid readings per station."""
    month = F.trunc(F.col("observed_at"), "month").alias("month")
    return valid_with_time(readings).groupBy("usaf", "wban", month).agg(
        F.count("*").alias("n_valid"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
    )


def daily_station_temperature(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: highest, lowest, range and count of valid readings."""
    day = F.to_date(F.col("observed_at")).alias("day")
    daily = valid_with_time(readings).groupBy("usaf", "wban", day).agg(
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.count("*").alias("n_valid"),
    )
    return daily.select(
        "usaf", "wban", "day", "max_temperature", "min_temperature",
        (F.col("max_temperature") - F.col("min_temperature")).alias("range_temperature"),
        "n_valid",
    )


def late_readings_report(readings: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Per station: rows that arrived more than ``max_lag_days`` after observation."""
    # Wall-clock difference of two zone-less stamps, exact in microseconds.
    lag_us = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("ingested_at"))
    rows = readings.where(F.col("observed_at").isNotNull()).select(
        "usaf", "wban", lag_us.alias("lag_us")
    )
    day_us = 86_400_000_000
    limit = max_lag_days * day_us
    agg = rows.groupBy("usaf", "wban").agg(
        F.count_if(F.col("lag_us") > limit).alias("n_late"),
        F.count("*").alias("n_rows"),
        F.max("lag_us").alias("max_lag_us"),
    )
    return agg.where(F.col("n_late") > 0).select(
        "usaf", "wban", "n_late", "n_rows",
        F.floor(F.col("max_lag_us") / day_us).cast("int").alias("max_lag_days"),
    )


def orphan_station_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station id pairs in observation lines that the station list lacks."""
    keyed = readings.where(F.length("line") >= 15)
    known = broadcast_if_small(stations.select("usaf", "wban").distinct())
    orphans = keyed.join(known, ["usaf", "wban"], "left_anti")
    return orphans.groupBy("usaf", "wban").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid()).alias("n_valid"),
        F.min("file_name").alias("first_file"),
    )


def place_temperature_extremes(
    readings: DataFrame, stations: DataFrame, station_name: str = "GREYHAVEN REGIONAL FIELD"
) -> DataFrame:
    """Yearly extremes over the stations whose name equals ``station_name``."""
    return temperature_extremes_by_year(readings_at(readings, stations, station_name))


def readings_at(readings: DataFrame, stations: DataFrame, station_name: str) -> DataFrame:
    """Valid readings of the stations whose name equals ``station_name``."""
    place = stations.where(F.col("station_name") == station_name).select("usaf", "wban").distinct()
    return readings.where(is_valid()).join(broadcast_if_small(place), ["usaf", "wban"], "left_semi")


def yearly_extreme_stations(readings: DataFrame) -> DataFrame:
    """Per year: the highest valid temperature and the sorted stations that hit it.

    Readings are reduced to one row per year and station before the year's
    maximum is taken, so they are read once and never shuffled themselves.
    """
    by_station = readings.where(is_valid()).groupBy("year", "usaf", "wban").agg(F.max("temperature").alias("temperature"))
    at_top = by_station.withColumn("max_temperature", F.max("temperature").over(Window.partitionBy("year")))
    at_top = at_top.where(F.col("temperature") == F.col("max_temperature"))
    return at_top.groupBy("year", "max_temperature").agg(
        F.array_sort(F.collect_set(F.concat_ws("-", "usaf", "wban"))).alias("stations")
    )


def station_temperature_trend(readings: DataFrame, min_years: int = 10) -> DataFrame:
    """OLS slope of yearly mean temperature on year, per station with enough years."""
    yearly = readings.where(is_valid()).groupBy("usaf", "wban", F.col("year").try_cast("int").alias("y")).agg(
        F.avg(F.col("temperature").cast("double")).alias("mean_t")
    ).where(F.col("y").isNotNull())
    per_station = yearly.groupBy("usaf", "wban").agg(
        F.count("*").alias("n_years"),
        F.regr_slope(F.col("mean_t"), F.col("y").cast("double")).alias("slope"),
    )
    return per_station.where(F.col("n_years") >= min_years).select(
        "usaf", "wban", F.col("n_years").cast("int"), "slope"
    )


def temperature_anomalies(readings: DataFrame, min_readings: int = 30, z_limit: float = 4.0) -> DataFrame:
    """Valid readings more than ``z_limit`` deviations from their station-month mean.

    The statistics table has at most twelve rows per station; the join back to
    the readings is broadcast when its size is known to be small.
    """
    valid = valid_with_time(readings).withColumn("cal_month", F.month("observed_at"))
    stats = valid.groupBy("usaf", "wban", "cal_month").agg(
        F.count("*").alias("n"),
        F.avg(F.col("temperature").cast("double")).alias("mean"),
        F.stddev_pop(F.col("temperature").cast("double")).alias("dev"),
    ).where((F.col("n") >= min_readings) & (F.col("dev") > 0))
    joined = valid.join(broadcast_if_small(stats.checkpoint()), ["usaf", "wban", "cal_month"])
    z = (F.col("temperature") - F.col("mean")) / F.col("dev")
    return joined.where(F.abs(F.col("temperature") - F.col("mean")) > F.lit(z_limit) * F.col("dev")).select(
        "usaf", "wban", "observed_at", "temperature", z.alias("z")
    )


def warm_spells(readings: DataFrame, threshold: int = 300, min_days: int = 3) -> DataFrame:
    """Runs of consecutive hot days per station (gaps-and-islands on daily maxima).

    Only hot days enter the window, one row per station and day, so a window
    partition is bounded by the number of calendar days in the data.
    """
    daily = valid_with_time(readings).groupBy(
        "usaf", "wban", F.to_date("observed_at").alias("day")
    ).agg(F.max("temperature").alias("tmax"))
    hot = daily.where(F.col("tmax") >= threshold)
    w = Window.partitionBy("usaf", "wban").orderBy("day")
    islands = hot.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    spells = islands.groupBy("usaf", "wban", "grp").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count("*").cast("int").alias("n_days"),
        F.max("tmax").alias("peak"),
    )
    return spells.where(F.col("n_days") >= min_days).select(
        "usaf", "wban", "start_date", "end_date", "n_days", "peak"
    )


def record_setting_readings(readings: DataFrame) -> DataFrame:
    """Readings that beat every strictly earlier valid reading of their station.

    Readings are first reduced to one row per station and minute holding the
    set of distinct values at that minute. The running maximum is then built
    in two levels. In a day, a window over at most 1,440 minutes keeps those that
    beat all earlier ones; they travel on in one row per station and day, and a
    window over these rows compares them with earlier days. Lines are parsed
    once, and no window holds a station's full history of rows.
    """
    valid = valid_with_time(readings)
    minutes = valid.groupBy("usaf", "wban", "observed_at").agg(F.collect_set("temperature").alias("temps"))
    minutes = minutes.withColumn("day", F.to_date("observed_at")).withColumn("tmax", F.array_max("temps"))
    within = Window.partitionBy("usaf", "wban", "day").orderBy("observed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    timed = minutes.withColumn("earlier_today", F.max("tmax").over(within))
    days = timed.where("earlier_today IS NULL OR tmax > earlier_today").groupBy("usaf", "wban", "day").agg(
        F.max("tmax").alias("day_max"), F.collect_list(F.struct("observed_at", "temps", "earlier_today")).alias("minutes")
    )
    across = Window.partitionBy("usaf", "wban").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before_day", F.max("day_max").over(across))
    prior = days.select("usaf", "wban", "before_day", F.explode("minutes").alias("m")).select(
        "usaf", "wban", "m.observed_at", "m.temps",
        F.greatest("before_day", "m.earlier_today").alias("previous_record"),
    ).where(F.col("previous_record").isNotNull())
    records = prior.select(
        "usaf", "wban", "observed_at", "previous_record",
        F.explode(F.filter("temps", lambda t: t > F.col("previous_record"))).alias("temperature"),
    )
    return records.select("usaf", "wban", "observed_at", "temperature", "previous_record")


def latest_versions(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared in sequence).

    ``max(struct(order..., row))`` is an ordinary aggregate, so Spark combines
    it map-side before the shuffle; exact repeated rows collapse to one.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*others).alias("row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("best"))
    return best.select(*keys, *[F.col(f"best.row.{c}").alias(c) for c in others])


def curated_readings(readings: DataFrame) -> DataFrame:
    """Current version per station, time and report type, as a merged table holds it."""
    rows = readings.where((F.col("status") != "malformed") & F.col("observed_at").isNotNull())
    rows = rows.select(
        "usaf", "wban", "observed_at", "report_type", "temperature", "quality", "status",
        "ingested_at", "line",
    )
    latest = latest_versions(rows, ["usaf", "wban", "observed_at", "report_type"], ["ingested_at", "line"])
    return latest.select(
        "usaf", "wban", "observed_at", "report_type", "temperature", "quality", "status", "ingested_at"
    )
