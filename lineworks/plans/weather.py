"""Weather jobs over the ``weather_lines`` and ``stations`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators import approx as A
from lineworks.operators import weather as W
from lineworks.operators.upsert import merge_into
from lineworks.sinks.text import write_key_value_text, write_table
from lineworks.sources.tables import read_table
from lineworks.sources.weather import parse_weather_lines


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_weather_lines(read_table(spark, data_dir, "weather_lines"))


PARSED_COLUMNS = [
    "file_name", "usaf", "wban", "observed_at", "year", "temperature", "quality", "status", "ingested_at",
]


def weather_readings_parse(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Typed readings with a status; optionally the typed table and a quarantine table.

    The typed table is partitioned by status, so the malformed rows (with their
    raw line) are written once and the quarantine is that partition.
    """
    parsed = _readings(spark, data_dir)
    if output is None and quarantine is not None:
        write_table(parsed.where(F.col("status") == "malformed").select("file_name", "line", "ingested_at"), quarantine)
    if output is not None:
        write_table(parsed.select(*PARSED_COLUMNS, "line"), output, partition_by=["status"])
        if quarantine is not None:
            typed = spark.read.parquet(output)
            write_table(typed.where(F.col("status") == "malformed").select("file_name", "line", "ingested_at"), quarantine)
    return parsed.select(*PARSED_COLUMNS)


def reading_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per status: the parse report."""
    return W.status_counts(_readings(spark, data_dir))


def valid_readings(spark: SparkSession, data_dir: str, missing: int = 9999, qualities: str = "01459") -> DataFrame:
    """Observation lines with a present, passing temperature, plus year, temperature and quality."""
    return W.valid_readings(_readings(spark, data_dir), missing, qualities).select(
        "file_name", "line", "ingested_at", "year", "temperature", "quality"
    )


def run_yearly_extreme(spark: SparkSession, data_dir: str, output: str, which: str = "max") -> dict:
    """Write one yearly extreme as ``year<TAB>value`` text; return the malformed count.

    Extremes and the malformed count come from one aggregate, checkpointed
    (one row per year) before the write and the count read it.
    """
    per_year = W.yearly_extremes_with_status(_readings(spark, data_dir)).checkpoint()
    column = f"{which}_temperature"
    years = per_year.where(F.col("year").isNotNull() & F.col(column).isNotNull())
    write_key_value_text(years, output, key="year", value=column)
    malformed = per_year.agg(F.coalesce(F.sum("n_malformed"), F.lit(0))).first()[0]
    return {"malformed": int(malformed)}


def max_temperature_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Highest valid temperature per year; with output, year<TAB>value text ordered by year."""
    result = W.max_temperature_by_year(_readings(spark, data_dir))
    if output is not None:
        result = result.checkpoint()
        write_key_value_text(result, output, key="year", value="max_temperature")
    return result


def min_temperature_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lowest valid temperature per year; with output, year<TAB>value text ordered by year."""
    result = W.min_temperature_by_year(_readings(spark, data_dir))
    if output is not None:
        result = result.checkpoint()
        write_key_value_text(result, output, key="year", value="min_temperature")
    return result


def temperature_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest valid temperature per year from one scan."""
    return W.temperature_extremes_by_year(_readings(spark, data_dir))


def run_temperature_extremes(spark: SparkSession, data_dir: str, max_output: str, min_output: str) -> dict:
    """Write the maximum and minimum outputs from one scan; return the malformed count.

    The single aggregate is checkpointed (one row per year), and both outputs
    and the count are read from it.
    """
    per_year = W.yearly_extremes_with_status(_readings(spark, data_dir)).checkpoint()
    years = per_year.where(F.col("year").isNotNull() & F.col("max_temperature").isNotNull())
    write_key_value_text(years, max_output, key="year", value="max_temperature")
    write_key_value_text(years, min_output, key="year", value="min_temperature")
    malformed = per_year.agg(F.coalesce(F.sum("n_malformed"), F.lit(0))).first()[0]
    return {"malformed": int(malformed)}


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of valid temperatures per year."""
    valid = _readings(spark, data_dir).where(F.col("status") == "valid")
    out = A.approx_quantiles_by(valid, "year", "temperature", (0.1, 0.5, 0.9))
    return out.select("year", *[F.col(c).cast("int").alias(c) for c in ("p10", "p50", "p90")])


def station_temperature_extremes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and number of valid readings per station and year."""
    return W.station_temperature_extremes_by_year(_readings(spark, data_dir))


def place_temperature_extremes(
    spark: SparkSession, data_dir: str, station_name: str = "GREYHAVEN REGIONAL FIELD"
) -> DataFrame:
    """Yearly extremes over the stations whose name equals station_name."""
    return W.place_temperature_extremes(
        _readings(spark, data_dir), read_table(spark, data_dir, "stations"), station_name
    )


def monthly_station_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, minimum, maximum and mean of valid temperatures per station."""
    return W.monthly_station_temperature(_readings(spark, data_dir))


def reading_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows per year and parse status."""
    return W.reading_status_by_year(_readings(spark, data_dir))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily highest, lowest and range of valid temperatures per station."""
    return W.daily_station_temperature(_readings(spark, data_dir))


def record_setting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that beat every strictly earlier valid reading of their station."""
    return W.record_setting_readings(_readings(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings more than four deviations from their station's calendar-month mean."""
    return W.temperature_anomalies(_readings(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str, threshold: int = 300) -> DataFrame:
    """Runs of at least three consecutive days whose highest valid temperature reached threshold."""
    return W.warm_spells(_readings(spark, data_dir), threshold)


def orphan_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station id pairs found in observation lines but missing from the station list."""
    return W.orphan_station_readings(_readings(spark, data_dir), read_table(spark, data_dir, "stations"))


def yearly_extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the highest valid temperature and every station that recorded it."""
    return W.yearly_extreme_stations(_readings(spark, data_dir))


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of yearly mean temperature per station with ten or more years."""
    return W.station_temperature_trend(_readings(spark, data_dir))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, rows that arrived more than 30 days after observation."""
    return W.late_readings_report(_readings(spark, data_dir))


def weather_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table as merging every line at once produces it."""
    return W.curated_readings(_readings(spark, data_dir))


READING_KEYS = ["usaf", "wban", "observed_at", "report_type"]


def reading_partition():
    """Partition of the curated readings: observation month, a function of the key."""
    return F.date_format(F.col("observed_at"), "yyyy-MM")


def merge_weather_batch(batch_lines: DataFrame, target: str) -> None:
    """Merge raw observation lines into the curated readings table at ``target``."""
    parsed = parse_weather_lines(batch_lines)
    rows = parsed.where((F.col("status") != "malformed") & F.col("observed_at").isNotNull()).select(
        *READING_KEYS, "temperature", "quality", "status", "ingested_at", "line"
    )
    merge_into(rows, target, READING_KEYS, ["ingested_at", "line"], reading_partition, "obs_month")


def missing_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated estimates for missing or rejected readings from neighbouring valid ones."""
    from lineworks.operators.gapfill import fill_missing_temperatures

    return fill_missing_temperatures(_readings(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str, last_train_year: int | None = None) -> DataFrame:
    """Held-out next-day maxima: actual, predicted by the model, and today's value."""
    from lineworks.operators.forecast import daily_features, train_forecast

    features = daily_features(_readings(spark, data_dir), read_table(spark, data_dir, "stations"))
    _, predicted = train_forecast(features, last_train_year)
    return predicted
