"""Weather jobs against independent DuckDB formulations on the real tables."""

import pytest

from lineworks.plans import weather as jobs
from lineworks.plans import weather_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("weather_readings_parse", jobs.weather_readings_parse, sql.WEATHER_READINGS_PARSE_SQL),
    ("valid_readings", jobs.valid_readings, sql.VALID_READINGS_SQL),
    ("max_temperature_job", jobs.max_temperature_job, sql.MAX_TEMPERATURE_SQL),
    ("min_temperature_job", jobs.min_temperature_job, sql.MIN_TEMPERATURE_SQL),
    ("temperature_extremes_job", jobs.temperature_extremes_job, sql.TEMPERATURE_EXTREMES_SQL),
    ("station_temperature_extremes_by_year", jobs.station_temperature_extremes_by_year,
     sql.STATION_TEMPERATURE_EXTREMES_BY_YEAR_SQL),
    ("place_temperature_extremes", jobs.place_temperature_extremes, sql.PLACE_TEMPERATURE_EXTREMES_SQL),
    ("monthly_station_temperature", jobs.monthly_station_temperature, sql.MONTHLY_STATION_TEMPERATURE_SQL),
    ("reading_status_by_year", jobs.reading_status_by_year, sql.READING_STATUS_BY_YEAR_SQL),
    ("daily_temperature_range", jobs.daily_temperature_range, sql.DAILY_TEMPERATURE_RANGE_SQL),
    ("record_setting_readings", jobs.record_setting_readings, sql.RECORD_SETTING_READINGS_SQL),
    ("temperature_anomalies", jobs.temperature_anomalies, sql.TEMPERATURE_ANOMALIES_SQL),
    ("warm_spells", jobs.warm_spells, sql.WARM_SPELLS_SQL),
    ("orphan_station_readings", jobs.orphan_station_readings, sql.ORPHAN_STATION_READINGS_SQL),
    ("yearly_extreme_stations", jobs.yearly_extreme_stations, sql.YEARLY_EXTREME_STATIONS_SQL),
    ("station_temperature_trend", jobs.station_temperature_trend, sql.STATION_TEMPERATURE_TREND_SQL),
    ("late_readings_report", jobs.late_readings_report, sql.LATE_READINGS_REPORT_SQL),
    ("weather_readings_upsert", jobs.weather_readings_upsert, sql.WEATHER_READINGS_UPSERT_SQL),
    ("reading_status_counts", jobs.reading_status_counts, sql.READING_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), query)
