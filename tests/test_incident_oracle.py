"""Incident jobs against independent DuckDB formulations on the real tables."""

import pytest

from lineworks.operators.history import offense_bursts
from lineworks.plans import incidents as jobs
from lineworks.plans import incidents_sql as sql
from lineworks.sources.incidents import parse_incident_lines
from lineworks.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("incident_records_parse", jobs.incident_records_parse, sql.INCIDENT_RECORDS_PARSE_SQL),
    ("incidents_by_offense", jobs.incidents_by_offense, sql.INCIDENTS_BY_OFFENSE_SQL),
    ("incidents_within_radius", jobs.incidents_within_radius, sql.INCIDENTS_WITHIN_RADIUS_SQL),
    ("incident_coordinates", jobs.incident_coordinates, sql.INCIDENT_COORDINATES_SQL),
    ("offense_pair_count_job", jobs.offense_pair_count_job, sql.OFFENSE_PAIR_COUNT_SQL),
    ("assault_near_point_job", jobs.assault_near_point_job, sql.ASSAULT_NEAR_POINT_SQL),
    ("kml_placemarks", jobs.kml_placemarks, sql.KML_PLACEMARKS_SQL),
    ("assault_kml_job", jobs.assault_kml_job, sql.ASSAULT_KML_SQL),
    ("offense_counts", jobs.offense_counts, sql.OFFENSE_COUNTS_SQL),
    ("offense_counts_by_month", jobs.offense_counts_by_month, sql.OFFENSE_COUNTS_BY_MONTH_SQL),
    ("offense_hour_profile", jobs.offense_hour_profile, sql.OFFENSE_HOUR_PROFILE_SQL),
    ("incident_grid_heatmap", jobs.incident_grid_heatmap, sql.INCIDENT_GRID_HEATMAP_SQL),
    ("zone_offense_ranking", jobs.zone_offense_ranking, sql.ZONE_OFFENSE_RANKING_SQL),
    ("duplicate_reports", jobs.duplicate_reports, sql.DUPLICATE_REPORTS_SQL),
    ("offense_spelling_variants", jobs.offense_spelling_variants, sql.OFFENSE_SPELLING_VARIANTS_SQL),
    ("landmark_incident_counts", jobs.landmark_incident_counts, sql.LANDMARK_INCIDENT_COUNTS_SQL),
    ("nearest_landmark", jobs.nearest_landmark, sql.NEAREST_LANDMARK_SQL),
    ("incident_reports_upsert", jobs.incident_reports_upsert, sql.INCIDENT_REPORTS_UPSERT_SQL),
    ("skipped_incident_lines", jobs.skipped_line_count, sql.SKIPPED_INCIDENT_LINES_SQL),
    ("unusable_assault_coordinates", jobs.unusable_assault_coordinates, sql.UNUSABLE_ASSAULT_COORDINATES_SQL),
    ("assault_kml_missing_fields", jobs.assault_kml_missing_fields, sql.ASSAULT_KML_MISSING_FIELDS_SQL),
    ("incident_hotspot_clusters", jobs.incident_hotspot_clusters, sql.INCIDENT_HOTSPOT_CLUSTERS_SQL),
    ("near_repeat_job", jobs.near_repeat_job, sql.NEAR_REPEAT_SQL),
    ("offense_temperature_job", jobs.offense_temperature_job, sql.OFFENSE_TEMPERATURE_SQL),
    ("incident_summary_job", jobs.incident_summary_job, sql.INCIDENT_SUMMARY_SQL),
    ("incident_report_history_job", jobs.incident_report_history_job, sql.INCIDENT_REPORT_HISTORY_SQL),
    ("emerging_hotspots_job", jobs.emerging_hotspots_job, sql.EMERGING_HOTSPOTS_SQL),
    ("offense_bursts", lambda s, d: offense_bursts(parse_incident_lines(read_table(s, d, "incident_lines"))), sql.OFFENSE_BURSTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), query)
