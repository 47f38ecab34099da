"""As-of join, phrases, typing errors, report versions, bursts and outlines on small rows made up for the tests."""

import datetime
import os
import random
import xml.etree.ElementTree as ElementTree
from zoneinfo import ZoneInfo

import pytest

from lineworks.operators import history
from lineworks.operators.asof import asof_join
from lineworks.plans import incidents as jobs
from lineworks.sources.incidents import parse_incident_lines
from lineworks.sources.tables import read_table
from lineworks.streaming import incidents as SI
from tests.test_streaming import INCIDENT_SCHEMA, T0, land
from tests.test_upsert import _slices

START = datetime.datetime(1995, 3, 1)


def minutes(n):
    return START + datetime.timedelta(minutes=n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_asof_join_matches_a_search_through_all_states(spark):
    rng = random.Random(1)
    states = [(k, minutes(rng.randint(0, 9000)), rng.randint(0, 50)) for k in "aab" for _ in range(40)] + [("a", None, 9)]
    events = [(i, rng.choice("abc"), minutes(rng.randint(-500, 20_000))) for i in range(300)] + [(300, "a", None)]
    s = spark.createDataFrame(states, "k string, at timestamp_ntz, v int")
    e = spark.createDataFrame(events, "id int, k string, t timestamp_ntz")
    for by in (["k"], []):
        got = {r.id: r.state and (r.state.at, r.state.v) for r in asof_join(e, "t", s if by else s.drop("k"), "at", by, slice_seconds=3600).collect()}
        for i, k, t in events:
            held = [(at, v) for key, at, v in states if at and t and at <= t and (not by or key == k)]
            assert got[i] == (max(held) if held else None)
    assert asof_join(e, "t", s.limit(0), "at", ["k"]).where("state IS NULL").count() == len(events)


def test_reports_get_the_reading_of_their_utc_time(spark, odd_dir):
    got = {r.ccr: r for r in jobs.incident_weather_job(spark, odd_dir).collect()}
    reports = {r.ccr: r.reported for r in jobs.incident_reports_upsert(spark, odd_dir).collect() if r.reported}
    here = jobs.W.readings_at(jobs.parse_weather_lines(read_table(spark, odd_dir, "weather_lines")), read_table(spark, odd_dir, "stations"), "GREYHAVEN REGIONAL FIELD")
    readings = sorted({(r.observed_at, r.temperature) for r in here.select("observed_at", "temperature").collect() if r.observed_at})
    assert got.keys() == reports.keys() and readings
    for ccr, local in reports.items():
        utc = local.replace(tzinfo=ZoneInfo("America/New_York")).astimezone(datetime.UTC).replace(tzinfo=None)
        before = [r for r in readings if r[0] <= utc]
        assert (got[ccr].reported_utc, got[ccr].observed_at, got[ccr].temperature) == (utc, *(before[-1] if before else (None, None)))


def test_history_is_the_same_in_any_order_of_batches(spark, odd_dir, out_dir):
    records = parse_incident_lines(read_table(spark, odd_dir, "incident_lines"))
    batches = list(_slices(records))
    target = os.path.join(out_dir, "history")
    for i in (2, 0, 1, 0):
        history.merge_history(batches[i], target)
    assert rows(history.read_history(spark, target)) == rows(history.report_history(records))


def test_a_late_line_divides_a_version(spark):
    line = lambda offense: "\t".join(["1.0", "2.0", "c", "1995-03-01T10:00", offense, "s", "z", "40.0", "-79.0"])
    arrived = [("f", line(o), minutes(m)) for o, m in (("A", 0), ("A", 9), ("B", 5), ("A", 5), ("A", 12))]
    found = history.report_history(parse_incident_lines(spark.createDataFrame(arrived, INCIDENT_SCHEMA)))
    assert [(r.offense, r.valid_from, r.valid_to) for r in found.orderBy("valid_from").collect()] == [
        ("A", minutes(0), minutes(5)), ("B", minutes(5), minutes(9)), ("A", minutes(9), None)
    ]


def test_late_reports_join_bursts_over_the_end_of_a_month(spark, out_dir):
    report = lambda ccr, at: ("f", "\t".join(["1.0", "2.0", ccr, at, "THEFT", "s", "z", "40.0", "-79.0"]), T0)
    landing, ckpt, target = (os.path.join(out_dir, n) for n in ("landing", "ckpt", "bursts"))
    batches = [
        [report("a", "1995-01-31T21:00"), report("b", "1995-02-01T00:30"), report("e", "1995-02-20T00:00")],
        [report("c", "1995-01-31T23:00"), report("a", "1995-01-31T21:00")],
        [report("d", "1995-02-01T02:31"), report("f", "1995-02-20T02:00"), report("g", "1995-02-20T04:01")],
    ]
    for batch in batches:
        land(spark, landing, batch, INCIDENT_SCHEMA)
        SI.start_offense_bursts(spark, landing, ckpt, target).awaitTermination()
    SI.start_offense_bursts(spark, landing, ckpt, target).awaitTermination()
    at = datetime.datetime.fromisoformat
    assert rows(history.read_bursts(spark, target)) == [
        ("THEFT", "z", at("1995-01-31T21:00"), at("1995-02-01T00:30"), 3), ("THEFT", "z", at("1995-02-20T00:00"), at("1995-02-20T02:00"), 2)
    ]


def test_areas_are_written_as_one_well_formed_file(spark, odd_dir, out_dir):
    path = os.path.join(out_dir, "areas.kml")
    areas = jobs.assault_areas_kml_job(spark, odd_dir, path).collect()
    polygons = ElementTree.parse(path).getroot().iter("{http://earth.google.com/kml/2.2}Polygon")
    assert len(list(polygons)) == len(areas) > 0
