"""Merging into curated tables: batch by batch equals all at once, and a
repeated batch changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from lineworks.operators import upsert
from lineworks.operators.upsert import read_merged
from lineworks.plans import incidents as incident_jobs
from lineworks.plans import weather as weather_jobs
from lineworks.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _slices(df, n=3):
    us = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    keyed = df.withColumn("_us", us)
    cuts = keyed.approxQuantile("_us", [k / n for k in range(1, n)], 0.0)
    edges = [None, *cuts, None]
    for i in range(n):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col("_us") > edges[i]
        if edges[i + 1] is not None:
            cond &= F.col("_us") <= edges[i + 1]
        yield keyed.where(cond).drop("_us")


def test_weather_merge_batches_and_rerun(spark, odd_dir, out_dir):
    target = os.path.join(out_dir, "readings")
    lines = read_table(spark, odd_dir, "weather_lines")
    batches = list(_slices(lines))
    for b in batches:
        weather_jobs.merge_weather_batch(b, target)
    weather_jobs.merge_weather_batch(batches[1], target)
    cols = ["usaf", "wban", "observed_at", "report_type", "temperature", "quality", "status", "ingested_at"]
    want = _rows(weather_jobs.weather_readings_upsert(spark, odd_dir), cols)
    assert _rows(read_merged(spark, target), cols) == want


def test_incident_merge_in_reverse_order(spark, odd_dir, out_dir):
    target = os.path.join(out_dir, "reports")
    lines = read_table(spark, odd_dir, "incident_lines")
    for b in reversed(list(_slices(lines))):
        incident_jobs.merge_incident_batch(b, target)
    cols = ["ccr", "x", "y", "reported", "offense", "lat", "lon", "ingested_at"]
    want = _rows(incident_jobs.incident_reports_upsert(spark, odd_dir), cols)
    assert _rows(read_merged(spark, target), cols) == want


class Stop(Exception):
    """Stands for a crash."""


def test_merge_that_stops_before_the_switch_changes_nothing(spark, odd_dir, out_dir, monkeypatch):
    target = os.path.join(out_dir, "reports")
    first, second, third = _slices(read_table(spark, odd_dir, "incident_lines"))
    incident_jobs.merge_incident_batch(first, target)
    before = sorted(map(str, read_merged(spark, target).collect()))

    def stop(*_):
        raise Stop

    with monkeypatch.context() as m:
        m.setattr(upsert, "_switch", stop)
        with pytest.raises(Stop):
            incident_jobs.merge_incident_batch(second, target)
    assert sorted(map(str, read_merged(spark, target).collect())) == before
    for batch in (second, third, second):
        incident_jobs.merge_incident_batch(batch, target)
    cols = ["ccr", "x", "y", "reported", "offense", "lat", "lon", "ingested_at"]
    assert _rows(read_merged(spark, target), cols) == _rows(incident_jobs.incident_reports_upsert(spark, odd_dir), cols)


def test_replaced_folders_of_this_run_go_and_others_stay(spark, out_dir):
    target = os.path.join(out_dir, "counts")
    merge = lambda k, n: upsert.merge_into(spark.createDataFrame([(k, n)], "k string, n long"), target, ["k"], ["n"], lambda: F.col("k"), "part")
    folders = lambda: sorted(len(d) for _, d, _ in os.walk(target) if any("=" in x for x in d))
    for n in range(6):
        merge("a/b c=1", n)
    merge(None, 1)
    assert sorted(map(tuple, read_merged(spark, target).collect()), key=str) == [("a/b c=1", 5), (None, 1)]
    assert len(folders()) <= 3
