"""Streaming jobs on small landing folders built by the tests (made-up rows)."""

import datetime
import os

import pytest

from lineworks.operators import upsert
from lineworks.operators.upsert import read_merged
from lineworks.streaming import incidents as SI
from lineworks.streaming import text as ST

T0 = datetime.datetime(2010, 1, 1)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


INCIDENT_SCHEMA = "source_file string, line string, ingested_at timestamp_ntz"


def report(at, offense):
    return "\t".join(["1.0", "2.0", "c", at, offense, "s", "z", "40.0", "-79.0"])


def test_hourly_windows_close_on_watermark_and_drop_late_reports(spark, out_dir):
    landing, ckpt, target = (os.path.join(out_dir, n) for n in ("landing", "ckpt", "windows"))
    batches = [
        ["1995-03-01T10:05", "1995-03-01T10:30", "1995-03-01T11:10"],
        ["1995-03-01T13:00"],
        ["1995-03-01T14:30"],
        ["1995-03-01T10:45"],
    ]
    for i, times in enumerate(batches):
        land(spark, landing, [("f", report(t, "THEFT"), T0) for t in times], INCIDENT_SCHEMA)
    query = SI.start_hourly_windows(spark, landing, ckpt, target, lateness="1 hour", files_per_batch=1)
    query.awaitTermination()
    got = sorted((r.window_start.hour, r.n) for r in spark.read.parquet(target).collect())
    # Watermark ends at 13:30: the 10:00 and 11:00 windows are closed; the 10:45
    # report arrives after both were closed and is dropped as late.
    assert got == [(10, 2), (11, 1)]


def test_search_alerts_resume_without_repeats(spark, out_dir):
    landing, ckpt, target = (os.path.join(out_dir, n) for n in ("landing", "ckpt", "alerts"))
    schema = "line_id bigint, path string, line_no bigint, line string, ingested_at timestamp_ntz"
    land(spark, landing, [(1, "/a", 1, "The Ferry left", T0), (2, "/a", 2, "no match", T0)], schema)
    ST.start_search_alerts(spark, landing, ckpt, target).awaitTermination()
    land(spark, landing, [(3, "/a", 3, "sorrow and ERROR, ferry", T0)], schema)
    ST.start_search_alerts(spark, landing, ckpt, target).awaitTermination()
    ST.start_search_alerts(spark, landing, ckpt, target).awaitTermination()
    got = sorted((r.term, r.line_id) for r in spark.read.parquet(target).collect())
    assert got == [("error", 3), ("ferry", 1), ("ferry", 3), ("sorrow", 3)]


def weather_row(year, temp, q="1"):
    return "0" * 15 + year + "0" * 68 + temp + q


def test_batch_steps_survive_replays(spark, out_dir):
    from lineworks.streaming.incidents import alert_batch
    from lineworks.streaming.weather import extremes_batch

    wschema = "file_name string, line string, ingested_at timestamp_ntz"
    b0 = spark.createDataFrame([("f", weather_row("1990", "+0100"), T0), ("f", "short", T0)], wschema)
    b1 = spark.createDataFrame([("f", weather_row("1990", "-0050"), T0), ("f", weather_row("1991", "+0007"), T0)], wschema)
    target, quarantine = os.path.join(out_dir, "extremes"), os.path.join(out_dir, "quarantine")
    step = extremes_batch(target, quarantine)
    for batch, batch_id in ((b0, 0), (b1, 1), (b1, 1), (b0, 0)):
        step(batch, batch_id)
    got = sorted((r.year, r.max_temperature, r.min_temperature) for r in read_merged(spark, target).collect())
    assert got == [("1990", 100, -50), ("1991", 7, 7)]
    assert spark.read.parquet(quarantine).count() == 1

    near = "\t".join(["1354326.897", "411447.7828", "c1", "1990-01-01T00:00", "AGGRAVATED ASSAULT", "s", "z", "40.4", "-79.9"])
    later = datetime.datetime(2010, 1, 2)
    a0 = spark.createDataFrame([("f", near, later), ("f", near, T0)], INCIDENT_SCHEMA)
    a1 = spark.createDataFrame([("f", near, later)], INCIDENT_SCHEMA)
    alerts = os.path.join(out_dir, "alerts")
    step = alert_batch(alerts)
    for batch, batch_id in ((a0, 0), (a1, 1), (a1, 1)):
        step(batch, batch_id)
    rows = spark.read.parquet(alerts).collect()
    assert [(r.ccr, r.ingested_at) for r in rows] == [("c1", T0)]


def test_stream_restarts_after_a_merge_that_stopped_before_the_switch(spark, out_dir, monkeypatch):
    landing, ckpt, target = (os.path.join(out_dir, n) for n in ("landing", "ckpt", "counts"))
    schema = "line_id bigint, path string, line_no bigint, line string, ingested_at timestamp_ntz"
    land(spark, landing, [(1, "/a", 1, "to be or not", T0), (2, "/a", 2, "gone", T0)], schema)
    ST.start_word_count(spark, landing, ckpt, target).awaitTermination()
    land(spark, landing, [(3, "/a", 3, "to be", T0)], schema)

    def stop(*_):
        raise RuntimeError("stands for a crash")

    with monkeypatch.context() as m:
        m.setattr(upsert, "_switch", stop)
        with pytest.raises(Exception):
            ST.start_word_count(spark, landing, ckpt, target).awaitTermination()
    ST.start_word_count(spark, landing, ckpt, target).awaitTermination()
    assert {r.word: r.n for r in read_merged(spark, target).collect()} == {"to": 2, "be": 2, "or": 1, "not": 1, "gone": 1}
