"""Queries without a fixed answer, checked against exact or brute-force versions:
sketches within their stated bounds, the sample's size and reproducibility,
gap-filling against a direct interpolation, k-means fixed points and the
forecast's held-out accuracy."""

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from lineworks.plans import incidents as incident_jobs
from lineworks.plans import text as text_jobs
from lineworks.plans import weather as weather_jobs
from lineworks.sources.tables import read_table
from lineworks.sources.weather import parse_weather_lines


def test_approx_distinct_within_five_percent(spark, sf001):
    est = text_jobs.approx_distinct_words(spark, sf001).collect()[0][0]
    exact = text_jobs.text_report_job(spark, sf001).collect()[0].n_distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf001):
    exact = {r.word: r.n for r in text_jobs.word_count_job(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_estimate for r in text_jobs.approx_top_words(spark, sf001).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0005 * total for w in got)


def test_quantiles_rank_error(spark, sf001):
    got = {r.year: r for r in weather_jobs.approx_temperature_quantiles(spark, sf001).collect()}
    values = weather_jobs.valid_readings(spark, sf001).groupBy("year").agg(F.sort_array(F.collect_list("temperature")).alias("v"))
    for r in values.collect():
        v, n = r.v, len(r.v)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            x = getattr(got[r.year], name)
            lo = sum(1 for t in v if t < x) + 1
            hi = sum(1 for t in v if t <= x)
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_line_sample_size_and_repeatability(spark, sf001):
    n = read_table(spark, sf001, "text_lines").count()
    a = text_jobs.line_sample(spark, sf001, fraction=0.05, seed=3)
    b = text_jobs.line_sample(spark, sf001, fraction=0.05, seed=3)
    ids = sorted(r.line_id for r in a.collect())
    assert ids == sorted(r.line_id for r in b.collect())
    assert abs(len(ids) - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert ids != sorted(r.line_id for r in text_jobs.line_sample(spark, sf001, fraction=0.05, seed=4).collect())


def brute_force_fill(readings: pd.DataFrame) -> dict:
    out = {}
    readings = readings.dropna(subset=["observed_at", "usaf", "wban"])
    for (u, w), g in readings.groupby(["usaf", "wban"]):
        valid = g[g.status == "valid"].groupby("observed_at").temperature.mean().sort_index()
        times = valid.index.values
        for r in g[g.status.isin(["missing", "rejected"])].itertuples():
            t = np.datetime64(r.observed_at)
            i = np.searchsorted(times, t, side="right") - 1
            j = np.searchsorted(times, t, side="left")
            prev = (times[i], valid.iloc[i]) if i >= 0 else None
            nxt = (times[j], valid.iloc[j]) if j < len(times) else None
            if prev and nxt:
                span = (nxt[0] - prev[0]) / np.timedelta64(1, "s")
                est = prev[1] if span == 0 else prev[1] + (nxt[1] - prev[1]) * ((t - prev[0]) / np.timedelta64(1, "s")) / span
            elif prev:
                est = prev[1]
            elif nxt:
                est = nxt[1]
            else:
                est = None
            out.setdefault((u, w, pd.Timestamp(r.observed_at), r.status, r.temperature), []).append(est)
    return out


def test_gap_fill_matches_direct_interpolation(spark, odd_dir):
    readings = parse_weather_lines(read_table(spark, odd_dir, "weather_lines"))
    pdf = readings.select("usaf", "wban", "observed_at", "status", "temperature").toPandas()
    want = brute_force_fill(pdf)
    got = {}
    for r in weather_jobs.missing_temperature_fill(spark, odd_dir).collect():
        got.setdefault((r.usaf, r.wban, pd.Timestamp(r.observed_at), r.status, r.temperature), []).append(r.estimate)
    assert set(got) == set(want)
    for k in want:
        a = sorted(x for x in want[k] if x is not None)
        b = sorted(x for x in got[k] if x is not None)
        assert len(a) == len(b) and all(abs(x - y) < 1e-6 for x, y in zip(a, b)), k


def test_forecast_beats_persistence_on_held_out_years(spark):
    import os
    from pathlib import Path

    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    pred = weather_jobs.temperature_forecast(spark, folder).toPandas()
    assert len(pred) > 100
    rmse = np.sqrt(((pred.predicted_next_max - pred.actual_next_max) ** 2).mean())
    naive = np.sqrt(((pred.persistence_next_max - pred.actual_next_max) ** 2).mean())
    assert rmse < naive


def brute_force_components(points, link_m=50.0, mpu=0.3048):
    parent = list(range(len(points)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, (x1, y1) in enumerate(points):
        for j in range(i + 1, len(points)):
            x2, y2 = points[j]
            if math.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2)) * mpu <= link_m:
                parent[find(i)] = find(j)
    groups = {}
    for i, p in enumerate(points):
        groups.setdefault(find(i), []).append(p)
    out = {}
    for members in groups.values():
        first = min(members)
        for p in members:
            out[p] = (first, len(members))
    return out
