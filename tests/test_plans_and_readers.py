"""Physical plans stay on the JVM and prune columns; the folder reader numbers lines."""

import os

import pytest

from lineworks.plans import incidents as incident_jobs
from lineworks.plans import text as text_jobs
from lineworks.plans import weather as weather_jobs
from lineworks.sources.text import read_text_folder

BATCH_JOBS = [
    text_jobs.word_count_job, text_jobs.text_report_job, text_jobs.line_search_job, text_jobs.term_search_batch,
    text_jobs.file_text_profile, text_jobs.word_frequency_by_half, text_jobs.approx_top_words,
    weather_jobs.temperature_extremes_job, weather_jobs.record_setting_readings, weather_jobs.weather_readings_upsert,
    weather_jobs.missing_temperature_fill,
    incident_jobs.assault_near_point_job, incident_jobs.assault_kml_job, incident_jobs.landmark_incident_counts,
    incident_jobs.nearest_landmark, incident_jobs.offense_spelling_variants,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_word_count_reads_only_what_it_needs(spark, sf001):
    plan = plan_text(text_jobs.word_count_job(spark, sf001))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "line_no" in scan and "ingested_at" not in scan and "path" not in scan.split("ReadSchema")[1]


def test_word_count_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_text(text_jobs.word_count_job(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_folder_reader_numbers_lines(spark, out_dir):
    folder = os.path.join(out_dir, "txt")
    os.makedirs(folder)
    # Made-up files: one with CRLF endings and a byte order mark, one with LF and a blank line.
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write("﻿first\r\nsecond\r\n\r\nfourth".encode("utf-8"))
    with open(os.path.join(folder, "b.txt"), "wb") as f:
        f.write(b"one\n\nth\xffree\n")
    rows = read_text_folder(spark, folder).collect()
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in rows)
    assert got == [
        ("a.txt", 1, "first"), ("a.txt", 2, "second"), ("a.txt", 3, ""), ("a.txt", 4, "fourth"),
        ("b.txt", 1, "one"), ("b.txt", 2, ""), ("b.txt", 3, "th\ufffdree"),
    ]
    assert len({r.line_id for r in rows}) == len(rows)


def test_folder_reader_numbers_lines_across_splits(spark, out_dir):
    folder = os.path.join(out_dir, "big")
    os.makedirs(folder)
    # A made-up file long enough to be cut into many splits.
    expected = [f"line {i} " + "x" * (i % 37) for i in range(1, 401)]
    with open(os.path.join(folder, "long.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(expected) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = read_text_folder(spark, folder)
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(expected, start=1))


def test_folder_reader_round_trips_the_corpus(spark, out_dir):
    from pathlib import Path

    from lineworks.sources.tables import read_table
    from lineworks.sources.text import corpus_lines

    data = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    raw = read_table(spark, data, "text_lines")
    by_path = {}
    for r in raw.orderBy("path", "line_no").collect():
        by_path.setdefault(r.path, []).append(r.line)
    folder = os.path.join(out_dir, "corpus")
    os.makedirs(folder)
    for i, (path, lines) in enumerate(sorted(by_path.items())):
        with open(os.path.join(folder, f"f{i:03d}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    want = {}
    for r in corpus_lines(raw).orderBy("path", "line_no").collect():
        want.setdefault(r.path, []).append(r.line)
    got = {}
    for r in read_text_folder(spark, folder).orderBy("path", "line_no").collect():
        got.setdefault(os.path.basename(r.path), []).append(r.line)
    assert [got[f"f{i:03d}.txt"] for i in range(len(want))] == [want[p] for p in sorted(want)]
