"""Writers and jobs that write files: order, format, refusal of existing folders,
single-file replacement and round trips."""

import glob
import os
import xml.dom.minidom

import pytest
from pyspark.sql import functions as F

from lineworks.plans import incidents as incident_jobs
from lineworks.plans import text as text_jobs
from lineworks.plans import weather as weather_jobs


def read_lines(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(p, encoding="utf-8", newline="") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def test_word_count_output_sorted_and_refused_twice(spark, sf001, out_dir):
    target = os.path.join(out_dir, "wc")
    counts = text_jobs.word_count_job(spark, sf001, output=target)
    lines = read_lines(target)
    words = [l.split("\t")[0] for l in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(lines) == counts.count()
    with pytest.raises(Exception):
        text_jobs.word_count_job(spark, sf001, output=target)


def test_text_report_outputs_from_one_read(spark, sf001, out_dir):
    pairs, counts = os.path.join(out_dir, "pairs"), os.path.join(out_dir, "counts")
    report = text_jobs.text_report_job(spark, sf001, pairs_output=pairs, counts_output=counts).collect()[0]
    expected = text_jobs.text_report_job(spark, sf001).collect()[0]
    assert tuple(report) == tuple(expected)
    pair_lines = read_lines(pairs)
    assert len(pair_lines) == report.n_words and all(l.endswith(",1)") for l in pair_lines)
    count_lines = read_lines(counts)
    assert len(count_lines) == report.n_distinct_words
    assert sum(int(l.rsplit(",", 1)[1][:-1]) for l in count_lines) == report.n_words


def test_temperature_outputs_and_malformed_report(spark, sf001, out_dir):
    mx, mn = os.path.join(out_dir, "max"), os.path.join(out_dir, "min")
    info = weather_jobs.run_temperature_extremes(spark, sf001, mx, mn)
    want = {r.year: (r.max_temperature, r.min_temperature) for r in weather_jobs.temperature_extremes_job(spark, sf001).collect()}
    got_max = dict(l.split("\t") for l in read_lines(mx))
    got_min = dict(l.split("\t") for l in read_lines(mn))
    assert list(got_max) == sorted(got_max)
    assert {y: (int(got_max[y]), int(got_min[y])) for y in got_max} == want
    malformed = weather_jobs.reading_status_counts(spark, sf001).where(F.col("status") == "malformed").collect()
    assert info["malformed"] == (malformed[0].n_rows if malformed else 0)


def test_assault_kml_file_parses(spark, sf001, out_dir):
    target = os.path.join(out_dir, "assaults.kml")
    doc = incident_jobs.assault_kml_job(spark, sf001, output=target).collect()[0].kml
    with open(target, encoding="utf-8", newline="") as f:
        text = f.read()
    assert text == doc
    parsed = xml.dom.minidom.parseString(text.encode("utf-8"))
    n = incident_jobs.assault_near_point_job(spark, sf001).collect()[0].n
    unplaced = incident_jobs.assault_kml_missing_fields(spark, sf001).count()
    assert len(parsed.getElementsByTagName("Placemark")) == n - unplaced
    with pytest.raises(FileExistsError):
        incident_jobs.assault_kml_job(spark, sf001, output=target)


def test_sharded_kml_covers_every_row(spark, sf001, out_dir):
    target = os.path.join(out_dir, "shards")
    docs = incident_jobs.kml_document_sharded(spark, sf001, shards=4, output=target).collect()
    total = sum(d.kml.count("<Placemark>") for d in docs)
    assert total == incident_jobs.kml_document_sharded(spark, sf001, shards=1).collect()[0].kml.count("<Placemark>")
    files = glob.glob(os.path.join(target, "shard=*", "part-*.kml"))
    assert len(files) == len(docs)
    for p in files:
        with open(p, encoding="utf-8") as f:
            xml.dom.minidom.parseString(f.read().encode("utf-8"))


def test_single_shard_equals_one_document(spark, sf001):
    one = incident_jobs.kml_document_sharded(spark, sf001, shards=1, radius_m=200.0).collect()
    doc = incident_jobs.assault_kml_job(spark, sf001).collect()
    assert [r.kml for r in one] == [r.kml for r in doc]


def test_search_index_lookup(spark, sf001, out_dir):
    target = os.path.join(out_dir, "index")
    index = text_jobs.search_index(spark, sf001, output=target)
    want = sorted(tuple(r) for r in index.where(F.col("word") == "the").collect())
    got = sorted(tuple(r) for r in text_jobs.lookup_word(spark, target, "THE").select(*index.columns).collect())
    assert got == want and want


def test_yearly_maximum_text_and_malformed_count(spark, sf001, out_dir):
    target = os.path.join(out_dir, "max_only")
    info = weather_jobs.run_yearly_extreme(spark, sf001, target, "max")
    got = dict(l.split("\t") for l in read_lines(target))
    want = {r.year: str(r.max_temperature) for r in weather_jobs.max_temperature_job(spark, sf001).collect()}
    assert got == want and info["malformed"] > 0


def test_offense_pair_count_text_and_skipped(spark, sf001, out_dir):
    target = os.path.join(out_dir, "pair")
    info = incident_jobs.run_offense_pair_count(spark, sf001, target)
    n = incident_jobs.offense_pair_count_job(spark, sf001).collect()[0].n
    assert read_lines(target) == [f"RapesPlusRobberies\t{n}"]
    assert info["skipped"] == sum(r.n for r in incident_jobs.skipped_line_count(spark, sf001).collect())


def test_parse_tables_and_quarantines(spark, odd_dir, out_dir):
    typed, bad = os.path.join(out_dir, "readings"), os.path.join(out_dir, "weather_quarantine")
    parsed = weather_jobs.weather_readings_parse(spark, odd_dir, output=typed, quarantine=bad)
    assert spark.read.parquet(typed).count() == parsed.count()
    assert spark.read.parquet(bad).count() == parsed.where(F.col("status") == "malformed").count() > 0
    typed, bad = os.path.join(out_dir, "incidents"), os.path.join(out_dir, "incident_quarantine")
    records = incident_jobs.incident_records_parse(spark, odd_dir, output=typed, quarantine=bad)
    assert spark.read.parquet(typed).count() == records.count()
    assert spark.read.parquet(bad).count() == records.where(F.col("status").isin("blank", "short")).count() > 0


def test_count_jobs_write_key_value_lines(spark, sf001, out_dir):
    total = os.path.join(out_dir, "total")
    n = text_jobs.word_total_job(spark, sf001, output=total).collect()[0].n
    assert read_lines(total) == [f"count\t{n}"]
    split = os.path.join(out_dir, "split")
    rows = {r.key: r.n for r in text_jobs.rr_split_job(spark, sf001, output=split).collect()}
    assert read_lines(split) == [f"RR\t{rows['RR']}", f"notRR\t{rows['notRR']}"]
    pairs = os.path.join(out_dir, "sums")
    sums = text_jobs.word_pair_sums_job(spark, sf001, output=pairs)
    lines = read_lines(pairs)
    assert len(lines) == sums.count() and all(l.startswith("(") and l.endswith(")") for l in lines)


def test_search_index_lookup_of_unknown_word(spark, sf001, out_dir):
    target = os.path.join(out_dir, "index2")
    text_jobs.search_index(spark, sf001, output=target)
    assert text_jobs.lookup_word(spark, target, "zzzz-not-a-word").count() == 0


@pytest.mark.parametrize("job", [
    text_jobs.word_count_job, text_jobs.rr_split_job, text_jobs.word_pair_sums_job, text_jobs.search_index,
    weather_jobs.max_temperature_job, incident_jobs.offense_pair_count_job, incident_jobs.kml_document_sharded,
])
def test_a_written_result_is_not_computed_again(spark, sf001, out_dir, job):
    written = job(spark, sf001, output=f"file://{out_dir}/{job.__name__}")
    raw = [f for f in written.inputFiles() if "_lines" in f]
    assert raw == [] and "_lines.parquet" not in written._jdf.queryExecution().toString()
    order = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert order(written) == order(job(spark, sf001))
