"""Laws between the jobs, repartitioning invariance, and the tokenizers against
plain-Python models of a string tokenizer and of a split at non-word runs."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineworks.operators import text as T
from lineworks.plans import incidents as incident_jobs
from lineworks.plans import text as text_jobs
from lineworks.plans import weather as weather_jobs
from lineworks.sources.text import corpus_lines
from lineworks.sources.tables import read_table


def one(df, col="n"):
    rows = df.collect()
    return rows[0][col] if rows else 0


def test_text_laws(spark, sf001):
    freq = text_jobs.word_count_job(spark, sf001)
    total = one(text_jobs.word_total_job(spark, sf001))
    split = {r.key: r.n for r in text_jobs.rr_split_job(spark, sf001).collect()}
    assert one(freq.agg(F.sum("n").alias("n"))) == total == sum(split.values())
    assert split["RR"] == one(text_jobs.rr_word_count_job(spark, sf001))
    report = text_jobs.text_report_job(spark, sf001).collect()[0]
    sums = text_jobs.word_pair_sums_job(spark, sf001)
    assert text_jobs.word_pairs_job(spark, sf001).count() == report.n_words == one(sums.agg(F.sum("n").alias("n")))
    assert sums.count() == report.n_distinct_words == one(text_jobs.distinct_token_count(spark, sf001))
    assert report.n_lines == one(text_jobs.line_count(spark, sf001))
    assert report.n_words == one(text_jobs.nonword_token_total(spark, sf001))
    by_file = text_jobs.word_frequency_by_file(spark, sf001).groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, by_file.collect())) == sorted(map(tuple, freq.collect()))
    folded = text_jobs.case_folded_word_frequency(spark, sf001)
    assert one(folded.agg(F.sum("n").alias("n"))) == report.n_words - one(sums.where(F.col("word") == ""))


def test_weather_and_incident_laws(spark, sf001):
    both = {r.year: (r.max_temperature, r.min_temperature) for r in weather_jobs.temperature_extremes_job(spark, sf001).collect()}
    mx = {r.year: r.max_temperature for r in weather_jobs.max_temperature_job(spark, sf001).collect()}
    mn = {r.year: r.min_temperature for r in weather_jobs.min_temperature_job(spark, sf001).collect()}
    assert both == {y: (mx[y], mn[y]) for y in mx} and all(a >= b for a, b in both.values())
    status = weather_jobs.reading_status_by_year(spark, sf001)
    assert one(status.agg(F.sum("n_rows").alias("n"))) == read_table(spark, sf001, "weather_lines").count()
    counts = {r.offense: r.n for r in incident_jobs.offense_counts(spark, sf001).collect()}
    assert counts.get("RAPE", 0) + counts.get("ROBBERY", 0) == one(incident_jobs.offense_pair_count_job(spark, sf001))
    near = one(incident_jobs.assault_near_point_job(spark, sf001))
    lm = {r.landmark_id: r.n_aggravated_assault for r in incident_jobs.landmark_incident_counts(spark, sf001).collect()}
    assert lm[1] == near
    assert incident_jobs.kml_placemarks(spark, sf001).count() == near


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "text_lines")
    a = sorted(map(tuple, T.word_frequency(corpus_lines(raw)).collect()))
    b = sorted(map(tuple, T.word_frequency(corpus_lines(raw.repartition(13))).collect()))
    assert a == b
    c = sorted(map(tuple, T.word_frequency_by_half(corpus_lines(raw.repartition(5, "path"))).collect()))
    assert c == sorted(map(tuple, T.word_frequency_by_half(corpus_lines(raw)).collect()))


def java_like_word_split(line):
    """Model of a split at runs of non-word characters: leading empty kept, trailing empties dropped."""
    if not re.search(r"[^A-Za-z0-9_]+", line):
        return [line]
    parts = re.split(r"[^A-Za-z0-9_]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def string_tokens(line):
    return [t for t in re.split(r"[ \t\n\r\f]", line) if t]


ALPHABET = st.sampled_from(list("ab_Z09 .,'-\t\x0b\x0c\r é€Ωﬁ") + ["😀"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=8))
def test_tokenizers_match_models(spark, lines):
    ts = datetime.datetime(2010, 1, 1)
    rows = [(i, "/p", i + 2, l, ts) for i, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, line string, ingested_at timestamp_ntz")
    words = df.select("line_id", T.word_tokens("line").alias("w"), T.whitespace_tokens("line").alias("s")).collect()
    for r in words:
        assert r.w == java_like_word_split(lines[r.line_id]), repr(lines[r.line_id])
        assert r.s == string_tokens(lines[r.line_id]), repr(lines[r.line_id])
