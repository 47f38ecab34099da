"""Hand-built rows for the tricky rules: tokenizers, line cleaning, fixed-width
and tab-separated parsing, the distance edge and the KML text. All rows are
made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F
from lineworks.operators import incidents as I
from lineworks.operators import text as T
from lineworks.operators import weather as W
from lineworks.sources.incidents import parse_incident_lines
from lineworks.sources.text import corpus_lines
from lineworks.sources.weather import parse_weather_lines

TS = datetime.datetime(2010, 1, 1)


def text_df(spark, lines, path="/t/a.txt"):
    rows = [(i + 1, path, i + 1, line, TS) for i, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, line string, ingested_at timestamp_ntz")
    return corpus_lines(raw)


SAMPLE = ["The ferry, the Ferry!", "", "  carry on; carry  on.", "...", "don't ERROR brrr", "café the_end other"]


def test_whitespace_counts(spark):
    lines = text_df(spark, SAMPLE)
    freq = {r.word: r.n for r in T.word_frequency(lines).collect()}
    assert len(freq) == 14 and freq["carry"] == 2 and sum(freq.values()) == 15
    assert T.word_total(lines).collect()[0].n == 15
    assert T.substring_word_count(lines).collect()[0].n == 5
    assert {r.key: r.n for r in T.substring_word_split(lines).collect()} == {"RR": 5, "notRR": 10}


def test_word_report_and_pairs(spark):
    lines = text_df(spark, SAMPLE)
    r = T.text_profile(lines).collect()[0]
    assert (r.n_lines, r.n_words, r.n_distinct_words) == (6, 17, 14)
    sums = {x.word: x.n for x in T.word_pair_sums(lines).collect()}
    assert len(sums) == 14 and sums[""] == 2 and sums["carry"] == 2 and sums["on"] == 2


def test_tokenizers_disagree_as_specified(spark):
    cases = {
        "": ([], [""]),
        "...": (["..."], []),
        " a b": (["a", "b"], ["", "a", "b"]),
        "a b.": (["a", "b."], ["a", "b"]),
        "don't stop": (["don't", "stop"], ["don", "t", "stop"]),
        "élan": (["élan"], ["", "lan"]),
        "a\x0bb c": (["a\x0bb", "c"], ["a", "b", "c"]),
    }
    lines = text_df(spark, list(cases))
    ws = T.whitespace_token_rows(lines).groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("t"))
    wt = T.word_token_rows(lines).groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("t"))
    got_ws = {r.line_id: [x.word for x in r.t] for r in ws.collect()}
    got_wt = {r.line_id: [x.word for x in r.t] for r in wt.collect()}
    for i, (line, (p1, p2)) in enumerate(cases.items(), start=1):
        assert got_ws.get(i, []) == p1, line
        assert got_wt.get(i, []) == p2, line


def test_line_cleaning(spark):
    rows = [(1, "/a", 1, "﻿first\r", TS), (2, "/a", 2, "﻿second\r\r", TS), (3, "/a", 3, "", TS)]
    raw = spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, line string, ingested_at timestamp_ntz")
    got = {r.line_id: r.line for r in corpus_lines(raw).collect()}
    assert got == {1: "first", 2: "﻿second\r", 3: ""}


def test_search_rules(spark):
    lines = text_df(spark, SAMPLE + ["KELVIN K k", "AKB"])
    assert [r.line_id for r in T.search_lines(lines, "the").collect()] == [1]
    assert [r.line_id for r in T.search_lines(lines, "caf").collect()] == [6]
    assert T.search_lines(lines, "don't").count() == 0
    # The Kelvin sign folds to k; it is no word character inside a line.
    assert sorted(r.line_id for r in T.search_lines(lines, "K").collect()) == [7]
    with pytest.raises(ValueError):
        T.search_lines(lines, "")


def test_search_terms_fold_simply(spark):
    lines = text_df(spark, ["i think", "KELVIN k"])
    terms = spark.createDataFrame(
        [(1, "İ", TS), (2, "K", TS), (3, None, TS), (4, "", TS), (5, " k", TS)],
        "term_id bigint, term string, submitted_at timestamp_ntz",
    )
    hits = {(r.term, r.line_id) for r in T.term_search_batch(lines, terms).collect()}
    assert hits == {("i", 1), ("k", 2)}
    counts = {r.term_id: r.n_lines for r in T.term_hit_counts(lines, terms).collect()}
    assert counts == {1: 1, 2: 1, 3: None, 4: None, 5: 0}


def weather_line(year, temp, q):
    return "0" * 15 + year + "0" * 68 + temp + q


def test_weather_validity(spark):
    rows = [
        ("1950", "+0022", "1"), ("1950", "-0011", "5"), ("1950", "+9999", "1"), ("1950", "+0500", "2"),
        ("1951", "-0030", "0"), ("1951", "-9999", "9"), ("1952", "00015", "4"), ("1953", "+0100", "3"),
    ]
    lines = [weather_line(*r) for r in rows] + [
        weather_line("1954", "+0022", "1")[:92], "", weather_line("1954", "+00A2", "1"),
        weather_line("1954", " +022", "1"), weather_line("1954", "+-012", "1"),
    ]
    raw = spark.createDataFrame([("f", l, TS) for l in lines], "file_name string, line string, ingested_at timestamp_ntz")
    readings = parse_weather_lines(raw)
    got = sorted(tuple(r) for r in W.temperature_extremes_by_year(readings).collect())
    assert got == [("1950", 22, -11), ("1951", -30, -9999), ("1952", 15, 15)]
    status = {r.status: r.n_rows for r in W.status_counts(readings).collect()}
    assert status == {"valid": 5, "missing": 1, "rejected": 2, "malformed": 5}


HEADER = "X\tY\tCCR\tREPORTED\tOFFENSE\tSECTION\tZONE\tLAT\tLON"


def incident(x, y, offense, lat, lon):
    return "\t".join([x, y, "c", "1990-01-01T00:00", offense, "s", "z", lat, lon])


def incident_records(spark, lines):
    raw = spark.createDataFrame([("f", l, TS) for l in lines], "source_file string, line string, ingested_at timestamp_ntz")
    return parse_incident_lines(raw)


INCIDENTS = [
    HEADER,
    incident("1354326.897", "411447.7828", "AGGRAVATED ASSAULT", "40.4410", "-79.9570"),
    incident("1354982.897", "411447.7828", "AGGRAVATED ASSAULT", "40.4410", "-79.9546"),
    incident("1354983.897", "411447.7828", "AGGRAVATED ASSAULT", "40.4410", "-79.9545"),
    incident("1354826.897", "411947.7828", "AGGRAVATED ASSAULT", "40.4424", "-79.9552"),
    incident("1354326.897", "411447.7828", "SIMPLE ASSAULT", "40.4410", "-79.9570"),
    incident("bad", "bad", "ROBBERY", "40.0", "-79.0"),
    incident("1.0", "1.0", "RAPE", "40.0", "-79.0"),
    incident("1.0", "1.0", "robbery", "40.0", "-79.0"),
    "",
    "1\t2\t3",
]


def test_incident_counts_and_circle(spark):
    records = incident_records(spark, INCIDENTS)
    assert [tuple(r) for r in I.offense_count(records).collect()] == [("RapesPlusRobberies", 2)]
    assert [tuple(r) for r in I.offense_count_within_radius(records).collect()] == [("Record", 2)]
    statuses = {r.status: r.n for r in records.groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert statuses == {"header": 1, "ok": 8, "blank": 1, "short": 1}


def test_exact_circle_edge(spark):
    records = incident_records(spark, [incident("3", "4", "AGGRAVATED ASSAULT", "0", "0")])
    inside = I.incidents_within_radius(records, cx=0.0, cy=0.0, radius_m=5.0, metres_per_unit=1.0)
    assert inside.count() == 0


def test_empty_inputs(spark):
    lines = text_df(spark, []).limit(0)
    assert T.word_frequency(lines).count() == 0
    assert T.word_total(lines).count() == 0
    assert T.substring_word_split(lines).count() == 0
    assert tuple(T.text_profile(lines).collect()[0]) == (0, 0, 0)


def test_valid_readings_parameters(spark):
    lines = [weather_line("1950", "+0022", "1"), weather_line("1950", "+0500", "2"), weather_line("1950", "+9999", "1")]
    raw = spark.createDataFrame([("f", l, TS) for l in lines], "file_name string, line string, ingested_at timestamp_ntz")
    readings = parse_weather_lines(raw)
    assert W.valid_readings(readings).count() == 1
    assert W.valid_readings(readings, qualities="12").count() == 2
    assert W.valid_readings(readings, missing=22).count() == 1


def test_strict_modes_fail_on_unusable_rows(spark):
    lines = [weather_line("1950", "+0022", "1"), weather_line("1950", "+00A2", "1")]
    raw = spark.createDataFrame([("f", l, TS) for l in lines], "file_name string, line string, ingested_at timestamp_ntz")
    readings = parse_weather_lines(raw)
    assert W.valid_readings(readings).count() == 1
    with pytest.raises(Exception, match="malformed observation line"):
        W.valid_readings(readings, strict=True).collect()
    records = incident_records(spark, INCIDENTS)
    assert I.incidents_by_offense(records, ("ROBBERY",)).count() == 1
    with pytest.raises(Exception, match="without an offense field"):
        I.incidents_by_offense(records, ("ROBBERY",), strict=True).collect()
    assaults = I.incidents_by_offense(incident_records(spark, INCIDENTS[:3] + [incident("bad", "1", "AGGRAVATED ASSAULT", "0", "0")]))
    assert I.incidents_within_radius(assaults).count() == 2
    with pytest.raises(Exception, match="without usable coordinates"):
        I.incidents_within_radius(assaults, strict=True).collect()


def test_sketches_on_empty_input(spark):
    from lineworks.operators import approx as A

    lines = text_df(spark, []).limit(0)
    assert A.approx_distinct_words(lines).collect()[0][0] == 0.0
    assert A.approx_top_words(lines).count() == 0
    assert A.line_sample(lines).count() == 0


def test_search_terms_are_not_patterns(spark):
    lines = text_df(spark, ["a.b a+b (x)", "ab x"])
    assert T.search_lines(lines, "a.b").count() == 0
    assert T.search_lines(lines, ".*").count() == 0
    assert T.search_lines(lines, "(x)").count() == 0
    assert sorted(r.line_id for r in T.search_lines(lines, "X").collect()) == [1, 2]
