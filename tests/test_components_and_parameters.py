"""Components of awkward graphs, and job parameters."""

import random

from pyspark.sql import functions as F

from lineworks.operators.components import connected_components
from lineworks.operators.incidents import offense_spelling_variants
from lineworks.plans import incidents, weather


def test_components_of_a_winding_chain_and_random_graph(spark):
    rng = random.Random(2)
    chain = rng.sample(range(3000), 3000)  # neighbours along the chain have unrelated ids
    edges = list(zip(chain[:-1], chain[1:])) + [(5, 5), (4000, 4001), (4001, 4000), (None, 7), (9000, 9000)]
    edges += [(rng.randint(5000, 5400), rng.randint(5000, 5400)) for _ in range(220)]
    label = {n: n for e in edges for n in e if n is not None}

    def find(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in edges:
        if a is not None:
            a, b = find(a), find(b)
            label[max(a, b)] = min(a, b)
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(linked) and {r.node: r.component for r in got} == {n: find(n) for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_break_space_is_a_spelling_variant(spark):
    rows = spark.createDataFrame([("RAPE", "ok")] * 3 + [("RAPE\u00a0", "ok"), ("ROBBERY", "ok")], "offense string, status string")
    assert [tuple(r) for r in offense_spelling_variants(rows).collect()] == [("RAPE\u00a0", "RAPE", 1)]


def test_job_parameters_and_quarantine_alone(spark, sf001, out_dir):
    everywhere = incidents.incidents_within_radius(spark, sf001, radius_m=1e9)
    assert everywhere.count() > incidents.incidents_within_radius(spark, sf001).count()
    assert incidents.offense_pair_count_job(spark, sf001, offenses=("ROBBERY",), label="x").first().key == "x"
    assert incidents.assault_near_point_job(spark, sf001, radius_m=1e9).first().n > 0
    good = weather.valid_readings(spark, sf001, qualities="1")
    assert {r.quality for r in good.select("quality").distinct().collect()} == {"1"}
    weather.weather_readings_parse(spark, sf001, quarantine=f"{out_dir}/w")
    incidents.incident_records_parse(spark, sf001, quarantine=f"{out_dir}/i")
    assert spark.read.parquet(f"{out_dir}/i").where(~F.col("status").isin("blank", "short")).isEmpty()
    assert spark.read.parquet(f"{out_dir}/w").columns == ["file_name", "line", "ingested_at"]


def finished_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
