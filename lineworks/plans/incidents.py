"""Incident jobs over the ``incident_lines`` and ``landmarks`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.kml import area
from lineworks.operators import history
from lineworks.operators import incidents as I
from lineworks.operators import kml as K
from lineworks.operators import spatial as S
from lineworks.operators import weather as W
from lineworks.operators.asof import asof_join
from lineworks.operators.hotspots import cluster_outlines, emerging_hotspots
from lineworks.operators.upsert import merge_into
from lineworks.sinks.text import write_key_value_text, write_kml_shards, write_single_text_file, write_table
from lineworks.sources.incidents import parse_incident_lines
from lineworks.sources.tables import read_table
from lineworks.sources.weather import parse_weather_lines


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_incident_lines(read_table(spark, data_dir, "incident_lines"))



PARSED_COLUMNS = ["source_file", "x", "y", "ccr", "reported", "offense", "lat", "lon", "status", "ingested_at"]


def incident_records_parse(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Typed records with a status; optionally the typed table and the quarantine of blank and short lines."""
    records = _records(spark, data_dir)
    if output is None and quarantine is not None:
        bad = records.where(F.col("status").isin("blank", "short"))
        write_table(bad.select("source_file", "line", "status", "ingested_at"), quarantine)
    if output is not None:
        write_table(records.select(*PARSED_COLUMNS, "line"), output, partition_by=["status"])
        if quarantine is not None:
            typed = spark.read.parquet(output)
            bad = typed.where(F.col("status").isin("blank", "short"))
            write_table(bad.select("source_file", "line", "status", "ingested_at"), quarantine)
    return records.select(*PARSED_COLUMNS)


def incidents_by_offense(spark: SparkSession, data_dir: str, offenses=(I.AGGRAVATED_ASSAULT,)) -> DataFrame:
    """Incident lines whose offense field equals one of offenses exactly."""
    return I.incidents_by_offense(_records(spark, data_dir), offenses).select(
        "source_file", "line", "ingested_at", "offense"
    )


def incidents_within_radius(spark: SparkSession, data_dir: str, **circle) -> DataFrame:
    """Incidents strictly inside a planar circle, with distance in metres.

    ``circle`` may set ``cx``, ``cy``, ``radius_m`` and ``metres_per_unit``.
    """
    return I.incidents_within_radius(_records(spark, data_dir), **circle).select(
        "source_file", "line", "ingested_at", "x", "y", "distance_m"
    )


def incident_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longitude,latitude,altitude text of every full, non-header incident line."""
    return I.incident_coordinates(_records(spark, data_dir))


def offense_pair_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None, offenses=("RAPE", "ROBBERY"), label: str = "RapesPlusRobberies"
) -> DataFrame:
    """Combined number of incidents with one of ``offenses``; with output, label<TAB>n text."""
    result = I.offense_count(_records(spark, data_dir), offenses, label)
    if output is not None:
        result = result.checkpoint()
        write_key_value_text(result, output)
    return result


def run_offense_pair_count(spark: SparkSession, data_dir: str, output: str) -> dict:
    """Write ``label<TAB>n`` and return the number of blank and short lines skipped, from one scan."""
    records = _records(spark, data_dir)
    both = records.agg(
        F.count_if((F.col("status") == "ok") & F.col("offense").isin("RAPE", "ROBBERY")).alias("n"),
        F.count_if(F.col("status").isin("blank", "short")).alias("skipped"),
    ).checkpoint()
    result = both.where(F.col("n") > 0).select(F.lit("RapesPlusRobberies").alias("key"), "n")
    write_key_value_text(result, output)
    return {"skipped": int(both.first()["skipped"])}


def skipped_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and short lines that the counting jobs skip: ``(status, n)``."""
    records = _records(spark, data_dir)
    return records.where(F.col("status").isin("blank", "short")).groupBy("status").agg(F.count("*").alias("n"))


def assault_near_point_job(spark: SparkSession, data_dir: str, output: str | None = None, **choice) -> DataFrame:
    """Number of AGGRAVATED ASSAULT incidents within 200 m of the centre; with output, label<TAB>n.

    ``choice`` may set ``offenses``, ``label``, ``cx``, ``cy``, ``radius_m`` and ``metres_per_unit``.
    """
    result = I.offense_count_within_radius(_records(spark, data_dir), **choice)
    if output is not None:
        result = result.checkpoint()
        write_key_value_text(result, output)
    return result


def unusable_assault_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching assault rows whose coordinates cannot be measured (the job's report)."""
    return I.unusable_coordinates(_records(spark, data_dir)).select("source_file", "line", "ingested_at")


def kml_placemarks(spark: SparkSession, data_dir: str, name: str = "crime", description: str = "crime") -> DataFrame:
    """KML placemark blocks of the AGGRAVATED ASSAULT incidents within 200 m of the centre."""
    selected = K.selected_incidents(_records(spark, data_dir))
    return K.kml_placemarks(selected, name, description).select("placemark")


def assault_kml_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One KML document of the assaults near the centre; with ``output``, the ``.kml`` file."""
    selected = K.selected_incidents(_records(spark, data_dir))
    doc = K.kml_documents(K.kml_placemarks(selected), shards=1).select("kml")
    if output is not None:
        doc = doc.checkpoint()
        write_single_text_file(spark, doc, output)
    return doc


def assault_kml_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected rows lacking field 7 or 8: reported, not placed on the map."""
    selected = K.selected_incidents(_records(spark, data_dir))
    return K.missing_coordinate_fields(selected).select("source_file", "line", "ingested_at")


def kml_document_sharded(
    spark: SparkSession, data_dir: str, shards: int = 8, radius_m: float = 2000.0, output: str | None = None
) -> DataFrame:
    """Complete KML documents, one per non-empty shard; with output, one .kml file per shard."""
    selected = K.selected_incidents(_records(spark, data_dir), radius_m=radius_m)
    docs = K.kml_documents(K.kml_placemarks(selected), shards=shards)
    if output is not None:
        docs = docs.checkpoint()
        write_kml_shards(spark, docs, output)
    return docs


def offense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per exact offense text."""
    return I.offense_counts(_records(spark, data_dir))


def offense_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per offense and month of report time."""
    return I.offense_counts_by_month(_records(spark, data_dir))


def offense_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per offense and hour of day, with each hour's share."""
    return I.offense_hour_profile(_records(spark, data_dir))


def incident_grid_heatmap(spark: SparkSession, data_dir: str, cell: float = 500.0) -> DataFrame:
    """Incident counts on a square grid of cell feet, with the assault count per cell."""
    return I.incident_grid_heatmap(_records(spark, data_dir), cell)


def zone_offense_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent offenses of each police zone."""
    return I.zone_offense_ranking(_records(spark, data_dir))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers delivered more than once, with copies, versions and arrival range."""
    return I.duplicate_reports(_records(spark, data_dir))


def offense_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense texts differing from their group's most common spelling only by case or spacing."""
    return I.offense_spelling_variants(_records(spark, data_dir))


def landmark_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landmark, incidents within its own radius, in total and for AGGRAVATED ASSAULT."""
    return S.landmark_incident_counts(_records(spark, data_dir), read_table(spark, data_dir, "landmarks"))


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located incident with its nearest landmark and the distance in metres."""
    return S.nearest_landmark(_records(spark, data_dir), read_table(spark, data_dir, "landmarks"))


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-linkage clusters of distinct assault locations linked within 50 metres."""
    return S.incident_hotspot_clusters(_records(spark, data_dir))


def incident_kmeans_hotspots(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k centres of incident locations per offense by Lloyd's algorithm."""
    return S.incident_kmeans_hotspots(_records(spark, data_dir), k=k)


def incident_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table as merging every line at once produces it."""
    return I.curated_incidents(_records(spark, data_dir))


def report_partition(buckets: int = 32):
    """Partition of the curated incidents: a hash bucket of the report number."""
    return lambda: F.pmod(F.xxhash64("ccr"), F.lit(buckets)).cast("int")


def merge_incident_batch(batch_lines: DataFrame, target: str, buckets: int = 32) -> None:
    """Merge raw incident lines into the curated table keyed by report number."""
    records = parse_incident_lines(batch_lines)
    rows = records.where(
        (F.col("status") == "ok") & F.col("ccr").isNotNull() & (F.col("ccr") != "")
    ).select("ccr", "x", "y", "reported", "offense", "lat", "lon", "ingested_at", "line")
    merge_into(rows, target, ["ccr"], ["ingested_at", "line"], report_partition(buckets), "ccr_bucket")


def near_repeat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of same-offense reports within 400 metres and 28 days, by distance and week: do crimes soon repeat nearby?"""
    return S.near_repeats(I.curated_incidents(_records(spark, data_dir)))


def offense_temperature_job(spark: SparkSession, data_dir: str, station_name: str = "GREYHAVEN REGIONAL FIELD") -> DataFrame:
    """Incidents per day and offense by how warm the day was at ``station_name``."""
    readings = parse_weather_lines(read_table(spark, data_dir, "weather_lines"))
    here = W.readings_at(readings, read_table(spark, data_dir, "stations"), station_name)
    daily = here.groupBy(F.to_date("observed_at").alias("day")).agg(F.max("temperature").alias("temperature"))
    return I.offenses_by_warmth(I.curated_incidents(_records(spark, data_dir)), daily)


def incident_weather_job(
    spark: SparkSession, data_dir: str, station_name: str = "GREYHAVEN REGIONAL FIELD", time_zone: str = "America/New_York"
) -> DataFrame:
    """Each report with the air temperature that held when it was made: the latest valid reading at ``station_name``.

    Report times are local to ``time_zone``; of a time that occurs twice in autumn the first is meant.
    """
    reports = I.curated_incidents(_records(spark, data_dir)).where(F.col("reported").isNotNull())
    reports = reports.select("ccr", "offense", F.convert_timezone(F.lit(time_zone), F.lit("UTC"), "reported").alias("reported_utc"))
    readings = W.readings_at(parse_weather_lines(read_table(spark, data_dir, "weather_lines")), read_table(spark, data_dir, "stations"), station_name)
    joined = asof_join(reports, "reported_utc", readings.select("observed_at", "temperature"), "observed_at")
    return joined.select("ccr", "offense", "reported_utc", "state.observed_at", "state.temperature")


def incident_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by offense, zone and month, with every subtotal and the total."""
    return I.incident_summary(_records(spark, data_dir))


def incident_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each report and when it was current; ``history.merge_history`` keeps the same as a table."""
    return history.report_history(_records(spark, data_dir))


def emerging_hotspots_job(spark: SparkSession, data_dir: str, min_z: float = 1.96) -> DataFrame:
    """Squares and months with significantly more incidents around them than the average."""
    return emerging_hotspots(I.curated_incidents(_records(spark, data_dir)), min_z)


def assault_areas_kml_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Outlines of assault hotspots; with ``output``, also one .kml file with an area for each."""
    areas = cluster_outlines(_records(spark, data_dir))
    if output is not None:
        areas = areas.checkpoint()
        blocks = areas.select(F.col("outline").alias("coords"), area("outline", "assaults", "assaults").alias("placemark"))
        write_single_text_file(spark, K.kml_documents(blocks).select("kml"), output)
    return areas
