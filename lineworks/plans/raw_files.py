"""The counting jobs run on raw files: from folders of text files, or from a table that stores files as bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators import incidents as I
from lineworks.operators import text as T
from lineworks.operators import weather as W
from lineworks.sinks.text import write_key_value_text, write_table
from lineworks.sources.incidents import parse_incident_lines
from lineworks.sources.tables import read_table
from lineworks.sources.text import read_text_folder, stored_file_lines
from lineworks.sources.weather import parse_weather_lines


def _arrivals(lines: DataFrame, file: str) -> DataFrame:
    return lines.select(F.col("path").alias(file), "line", F.lit(None).cast("timestamp_ntz").alias("ingested_at"))


def _readings(lines: DataFrame) -> DataFrame:
    return parse_weather_lines(_arrivals(lines, "file_name"))


def _incidents(lines: DataFrame) -> DataFrame:
    return parse_incident_lines(_arrivals(lines, "source_file"))


def text_folder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered lines of every stored file."""
    return stored_file_lines(read_table(spark, data_dir, "raw_files"))


def count_lines(corpus: DataFrame, weather: DataFrame, blotter: DataFrame, output: str | None = None) -> DataFrame:
    """Word count, yearly maximum temperature and combined offense count: ``(job, key, value)``.

    Each argument has ``path`` and ``line``. With ``output``, a folder per job holds
    ``key<TAB>value`` lines ordered by key, and the folder ``skipped_lines`` what
    ``skipped_lines`` returns; the result is then read from what was written.
    """
    results = {
        "word_count_job": T.word_frequency(corpus).toDF("key", "value"),
        "max_temperature_job": W.max_temperature_by_year(_readings(weather)).toDF("key", "value"),
        "offense_pair_count_job": I.offense_count(_incidents(blotter), ("RAPE", "ROBBERY"), "RapesPlusRobberies").toDF("key", "value"),
    }
    if output is not None:
        for job, rows in results.items():
            write_key_value_text(rows, f"{output}/{job}", value="value")
            fields = F.split("value", "\t")
            results[job] = rows.sparkSession.read.text(f"{output}/{job}").select(fields[0].alias("key"), fields[1].alias("value"))
        write_table(skipped_lines(weather, blotter), f"{output}/skipped_lines")
    job_rows = [rows.select(F.lit(job).alias("job"), "key", F.col("value").cast("bigint").alias("value")) for job, rows in results.items()]
    return job_rows[0].unionAll(job_rows[1]).unionAll(job_rows[2])


def skipped_lines(weather: DataFrame, blotter: DataFrame) -> DataFrame:
    """Malformed weather lines and blank or short incident lines per file: ``(path, status, n)``."""
    bad = _readings(weather).where(F.col("status") == "malformed").select(F.col("file_name").alias("path"), "status")
    bad = bad.unionAll(_incidents(blotter).where(F.col("status").isin("blank", "short")).select("source_file", "status"))
    return bad.groupBy("path", "status").agg(F.count("*").alias("n"))


def raw_files_run_job(
    spark: SparkSession, data_dir: str, corpus: str = "/inbox/corpus/", weather: str = "/inbox/weather/",
    blotter: str = "/inbox/blotter/", output: str | None = None,
) -> DataFrame:
    """The three counting jobs over stored files, chosen by the folders that their paths start with."""

    def under(folder: str) -> DataFrame:
        files = read_table(spark, data_dir, "raw_files")
        return stored_file_lines(files.where(F.col("path").startswith(folder)))

    return count_lines(under(corpus), under(weather), under(blotter), output)


def run_on_folders(spark: SparkSession, corpus: str, weather: str, blotter: str, output: str | None = None) -> DataFrame:
    """The three counting jobs over folders of text files."""
    return count_lines(*(read_text_folder(spark, folder) for folder in (corpus, weather, blotter)), output)
