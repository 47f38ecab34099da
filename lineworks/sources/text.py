"""Corpus lines: from a table of raw lines or from a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.text import BYTE_ORDER_MARK, clean_line
from lineworks.session import broadcast_if_small


def corpus_lines(raw: DataFrame) -> DataFrame:
    """Clean lines ``(line_id, path, line_no, line)`` from raw stored lines.

    One leading byte order mark is dropped on line 1 and one trailing CR on
    every line, as a reader that ends lines at LF, CR or CRLF would; blank
    and repeated lines are kept. Every text job starts from this form.
    """
    return raw.select(
        "line_id", "path", "line_no", clean_line("line", "line_no").alias("line")
    )


def stored_file_lines(files: DataFrame) -> DataFrame:
    """Every line of files stored as bytes: ``(file_id, path, line_no, line)``.

    ``files`` has ``file_id``, ``path`` and ``content``. Lines are those that
    ``read_text_folder`` finds in the same files lying in a folder: one leading byte
    order mark is dropped, LF, CR and CRLF end a line, blank lines stay, and bytes
    that are not UTF-8 become U+FFFD. Empty and null files have no lines.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    text = F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, (1 << 31) - 1)).otherwise(text)
    lines = files.select("file_id", "path", F.split(text, "\r\n|\r|\n").alias("lines"))
    # What follows the last line end is a line only if it is not empty.
    n = F.size("lines") - (F.element_at("lines", -1) == "").cast("int")
    return lines.select("file_id", "path", F.posexplode(F.slice("lines", F.lit(1), n))).select(
        "file_id", "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), F.col("col").alias("line")
    )


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as ``(line_id, path, line_no, line)``.

    Spark's text reader ends lines at LF, CR or CRLF, keeps blank lines and
    strips a leading byte order mark; invalid UTF-8 bytes become U+FFFD, as a
    decoding line reader delivers them. Line numbers are rebuilt without holding a
    file in one task: lines of one file split are contiguous and in order within
    their partition, so a line's number is the count of lines in earlier splits
    of its file plus its offset inside its own split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
    # row_id is partition index and row position; file splits are planned the same
    # way on every evaluation, so both uses below see the same ids.
    blocks = lines.groupBy("path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("n")
    )
    by_file = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(by_file), F.lit(0)))
    # One row per file split: usually small enough to leave the lines where they are.
    numbered = lines.join(broadcast_if_small(blocks.checkpoint()), ["path", "block_start"])
    return numbered.select(
        F.col("row_id").alias("line_id"),
        "path",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )
