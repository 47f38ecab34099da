"""Text and table writers.

All writers use Spark's text or Parquet writer, so every executor writes its
own part files; none gathers a result on the driver. Writers refuse an
existing output folder unless told to replace it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_key_value_text(df: DataFrame, path: str, key: str = "key", value: str = "n") -> None:
    """``key<TAB>value`` lines ordered by key (UTF-8 byte order) across part files.

    The global sort range-partitions the keys, so part files are ordered and
    each is sorted; the write fails if ``path`` exists.
    """
    lines = df.orderBy(F.col(key).asc()).select(
        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").text(path)


def write_pair_text(df: DataFrame, path: str, word: str = "word", n: str = "n") -> None:
    """``(word,n)`` lines, unsorted, no header or quoting; fails if ``path`` exists."""
    lines = df.select(F.format_string("(%s,%d)", F.col(word), F.col(n)).alias("value"))
    lines.write.mode("errorifexists").text(path)


def expand_counts(counts: DataFrame, word: str = "word", n: str = "n", chunk: int = 1 << 16) -> DataFrame:
    """Turn ``(word, n)`` back into ``n`` rows of ``(word, 1)``.

    A count is first cut into chunks of at most ``chunk`` rows that are spread
    over partitions, so a very frequent word is expanded by many tasks rather
    than by one.
    """
    pieces = counts.select(
        F.col(word).alias("word"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col(n) - 1) / chunk).cast("int"))).alias("piece"),
        F.col(n).alias("total"),
    ).select(
        "word",
        F.least(F.lit(chunk), F.col("total") - F.col("piece") * chunk).alias("size"),
        "piece",
    )
    spread_out = pieces.repartition("word", "piece")
    return spread_out.select(
        "word", F.explode(F.array_repeat(F.lit(1).cast("bigint"), F.col("size").cast("int"))).alias("n")
    )


def hadoop_fs(spark: SparkSession, path: str):
    """File system of ``path``, the path as an object of that system, and Spark's Java gateway."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def write_single_text_file(spark: SparkSession, text_rows: DataFrame, path: str, replace: bool = False) -> None:
    """Write a one-row text result as exactly the file ``path``.

    Spark writes the row into a staging folder beside the target; the part file
    is then renamed onto ``path`` through the Hadoop file system, so a reader
    sees either the old file or the complete new one.
    """
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    _without_final_lf(text_rows).coalesce(1).write.mode("errorifexists").text(staging)
    fs, target, jvm = hadoop_fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if fs.exists(target) and not replace:
        raise FileExistsError(path)
    move_onto(spark, parts[0].toString(), path)
    fs.delete(staged, True)


def move_onto(spark: SparkSession, source: str, path: str) -> None:
    """Move a file onto ``path``, replacing what is there in one step."""
    _, target, jvm = hadoop_fs(spark, path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(jvm.org.apache.hadoop.fs.Path(source), target, options)


def _without_final_lf(text_rows: DataFrame, col: str | None = None) -> DataFrame:
    """Drop one final LF of a text column; the text writer ends every row with one."""
    col = col or text_rows.columns[0]
    value = F.col(col)
    trimmed = F.when(value.endswith("\n"), F.expr(f"substring(`{col}`, 1, length(`{col}`) - 1)")).otherwise(value)
    others = [c for c in text_rows.columns if c != col]
    return text_rows.select(*others, trimmed.alias("value"))


def write_kml_shards(spark: SparkSession, documents: DataFrame, path: str) -> None:
    """One ``.kml`` document per shard, as ``path/shard=<n>/<part>.kml``; fails if ``path`` exists.

    Executors write the shards in parallel with the text writer; the part
    files are then given the ``.kml`` extension by renames on the file system
    (one metadata operation per shard, no data through the driver).
    """
    docs = _without_final_lf(documents.select("shard", "kml"), "kml")
    docs.repartition("shard").write.mode("errorifexists").partitionBy("shard").text(path)
    fs, root, jvm = hadoop_fs(spark, path)
    for shard_dir in fs.listStatus(root):
        if not shard_dir.isDirectory():
            continue
        for part in fs.listStatus(shard_dir.getPath()):
            name = part.getPath().getName()
            if name.startswith("part-") and name.endswith(".txt"):
                fs.rename(part.getPath(), jvm.org.apache.hadoop.fs.Path(shard_dir.getPath(), name[:-4] + ".kml"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a Parquet table, optionally partitioned; fails if ``path`` exists unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
