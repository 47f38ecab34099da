"""Session-level helpers: the shared folder for intermediate tables and how tables are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension table that operators will broadcast on their own.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    On a cluster this names storage that every executor can reach. The library
    never invents a local folder: a session without the setting is an error.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be at most ``limit``.

    Beyond the bound the frame is returned unhinted and Spark plans a shuffle
    join (or AQE converts it at run time when the real size allows).
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def shuffled(df: DataFrame) -> DataFrame:
    """Join ``df`` by a shuffle, even where Spark would find it small enough to broadcast.

    A broadcast passes through the driver. Jobs of many joins on tables that grow with the
    data would hold many such copies there at once.
    """
    return df.hint("merge")
