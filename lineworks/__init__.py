"""Line-oriented analytics on Spark.

Three job families share one design: raw text lines arrive as Parquet rows,
column expressions parse them where they are, and Spark's own aggregation,
join and window operators do the work.

* text: word counts, corpus reports, whole-word search and indexes;
* weather: fixed-width surface observations, yearly extremes, station reports;
* incidents: tab-separated police extracts, offense counts, distance filters,
  spatial joins and KML map layers.

Every operator is a function from DataFrame to DataFrame built from
``pyspark.sql.functions``; the ``plans`` modules bind them to tables in a data
folder, ``sinks`` write text outputs and ``streaming`` runs the incremental
variants with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
