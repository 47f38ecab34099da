"""Incremental variants of the jobs with Structured Streaming.

Extract files land in a folder; each job reads that folder as a file stream
(which records processed files in its checkpoint) and keeps a result table
current. Results are written in one of two restart-safe ways:

* Spark's own state store (``groupBy`` in update mode) emits absolute values,
  which are upserted into the result table, so a replayed batch rewrites the
  same values;
* ``foreachBatch`` merges whose outcome does not change when a batch is applied
  twice (maxima, minima, latest versions, per-batch partitions).
"""
