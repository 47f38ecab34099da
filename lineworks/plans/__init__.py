"""Named jobs: each binds operators to the tables of a data folder.

Every job takes ``(spark, data_dir)`` (plus its parameters) and returns a
DataFrame; jobs that also write files take output paths and write through
``lineworks.sinks``.
"""
