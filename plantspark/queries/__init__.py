"""Predefined queries over a directory of Parquet feeds. Each is a function of `(spark, data_dir)`.

Queries that write tables use a new directory under `spark.checkpoint.dir`, which exists only for the
lifetime of the process. To keep the tables, call the underlying job with your own output paths.
"""
