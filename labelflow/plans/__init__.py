"""Queries over the specimen workload's tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet file (or folder) per table, named ``<table>.parquet``.
Queries that write use a fresh folder under the session's shared ``spark.checkpoint.dir``.
"""
