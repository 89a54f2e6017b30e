"""Predefined queries over a data directory that stores the input tables as ``<table>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it new
directories under ``spark.checkpoint.dir``. A ``.sql`` file next to a query defines the expected
result in DuckDB SQL, which the tests use as a reference.
"""
