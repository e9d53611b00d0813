"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder contains the Parquet tables ``trips``, ``trip_arrivals``, ``raw_trips``,
``landing_lines`` and ``upload_lines``. Queries write only to scratch space under
``spark.checkpoint.dir`` and never modify the data folder.

Queries that can be expressed in SQL have a matching ``..._SQL`` constant with the DuckDB
equivalent, and the tests compare the two results.
"""
