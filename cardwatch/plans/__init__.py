"""Whole jobs and named queries.

Each named query takes ``(spark, folder)``, where ``folder`` holds the
source tables as ``<name>.parquet``, and returns a DataFrame; the whole
jobs (load, silver, refresh, ingest, training, prediction) also write
their tables under a folder they are given.
"""
