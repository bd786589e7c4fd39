"""Predefined plans that run each job and analysis against a directory of input tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output
use a new directory under ``spark.checkpoint.dir``; call ``siltwind.jobs`` or ``siltwind.streaming``
directly to choose the output location. The ``*_sql`` modules define equivalent DuckDB reference
queries, which the tests use to validate the plans.
"""
