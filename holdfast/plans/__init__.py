"""End-to-end jobs composed from sources, operators and models.

A function of ``(spark, data_dir)`` is a report: it reads the tables in ``data_dir`` and returns a DataFrame. Reports
that also write output take an ``output_dir`` and overwrite only their own subfolders there, defaulting to scratch
space. The ``*_sql`` modules provide equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
