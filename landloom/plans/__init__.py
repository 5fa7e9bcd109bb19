"""Predefined queries that apply operators and jobs to the tables in a data directory.

Each query takes a Spark session and the directory. Queries that write also take ``output``, which
defaults to a new directory under ``spark.checkpoint.dir``. Each module has a matching ``*_sql``
module with equivalent DuckDB SQL, and the tests compare their results.
"""
