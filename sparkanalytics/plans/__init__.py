"""Ready-made queries over a folder of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries with an exactly
stated result carry a DuckDB SQL statement of the same result beside them, used by the
tests as an independent check.
"""
