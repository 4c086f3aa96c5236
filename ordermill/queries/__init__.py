"""Predefined queries over a directory of Parquet tables: `query(spark, data_dir) -> DataFrame`.

The input directory is never modified. Queries that write tables use a new warehouse under
`spark.checkpoint.dir`, which lasts until the application ends. Each module has a `_sql` counterpart
with a simple reference implementation in DuckDB SQL; the tests compare their results.
"""
