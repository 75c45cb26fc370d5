"""Runnable jobs ``(spark, data_dir) -> DataFrame`` over a folder of source tables
(``rentals``, ``offers``). ``sql/`` holds the same queries in DuckDB SQL for the tests."""
