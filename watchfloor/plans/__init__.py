"""Predefined queries over a directory of tables. Each query is a function of ``(spark, data_dir)``.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
