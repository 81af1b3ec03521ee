"""Named queries. Each takes ``(spark, location)`` and returns a DataFrame.

``location`` is a warehouse or a directory of ``<table>.parquet`` and is treated as read-only. Queries
that run a job use a temporary working copy, so they act as dry runs.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as
the specification for the query results.
"""
