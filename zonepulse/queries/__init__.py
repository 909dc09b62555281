"""Predefined queries over a directory of feeds. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Reports on the main mart also take a ``window``, which defaults to ``MART_WINDOW``.

Queries that run a job write to a new warehouse in the session's shared directory. Where a result can
be expressed in plain SQL, a reference ``*_SQL`` constant (DuckDB dialect, one view per feed) is
defined next to the query, and the tests check that both return the same result.
"""
