"""Load jobs and reports, organized by domain.

Each module has two layers. Jobs take DataFrames, a warehouse and a run, and are called by a scheduler. Functions that
take `(spark, data_dir)` run a job or report on a directory of raw tables in a scratch warehouse and return the result.
A sibling `_sql` module provides the equivalent DuckDB queries, which the tests use as a reference.
"""
