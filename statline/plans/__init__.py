"""Batch jobs, organized into one package per domain.

In each package, `jobs` contains the entry points, which read tables from a data directory and write
any persisted results to an output directory. `sql` contains equivalent DuckDB queries for the
tests. All other modules contain plain DataFrame transformations.
"""
