"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` runs the jobs on a folder of Parquet tables, and ``sql`` provides equivalent
DuckDB SQL queries that the tests use as a reference.
"""
