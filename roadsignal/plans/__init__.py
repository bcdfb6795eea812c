"""Predefined analyses that run against a data directory.

Functions that take ``(spark, data_dir)`` are complete queries. Those that write results also accept an
``output_dir``, which defaults to a new directory in the cluster's shared storage. Each ``*_sql``
module holds the equivalent DuckDB queries for its sibling module, which the tests use as a reference.
"""
