"""Batch jobs and reports. Each takes a SparkSession and the directory of the input tables.

A job that writes a table also takes ``output``, which defaults to a new directory under the
cluster's shared directory. Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling module.
"""
