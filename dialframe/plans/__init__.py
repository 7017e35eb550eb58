"""Predefined queries: functions that take ``(spark, data_dir)`` and run an operator or job with standard arguments.

Queries that write data use a new subdirectory of the cluster's shared directory and return the data read back from it.
Each query's ``*_SQL`` constant is the equivalent DuckDB SQL; the tests compare the two results.
"""
