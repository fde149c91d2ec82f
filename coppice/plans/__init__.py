"""Batch jobs on the viewing, connection and run-log data.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write data also take an ``output``
directory, which defaults to a new directory in the cluster's shared storage. Each ``*_sql`` module holds DuckDB
reference queries for the matching job module, which the tests compare the job results against.
"""
