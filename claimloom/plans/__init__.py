"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

The folder contains either the source tables as ``<name>.parquet`` or a warehouse. A query that runs a
job writes its tables to a scratch warehouse, never to the data folder, and returns the written output.
"""
