"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that load tables write them to a new directory under ``spark.checkpoint.dir`` and return
the data read back. To persist the tables, call the functions in ``matchledger.jobs`` with your own
output paths.
"""
