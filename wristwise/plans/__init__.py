"""Queries and jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

A job also takes an ``output`` directory, writes its tables there and returns its main table as written.
"""
