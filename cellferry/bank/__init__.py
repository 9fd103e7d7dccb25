"""Jobs that migrate a bank's risk check data to a wide-column store.

Each job takes a SparkSession and the directory containing the bank's Parquet tables, and returns
a DataFrame. Jobs that write output use a new scratch workspace. An equivalent DuckDB query is
defined next to each job, and the tests compare their results.
"""
