"""Job definitions. Each job takes a SparkSession and a data directory, and returns a DataFrame.

Jobs read tables from the data directory and write only to the shared workspace. A ``<JOB>_SQL``
constant next to a job holds the equivalent DuckDB query; the tests compare the two results.
"""
