"""Named queries: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that run a batch or streaming job create a new folder under ``spark.checkpoint.dir`` and
return the output written there. Where possible, ``sql/<name>.sql`` provides a DuckDB reference
implementation that the tests compare the query against.
"""
