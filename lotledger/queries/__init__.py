"""Query entry points for every job. Each takes a Spark session and a folder of input tables.

Queries never write to the data folder. Any output goes to a new folder under
``spark.checkpoint.dir``; to keep the output, call the underlying job with a path.

The ``sql`` folder holds DuckDB reference implementations of most queries, used by the tests.
"""
