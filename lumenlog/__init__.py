"""lumenlog: ad-log reporting, user profiling, identity resolution, recharge
monitoring and web-log analytics, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   – readers and writers at the edges (text, Parquet, JSON, JDBC).
* ``functions`` – column expressions shared by the jobs (number parsing, IDs,
  IPv4, geohash, 17-digit timestamps, text splitting).
* ``operators`` – reusable relational operators Spark lacks out of the box
  (range join, connected components, bounded broadcast lookup, top-k).
* ``plans``     – the batch jobs, each a function from DataFrames to a DataFrame
  plus a ``(spark, tables_dir)`` entry point that reads the named tables.
* ``streaming`` – the Structured Streaming jobs and replay-safe sinks.
"""

__version__ = "0.1.0"
