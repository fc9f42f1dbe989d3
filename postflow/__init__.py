"""postflow: batch and streaming jobs for social-media pin events on Apache Spark.

The package is organised by role:

* ``functions`` -- Column -> Column expressions (JSON decoding, follower-count parsing, tags,
  UTC calendar parts, object keys).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, latest-by-key, row slicing and
  sampling, connected components, heavy hitters).
* ``sources`` / ``sinks`` -- readers and writers for the message log, the raw archive, the
  relational seed table and the output tables.
* ``streaming`` -- Structured Streaming jobs over the message log.
* ``plans`` -- the named queries: each takes ``(spark, tables)`` where ``tables`` is a directory of
  Parquet tables, and returns a DataFrame.
"""

__version__ = "0.1.0"
