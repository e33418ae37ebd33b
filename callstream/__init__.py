"""callstream: word counts, call-record analytics and stream delivery on Spark.

The package is a set of DataFrame-to-DataFrame functions that compose with
``DataFrame.transform``.  Stateless steps are column expressions shared by
batch and streaming plans; ordered per-key steps use window functions over
key/order blocks in batch and keyed state in Structured Streaming.

Layout:

* ``functions`` - column expressions (tokenizer, strict integer parsing,
  record rendering, UTF-8 codecs, hour buckets).
* ``sources`` - readers for tables, text files, call logs and message topics.
* ``operators`` - batch operators (word counts, call parsing, routing,
  running totals, caller intervals, failure alarms).
* ``streaming`` - streaming jobs and keyed stateful processors.
* ``sinks`` - text, rolling-file, message, hash and JDBC writers.
* ``plans`` - ready-made jobs over the standard tables, each a function of
  ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "sinks", "plans"]
