"""logtide: PySpark jobs that turn sharded streams of raw log records into queryable tables.

Subpackages: ``sources`` (record reads and validation), ``functions`` (column helpers, codecs,
ordered scans), ``operators`` (decode, routes, unbundle, batching), ``sinks`` (delivery and
table writes), ``streaming`` (Structured Streaming consumers) and ``plans`` (jobs over stored
tables, taking ``(spark, base)``).
"""

__version__ = "0.1.0"
