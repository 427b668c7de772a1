"""ratewatch: rate monitoring and circuit-breaker state on Spark.

Devices push JSON records into a sharded stream. ratewatch counts them in
tumbling windows, globally (the ``db`` scope) and per device, flags counts
over a threshold, and keeps one expiring state row per key. The same
DataFrame operators run in batch and in Structured Streaming.

Layout:

* ``sources``   - table schemas, batch and streaming readers, sinks.
* ``functions`` - column expressions: payload parsing, epoch/UTC time,
  stored-text numbers, settings checks, notification JSON.
* ``operators`` - DataFrame -> DataFrame building blocks (window counts,
  state rows, upserts, changelogs, data quality, analytics).
* ``plans``     - the breaker job composed from the operators.
* ``streaming`` - the streaming breaker and its micro-batch sinks.
* ``jobs``      - ready-to-run jobs of ``(spark, data_dir)`` over the tables.
"""

__version__ = "0.1.0"
