"""keyflow: keyed event-stream and changelog analytics on Apache Spark.

The library turns message-topic dumps (rows carrying ``msg_offset``,
``msg_partition``, ``msg_key`` and ``msg_time`` plus a payload) into retail,
changelog and stream-analytics results. Every operator is a plain
``DataFrame -> DataFrame`` function so the same logic serves batch jobs over
Parquet dumps and Structured Streaming queries over growing folders.

Subpackages:

* ``functions`` - column expressions (case-insensitive labels, Java-style
  splitting, epoch-millisecond times).
* ``sources`` - topic dumps, JSON / XML / Avro feeds, catalogs and sinks.
* ``operators`` - the DataFrame operators (invoices, changelogs, joins,
  event time, aggregates, graph, baskets, models).
* ``plans`` - the named jobs, each ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming runners with checkpoints and state.
"""

__version__ = "0.1.0"
