"""tallywick: batch and streaming metrics over incident records, built on Spark.

The package decodes JSON or CSV incident records against a declared schema,
archives them as time-partitioned Parquet, and computes per-batch top-N
rankings, pattern-match counts, restart-safe running totals and summary
reports.  The same DataFrame operators serve batch jobs over stored tables
and Structured Streaming jobs over live feeds.

Layout:

* ``functions``  column expressions (key normalization, the gun-status
  pattern, batch labels, JSON decoding);
* ``operators``  ``DataFrame -> DataFrame`` building blocks;
* ``sources``    readers for feeds, CSV exports, archives and metric tables;
* ``sinks``      writers for the archive, metric logs and totals versions;
* ``plans``      whole jobs over stored tables, each ``(spark, tables_dir)``;
* ``streaming``  the micro-batch pipeline and streaming aggregations.
"""

__version__ = "0.1.0"
