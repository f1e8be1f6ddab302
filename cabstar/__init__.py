"""Taxi-trip analytics on Spark.

The package loads monthly trip files and zone lookups into a star schema,
labels, measures and filters trips, builds demand and revenue marts, and
grades the data with reusable checks. Everything is expressed as DataFrame
operations so Catalyst plans it and the work spreads over a cluster.

Subpackages:

* ``sources``   - reading landed files, lookups, code lists, catalogs, JDBC
* ``functions`` - column expressions (duration, totals, calendar, rounding)
* ``operators`` - DataFrame-to-DataFrame steps (normalize, joins, marts,
  checks, sketches, graph and model jobs)
* ``plans``     - composed jobs that read and write a warehouse
* ``streaming`` - Structured Streaming ingestion and running aggregates
"""

__version__ = "0.1.0"
