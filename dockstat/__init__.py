"""dockstat: bike-share station availability analytics on Apache Spark.

The package turns landed feed documents and broker messages into raw,
clean and aggregate tables (availability facts, a type 2 station
dimension, hourly, daily and per-station statistics), and derives
reports, data-quality checks and pipeline-health metrics and alerts.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark SQL column expressions, so the same code serves batch jobs and
Structured Streaming queries and stays inside the JVM.
"""

__version__ = "0.1.0"
