"""logweave: HTTP access-log analytics on Apache Spark.

Raw web-server log lines (files, a socket or a message topic) are split into
request fields, cleaned and typed, and either delivered to a sink (columnar
tables, CSV, a topic, a search index) or summarised by the dashboard and
traffic queries in :mod:`logweave.plans`. Every transformation is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs in batch jobs and in Structured Streaming.
"""

__version__ = "0.1.0"
