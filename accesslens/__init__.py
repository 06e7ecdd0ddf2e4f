"""accesslens: web server access-log analytics on Spark.

Read Common Log Format lines (plain or gzip text files, or a landing table of
delivered lines), classify and parse them with built-in Spark expressions,
rank each day's top visitors and endpoints, write CSV reports, set bad lines
aside, reconcile reports against the raw log, and keep counts current in
batch and streaming ingestion.
"""

__all__ = ["queries"]
