"""rillet: real-time event analytics and change-data-capture ingestion on Spark.

The library turns an app event topic into one stored row per active device per
day, routes inserted rows of database change feeds to per-table destinations,
keeps a queryable ledger of consumer positions, and applies keyed document
writes. Every operator is a DataFrame-to-DataFrame function shared by batch
backfills and Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
