"""Structured Streaming jobs over the live payment feed.

The feed contains duplicates and delivers some rows weeks late, so a watermark would drop data. Jobs with small
state use Spark's state store. Jobs that need the full transaction history keep it in a time-partitioned table
instead, and each micro-batch reads only the days it covers and the Parquet pages that match its late rows.
"""
