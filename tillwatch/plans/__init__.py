"""Predefined queries: each function takes a session and a data directory, and passes the tables to an operator or job.

Queries that write tables use a temporary directory under ``spark.checkpoint.dir``. To set the output path, or to
persist a table across runs, call the job in ``tillwatch.jobs`` or ``tillwatch.streaming`` directly.
"""
