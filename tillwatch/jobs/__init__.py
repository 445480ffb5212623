"""Batch jobs that write tables. Each takes its output folder as an argument and is safe to rerun."""
