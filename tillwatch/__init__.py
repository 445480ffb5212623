"""Fraud analytics for labelled card payments, on Apache Spark."""

__version__ = "0.1.0"
