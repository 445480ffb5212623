"""Readers for payment data and writers for results. Paths may be any URI that Spark can access."""
