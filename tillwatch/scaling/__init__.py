"""Utilities for handling data skew, where one card, merchant or file accounts for a large share of all rows."""
