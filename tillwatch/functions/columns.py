"""Helpers for building column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream operators reuse its result.

    Predicate pushdown inlines projected expressions into the filter, which would parse the same
    text once per reference. Spark never inlines the output of ``explode``.
    """
    return F.explode(F.array(expr))


def collection_literal(value: list | dict | None, data_type: str) -> Column:
    """Build an array or map literal of any size, passing it to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
