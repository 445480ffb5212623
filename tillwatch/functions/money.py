"""Expressions for amount bands, conversion to cents and log-scale bucketing."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column, collection_literal

# Boundaries between the report's amount bands, in dollars.
BAND_EDGES = (10, 50, 100, 500)


def band_index(amount: ColumnOrName, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Return the 1-based index of the amount's band. Lower bounds are inclusive."""
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Band edges must be ascending and not empty, got {edges!r}")
    amount = as_column(amount)
    index = F.when(amount < edges[0], 1)
    for band_number, edge in enumerate(edges[1:], start=2):
        index = index.when(amount < edge, band_number)
    return index.when(amount.isNotNull(), len(edges) + 1)


def band_label(index: ColumnOrName, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Return the label for an index from :func:`band_index`, e.g. ``$10-$50``."""
    inner_labels = [f"${low}-${high}" for low, high in pairwise(edges)]
    labels = [f"Under ${edges[0]}", *inner_labels, f"Over ${edges[-1]}"]
    return F.element_at(collection_literal(labels, "array<string>"), as_column(index))


def amount_band(amount: ColumnOrName, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Return the label of the amount's band."""
    return band_label(band_index(amount, edges), edges)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents, rounding half up. Avoids the per-row BigDecimal of ``F.round``."""
    cents = as_column(amount) * 100
    whole_cents = F.floor(cents)
    return whole_cents + (cents - whole_cents >= 0.5).cast("long")


def amount_log_bucket(amount: ColumnOrName) -> Column:
    """Return the log-scale bucket, with two buckets per doubling. Bucket 0 starts at $1; lower amounts map to -1."""
    return F.greatest(F.floor(F.log2(amount) * 2), F.lit(-1)).cast("int")
