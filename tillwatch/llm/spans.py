"""Column expressions for slicing text by byte range. A range is a struct of ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_range(start: Column, end: Column) -> Column:
    """Build a range struct from start and end offsets."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def complement_ranges(starts: Column, ends: Column, length: Column) -> Column:
    """Return the gaps before, between and after the merged input ranges: n + 1 gaps for n merged ranges.

    ``starts`` and ``ends`` are arrays in any order, or null if there are no ranges. After sorting them independently,
    a merged range ends exactly where the i-th end is less than the (i + 1)-th start.
    """
    empty_array = F.array().cast("array<bigint>")
    gap_starts = F.array_prepend(
        F.sort_array(F.coalesce(ends, empty_array)), F.lit(0).cast("long")
    )
    gap_ends = F.array_append(
        F.sort_array(F.coalesce(starts, empty_array)), length.cast("long")
    )

    def drop_empty_inner_gaps(gaps: Column) -> Column:
        return F.filter(
            gaps,
            lambda gap, index: (gap["start"] < gap["end"])
            | index.isin(0, F.size(gaps) - 1),
        )

    return _bind_once(
        F.zip_with(gap_starts, gap_ends, byte_range), drop_empty_inner_gaps
    )


def between(gaps: Column) -> Column:
    """Return the covered ranges between the gaps from :func:`complement_ranges`."""
    count = F.size(gaps) - 1
    return F.zip_with(
        F.slice(gaps, 1, count),
        F.slice(gaps, 2, count),
        lambda left, right: byte_range(left["end"], right["start"]),
    )


def join_ranges(data: Column, ranges: Column, separator: str = "") -> Column:
    """Extract the given ranges from a binary value and concatenate them with ``separator``, returning binary."""

    def extract_slices(value: Column) -> Column:
        return F.transform(
            ranges,
            lambda span: F.substring(
                value, span["start"] + 1, span["end"] - span["start"]
            ).cast("string"),
        )

    return F.array_join(_bind_once(data, extract_slices), separator).cast("binary")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
