"""Skew-aware window functions for keys that may have too many rows for one task.

A window partitioned by card sends every row of a card to one task, and an unpartitioned window sends the
whole table to one task. :class:`Sequences` samples the input first and uses a plain window if there are no
hot keys. Otherwise it splits each hot key into slices at sampled boundary rows, evaluates the window within
each slice, and merges in the state it needs from preceding slices. Results are exact either way.
"""

import copy
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.functions.columns import ColumnOrName, evaluate_once
from tillwatch.workspace import materialize

# Beyond this count, slices grow in size instead, which bounds the two broadcast tables.
_MAX_SLICES = 32_768

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame of a key's rows, for use with :meth:`Sequences.with_running`."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[..., Column]
    value: ColumnOrName
    frame: tuple[int, int]


def _add(*parts: Column) -> Column:
    first, *rest = (F.coalesce(part, F.lit(0)) for part in parts)
    return sum(rest, first)


def _greatest(*parts: Column) -> Column:
    return F.greatest(*parts) if len(parts) > 1 else parts[0]


def sum_preceding(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the key's preceding rows; 0 for the first row."""
    return RunningAggregate(F.sum, _add, value, _PRECEDING_FRAME)


def cumulative_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the key's preceding rows and the current row."""
    return RunningAggregate(F.sum, _add, value, _CUMULATIVE_FRAME)


def sum_overall(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over all rows of the key."""
    return RunningAggregate(F.sum, F.coalesce, value, _UNBOUNDED_FRAME)


def max_preceding(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum of ``value`` over the key's preceding rows; null if there are none."""
    return RunningAggregate(F.max, _greatest, value, _PRECEDING_FRAME)


def position() -> RunningAggregate:
    """Compute the 1-based row number within the key, as a bigint."""
    return cumulative_sum(F.lit(1))


class Sequences:
    """The rows of each key in ascending order. With no keys, the whole table is one sequence.

    Key and order columns must not be null, and ``order_by`` must define a total order within a key, with the
    highest-cardinality column (usually an id) last. Creating an instance runs one small sampling job. Its
    methods take the same rows again, possibly with additional columns, so calls can be chained.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._rows = df
        self._keys = list(keys)
        self._order = list(order_by)
        # Sample by hash so that task retries select the same rows.
        self._stride = settings.get_sample_stride(df.sparkSession)
        self._draw = F.xxhash64(*keys, order_by[-1])
        self._sample = df.filter(self._draw % self._stride == 0)
        self._cuts, self._search_depth = self._find_cuts()

    @property
    def is_sliced(self) -> bool:
        """Whether any key has enough rows to be split into slices."""
        return self._cuts is not None

    def within(self, *extra_keys: str) -> "Sequences":
        """Return a copy that is also partitioned by ``extra_keys``, reusing the ordering and the sample."""
        subpartitioned = copy.copy(self)
        subpartitioned._keys = [*self._keys, *extra_keys]
        if self.is_sliced:
            subpartitioned._cuts, subpartitioned._search_depth = (
                subpartitioned._find_cuts()
            )
        return subpartitioned

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows of unsliced keys and the rows of sliced keys. Requires keys and :attr:`is_sliced`."""
        hot_keys = F.broadcast(self._cuts.select(*self._keys))
        return self._rows.join(hot_keys, self._keys, "left_anti"), self._rows.join(
            hot_keys, self._keys, "left_semi"
        )

    def with_previous(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add the previous row's value for each ``name=column`` pair; null for the key's first row."""
        window = self._window()
        lagged = {name: F.lag(column).over(window) for name, column in columns.items()}
        if not self.is_sliced:
            return df.withColumns(lagged)
        # A boundary is the last row of its slice, so it supplies the lag values for the next slice's first row.
        boundary_values = {
            name: F.expr(f"get(_cuts, _slice - 1).row.`{column}`")
            for name, column in columns.items()
        }
        is_slice_start = F.row_number().over(window) == 1
        return (
            self._with_slice(df)
            .withColumns(boundary_values)
            .drop("_cuts")
            .withColumns(
                {
                    name: F.when(is_slice_start, F.col(name)).otherwise(lagged[name])
                    for name in columns
                }
            )
            .drop("_slice")
        )

    def with_running(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add running aggregates, such as ``rank=position()`` or ``spent=sum_preceding("amount")``."""
        window = self._window()
        partials = {
            name: agg.aggregate(agg.value).over(window.rowsBetween(*agg.frame))
            for name, agg in aggs.items()
        }
        if not self.is_sliced:
            return df.withColumns(
                {name: agg.merge(partials[name]) for name, agg in aggs.items()}
            )
        return (
            self._with_slice(df)
            .drop("_cuts")
            .withColumns(partials)
            .join(F.broadcast(self._carried(df, aggs)), [*self._keys, "_slice"], "left")
            .withColumns(
                {
                    name: agg.merge(F.col(f"_carried.{name}"), F.col(name))
                    for name, agg in aggs.items()
                }
            )
            .drop("_slice", "_carried")
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self._keys, *(["_slice"] if self.is_sliced else [])
        ).orderBy(*self._order)

    def _carried(self, df: DataFrame, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per hot-key slice, aggregating the preceding slices (all slices for unbounded frames)."""
        if self._keys:
            df = df.join(
                F.broadcast(self._cuts.select(*self._keys)), self._keys, "left_semi"
            )
        slice_totals = (
            self._with_slice(df)
            .groupBy(*self._keys, "_slice")
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        carryover_cols = [
            agg.aggregate(name)
            .over(
                window.rowsBetween(
                    *(
                        _UNBOUNDED_FRAME
                        if agg.frame == _UNBOUNDED_FRAME
                        else _PRECEDING_FRAME
                    )
                )
            )
            .alias(name)
            for name, agg in aggs.items()
        ]
        return slice_totals.select(
            *self._keys, "_slice", F.struct(*carryover_cols).alias("_carried")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the key's slice boundaries as ``_cuts``, and the number of boundaries before the row as ``_slice``."""
        if self._keys:
            df = df.join(F.broadcast(self._cuts), self._keys, "left")
        else:
            df = df.withColumn("_cuts", self._cuts.scalar())
        df = df.withColumns({"_slice": F.lit(0), "_place": F.struct(*self._order)})
        # Binary search, unrolled into one projection per step. A higher-order function would fall out of
        # codegen, and Spark would then copy the whole array into every row.
        for bit in reversed(range(self._search_depth)):
            step = 1 << bit
            is_after_boundary = f"get(_cuts, _slice + {step - 1}).place < _place"
            df = df.withColumn(
                "_slice", F.expr(f"if({is_after_boundary}, _slice + {step}, _slice)")
            )
        # Spark traces a join key's lineage by inlining its expression, which would triple in size with every step.
        return df.drop("_place").withColumn("_slice", evaluate_once(F.col("_slice")))

    def _find_cuts(self) -> tuple[DataFrame | None, int]:
        """Return each hot key's sorted boundary rows and the binary search depth; ``(None, 0)`` if no key is hot."""
        samples_per_slice = settings.SAMPLES_PER_SLICE
        key_counts = self._sample.groupBy(*self._keys).agg(
            F.count("*").alias("_sampled")
        )
        hot_keys = key_counts.filter(f"_sampled >= {2 * samples_per_slice}")
        total_samples, max_key_samples = hot_keys.selectExpr(
            "sum(_sampled)", "max(_sampled)"
        ).first()
        if total_samples is None:
            return None, 0

        self._sample = materialize(self._sample)
        downsample_factor = math.ceil(total_samples / (_MAX_SLICES * samples_per_slice))
        search_depth = math.ceil(
            max_key_samples / (downsample_factor * samples_per_slice)
        ).bit_length()
        boundary = F.struct(
            F.struct(*self._order).alias("place"),
            F.struct(*self._rows.columns).alias("row"),
        )
        spacing = f"greatest({samples_per_slice}, ceil(size(_cuts) / {(1 << search_depth) - 1}))"
        boundaries = (
            self._sample.filter(self._draw % (self._stride * downsample_factor) == 0)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_list(boundary)).alias("_cuts"))
            .filter(f"size(_cuts) >= {2 * samples_per_slice}")
            .withColumn(
                "_cuts",
                F.expr(f"filter(_cuts, (cut, index) -> (index + 1) % {spacing} = 0)"),
            )
        )
        return materialize(boundaries), search_depth
