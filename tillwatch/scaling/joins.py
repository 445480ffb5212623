"""Skew-aware joins between a large fact table with hot keys and a table of any size."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillwatch import settings
from tillwatch.workspace import materialize

# A key outside the 10,000 most frequent holds under 0.01% of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 4096
_ROW_OVERHEAD_BYTES = 16
_SLOT_BYTES = 8
_SALTABLE_JOIN_TYPES = ("left", "inner")


def fits_broadcast(table: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``table`` is within the broadcast threshold.

    Measures the table with one aggregation, unless ``max_rows``, a known upper bound on its row count, already
    shows that it fits. Nested values other than numeric arrays are sized by the length of their JSON encoding.
    """
    threshold = settings.get_broadcast_bytes(table.sparkSession)
    fixed_bytes, size_exprs = _row_sizes(table)
    if max_rows is not None and not size_exprs and max_rows * fixed_bytes <= threshold:
        return True
    return table.select(total_bytes(table)).first()[0] <= threshold


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``table`` in bytes."""
    fixed_bytes, size_exprs = _row_sizes(table)
    return F.expr(f"coalesce(sum({' + '.join([str(fixed_bytes), *size_exprs])}), 0)")


def _row_sizes(table: DataFrame) -> tuple[int, list[str]]:
    """Return the fixed bytes per row and a SQL size expression for each variable-length column."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + _SLOT_BYTES * len(table.columns)
    size_exprs = []
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size_exprs.append(
                f"coalesce(array_size(`{field.name}`), 0) * {_SLOT_BYTES}"
            )
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return fixed_bytes, size_exprs


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Perform a left or inner join that tolerates skewed join keys in ``facts``.

    ``table`` is broadcast if it passes :func:`fits_broadcast`. Otherwise both sides are shuffled, with hot keys
    salted across several tasks. Materialize ``table`` first if it is expensive to compute, because the size
    check scans it.
    """
    return SkewedSide(facts, keys).join(table, how, max_rows)


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`skew_join`, but skip the broadcast check. Use when ``table`` grows with ``facts``."""
    return SkewedSide(facts, keys).shuffle_join(table, how)


class SkewedSide:
    """The large side of :func:`skew_join`.

    As a context manager, it persists the shuffled rows until the block exits, so an iterative job shuffles
    them only once across repeated joins.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self._facts = facts
        self._keys = list(keys)
        self._keep = False
        self._salted: DataFrame | None = None

    def __enter__(self) -> Self:
        self._keep = True
        return self

    def __exit__(self, *exc_info) -> None:
        if self._salted is not None:
            self._salted.unpersist()

    def join(
        self, table: DataFrame, how: str = "left", max_rows: int | None = None
    ) -> DataFrame:
        """Join the fact table to ``table``, using a broadcast join if possible and a salted join otherwise."""
        if how in _SALTABLE_JOIN_TYPES and fits_broadcast(table, max_rows):
            return self._facts.join(F.broadcast(table), self._keys, how)
        return self.shuffle_join(table, how)

    def shuffle_join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Perform a sort-merge join, salting each hot key across several tasks."""
        if how not in _SALTABLE_JOIN_TYPES:
            raise ValueError(f"Only left and inner joins can be salted, got {how!r}")
        replicated = (
            table.join(F.broadcast(self._hot_keys), self._keys, "left")
            .withColumn("_salt", F.expr("explode(sequence(0, coalesce(_ways, 1) - 1))"))
            .drop("_ways")
        )
        return (
            self._salted_facts()
            .join(replicated.hint("merge"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """The most frequent keys in a sample, each with its salt bucket count in ``_ways``."""
        samples_per_slice = settings.SAMPLES_PER_SLICE
        sample = self._facts.select(*self._keys).sample(
            1 / settings.get_sample_stride(self._facts.sparkSession), seed=0
        )
        hot_keys = (
            sample.groupBy(*self._keys)
            .agg(F.count("*").alias("_sampled"))
            .filter(f"_sampled >= {2 * samples_per_slice}")
        )
        num_buckets = F.expr(
            f"int(least(_sampled div {samples_per_slice}, {_MAX_SALT_BUCKETS})) AS _ways"
        )
        return materialize(
            hot_keys.orderBy(F.desc("_sampled"))
            .limit(_MAX_HOT_KEYS)
            .select(*self._keys, num_buckets)
        )

    def _salted_facts(self) -> DataFrame:
        if self._salted is None:
            # Null keys never match, so they can go to any bucket. Hashing the partition id spreads duplicate
            # rows and, unlike a random salt, is deterministic across task retries.
            has_null_key = " OR ".join(f"`{key}` IS NULL" for key in self._keys)
            num_buckets = F.expr(
                f"if({has_null_key}, {_MAX_SALT_BUCKETS}, coalesce(_ways, 1))"
            )
            salt = F.pmod(
                F.hash(*self._facts.columns, F.spark_partition_id()), num_buckets
            )
            salted = self._facts.join(F.broadcast(self._hot_keys), self._keys, "left")
            salted = salted.withColumn("_salt", salt).drop("_ways")
            if self._keep:
                join_keys = [*self._keys, "_salt"]
                salted = (
                    salted.repartition(*join_keys)
                    .sortWithinPartitions(*join_keys)
                    .persist()
                )
            self._salted = salted
        return self._salted
