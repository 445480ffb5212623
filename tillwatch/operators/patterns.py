"""Frequent pattern mining over the attributes of fraudulent transactions.

A value can be part of a frequent pattern only if it is frequent itself, and each attribute has at most 100 such
values. They are dictionary-encoded from 1, with 0 for all others, and each transaction is packed into one integer
with a bit field per attribute. A pattern is a code with some fields masked to 0, so mining and matching use only
integer operations.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.rates import fraud_counts, rate_percent, sum_columns
from tillwatch.operators.cleaning import deduplicate_transactions, filter_fraud
from tillwatch.operators.factors import FACTOR_COLUMNS, with_factors
from tillwatch.workspace import materialize

_COLUMNS = tuple(FACTOR_COLUMNS.values())
_MAX_VALUES = 100
_FIELD_MASK = 2 ** _MAX_VALUES.bit_length() - 1
_SHIFTS = {
    name: index * _MAX_VALUES.bit_length() for index, name in enumerate(_COLUMNS)
}
_PATTERN_MASKS = [
    sum(_FIELD_MASK << _SHIFTS[name] for name in subset)
    for size in range(1, len(_COLUMNS) + 1)
    for subset in combinations(_COLUMNS, size)
]


def frequent_fraud_patterns(
    transactions: DataFrame, min_percent: int = 1, min_frauds: int = 3
) -> DataFrame:
    """Return patterns found in at least ``min_percent`` of frauds, with their fraud rates across all transactions.

    A pattern constrains any of category, state, gender, job, hour and amount range. Unconstrained attributes are null.
    """
    if min_percent < 1:
        raise ValueError(f"min_percent must be at least 1, got {min_percent}")
    df = with_factors(transactions).withColumn("hour", F.col("hour").cast("string"))
    frequent_values, min_support = _find_frequent_values(
        deduplicate_transactions(filter_fraud(df), *_COLUMNS), min_percent, min_frauds
    )
    code_counts = (
        deduplicate_transactions(df, _encode(frequent_values).alias("code"), "is_fraud")
        .groupBy("code")
        .agg(*fraud_counts())
    )
    code_counts = materialize(code_counts)

    # Safe to broadcast: patterns with the same mask are disjoint, so at most 100 per mask are frequent (6,300 in total).
    pattern_support = (
        _explode_patterns(code_counts.filter("frauds > 0"))
        .groupBy("pattern")
        .agg(*sum_columns("frauds"))
    )
    frequent_patterns = F.broadcast(pattern_support.filter(f"frauds >= {min_support}"))
    by_pattern = (
        _explode_patterns(code_counts)
        .join(frequent_patterns, "pattern", "left_semi")
        .groupBy("pattern")
    )
    rate = rate_percent("frauds", "transactions").alias("fraud_rate_percent")
    patterns = by_pattern.agg(*sum_columns("transactions", "frauds")).select(
        *_decode(frequent_values), "transactions", "frauds", rate
    )
    return patterns.withColumn("hour", F.col("hour").cast("int"))


def _find_frequent_values(
    frauds: DataFrame, min_percent: int, min_frauds: int
) -> tuple[dict[str, list[str]], int]:
    """Return each attribute's frequent values, by descending frequency, and the minimum support count."""
    stack_args = ", ".join(f"'{name}', {name}" for name in _COLUMNS)
    unpivoted = frauds.selectExpr(
        f"stack({len(_COLUMNS) + 1}, 'all', 'all', {stack_args}) AS (name, value)"
    ).dropna()
    top_values = (
        unpivoted.groupBy("name", "value")
        .count()
        .orderBy(F.desc("count"))
        .take(len(_COLUMNS) * _MAX_VALUES + 1)
    )
    total_frauds = top_values[0]["count"] if top_values else 0
    min_support = max(min_frauds, math.ceil(total_frauds * min_percent / 100))
    frequent_rows = [row for row in top_values if row["count"] >= min_support]
    return {
        name: [row.value for row in frequent_rows if row.name == name]
        for name in _COLUMNS
    }, min_support


def _encode(frequent_values: dict[str, list[str]]) -> Column:
    indices = {
        name: F.array_position(
            collection_literal(frequent_values[name], "array<string>"), F.col(name)
        )
        for name in _COLUMNS
    }
    return sum(
        F.shiftleft(F.coalesce(index, F.lit(0)), _SHIFTS[name])
        for name, index in indices.items()
    )


def _decode(frequent_values: dict[str, list[str]]) -> list[Column]:
    indices = {
        name: F.expr(f"int(shiftright(pattern, {shift}) & {_FIELD_MASK})")
        for name, shift in _SHIFTS.items()
    }
    return [
        collection_literal([None, *frequent_values[name]], "array<string>")[
            index
        ].alias(name)
        for name, index in indices.items()
    ]


def _explode_patterns(code_counts: DataFrame) -> DataFrame:
    """Explode each code into one row per matching ``pattern``, i.e. per non-empty subset of its non-zero fields."""
    zero_fields_sql = " + ".join(
        f"if(code & {_FIELD_MASK << shift}L = 0, {_FIELD_MASK << shift}L, 0L)"
        for shift in _SHIFTS.values()
    )
    return (
        code_counts.withColumn("blank_fields", F.expr(zero_fields_sql))
        .withColumn(
            "mask", F.explode(collection_literal(_PATTERN_MASKS, "array<bigint>"))
        )
        .filter("mask & blank_fields = 0")
        .withColumn("pattern", F.expr("code & mask"))
    )
