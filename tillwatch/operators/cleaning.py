"""Normalize and validate raw payment records into the clean transaction table used by every analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, evaluate_once
from tillwatch.functions.text import parse_number
from tillwatch.functions.times import epoch_seconds, parse_time
from tillwatch.schema import FEED_EXTRA_COLUMNS, NUMERIC_TYPES, SOURCE_TO_CANONICAL
from tillwatch.workspace import stage_as_parquet

# Exclusive bounds for a valid amount, in dollars.
MIN_AMOUNT = 0
MAX_AMOUNT = 10000

# Required columns and the rejection reason used when each is null, in order of precedence.
REQUIRED_COLUMN_REASONS = {
    "amount": "missing_amount",
    "merchant_category": "missing_category",
    "state": "missing_state",
    "is_fraud": "missing_label",
}
OUT_OF_RANGE = "amount_out_of_range"
REJECTION_REASONS = (*REQUIRED_COLUMN_REASONS.values(), OUT_OF_RANGE)


class MissingColumnsError(ValueError):
    """Raised when the input is missing source columns needed to build the clean table."""


def _resolve_source_types(
    raw_df: DataFrame, column_mapping: Mapping[str, str]
) -> dict[str, str]:
    """Return the data type of each source column, matching names case-insensitively."""
    dtypes = {name.lower(): data_type for name, data_type in raw_df.dtypes}
    if missing := [source for source in column_mapping if source.lower() not in dtypes]:
        raise MissingColumnsError(
            f"The input lacks the column(s) {', '.join(missing)}; it has {raw_df.columns}"
        )
    return {source: dtypes[source.lower()] for source in column_mapping}


def _safe_cast(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column to ``target_type``, returning null for non-numeric values or integer overflow."""
    if source_type == target_type:
        return F.col(name)
    return (parse_number(name) if source_type == "string" else F.col(name)).try_cast(
        target_type
    )


def normalize(
    raw_df: DataFrame,
    column_mapping: Mapping[str, str] = SOURCE_TO_CANONICAL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep``, then the source columns with their canonical names and types. No rows are dropped."""
    source_types = _resolve_source_types(raw_df, column_mapping)
    df = raw_df.selectExpr(
        *(f"`{name}`" for name in keep),
        *(f"`{old}` AS `{new}`" for old, new in column_mapping.items()),
    )
    for source, name in column_mapping.items():
        target_type = NUMERIC_TYPES.get(name, source_types[source])
        if target_type != source_types[source]:
            typed_column = _safe_cast(name, source_types[source], target_type)
            df = df.withColumn(
                name,
                (
                    evaluate_once(typed_column)
                    if name in REQUIRED_COLUMN_REASONS
                    else typed_column
                ),
            )
    return df


def _is_complete(required_columns: Sequence[str]) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in required_columns)


def _is_amount_in_range(min_amount: float, max_amount: float) -> str:
    # Spark orders NaN above every number, so the upper bound rejects it.
    return f"amount > double('{min_amount}') AND amount < double('{max_amount}')"


def is_clean() -> Column:
    """Return a predicate that is true for normalized rows that pass validation."""
    return F.expr(
        f"{_is_complete(tuple(REQUIRED_COLUMN_REASONS))} AND {_is_amount_in_range(MIN_AMOUNT, MAX_AMOUNT)}"
    )


def drop_incomplete(
    df: DataFrame, required_columns: Sequence[str] = tuple(REQUIRED_COLUMN_REASONS)
) -> DataFrame:
    """Drop normalized rows with a null in any required column. Blank strings do not count as null."""
    return df.filter(_is_complete(required_columns))


def filter_amount(
    df: DataFrame, min_amount: float = MIN_AMOUNT, max_amount: float = MAX_AMOUNT
) -> DataFrame:
    """Keep normalized rows whose amount is strictly between ``min_amount`` and ``max_amount``."""
    return df.filter(_is_amount_in_range(min_amount, max_amount))


def clean(raw_df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Normalize typed or string input to the canonical schema, dropping incomplete rows and out-of-range amounts.

    ``keep`` lists extra columns to pass through and defaults to the feed's ID and date columns present in the
    source. Duplicates and rows with unparseable timestamps are retained.
    """
    if keep is None:
        keep = [name for name in FEED_EXTRA_COLUMNS if name in raw_df.columns]
    return filter_amount(drop_incomplete(normalize(raw_df, keep=keep)))


def with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why :func:`clean` rejects each raw row, or null if the row is valid."""
    source_types = _resolve_source_types(raw_df, SOURCE_TO_CANONICAL)
    typed_columns = {
        name: _safe_cast(
            source, source_types[source], NUMERIC_TYPES.get(name, source_types[source])
        )
        for source, name in SOURCE_TO_CANONICAL.items()
        if name in REQUIRED_COLUMN_REASONS
    }
    null_reasons = [
        F.when(typed_columns[name].isNull(), reason)
        for name, reason in REQUIRED_COLUMN_REASONS.items()
    ]
    is_out_of_range = (typed_columns["amount"] <= MIN_AMOUNT) | (
        typed_columns["amount"] >= MAX_AMOUNT
    )
    return raw_df.withColumn(
        "reason", F.coalesce(*null_reasons, F.when(is_out_of_range, OUT_OF_RANGE))
    )


def filter_fraud(transactions: DataFrame) -> DataFrame:
    """Keep transactions where ``is_fraud`` is exactly 1."""
    return transactions.filter("is_fraud = 1")


def with_event_time(
    transactions: DataFrame, time_format: str | None = None
) -> DataFrame:
    """Add ``event_time`` and its ``hour`` of day, both null where the transaction time cannot be parsed.

    An existing ``event_time`` column is preserved, so calling this first sets the time format for any analysis.
    """
    dtypes = dict(transactions.dtypes)
    if "event_time" not in dtypes:
        if dtypes["transaction_time"] == "string":
            event_time = evaluate_once(parse_time("transaction_time", time_format))
        else:
            event_time = F.col("transaction_time").cast("timestamp_ntz")
        transactions = transactions.withColumn("event_time", event_time)
    return transactions.withColumn("hour", F.hour("event_time"))


def filter_valid_event_time(
    transactions: DataFrame, time_format: str | None = None
) -> DataFrame:
    """Add ``event_time`` and ``hour``, keeping only transactions with a valid timestamp."""
    return with_event_time(transactions, time_format).filter("event_time IS NOT NULL")


def deduplicate_transactions(
    transactions: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return one row per transaction, with only ``txn_id`` and the given columns.

    Rows that share an ID are exact duplicates, so a distinct over the selected columns removes them. Partial
    aggregation combines duplicates before the shuffle, however many there are.
    """
    return transactions.select("txn_id", *columns).distinct()


def prepare_events(
    transactions: DataFrame, key: str, *columns: ColumnOrName
) -> DataFrame:
    """Stage deduplicated transactions with a valid timestamp and non-null ``key``, adding epoch seconds as ``second``.

    The source is scanned once, eagerly. Later sampling, partitioning and running totals read only this projection.
    """
    events = filter_valid_event_time(transactions.filter(f"`{key}` IS NOT NULL"))
    return stage_as_parquet(
        deduplicate_transactions(
            events, key, epoch_seconds("event_time").alias("second"), *columns
        ),
        "events",
    )
