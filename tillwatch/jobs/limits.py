"""Backtest daily spending limits on historical purchases to weigh fraud prevented against customer impact."""

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import to_cents
from tillwatch.functions.times import DAY
from tillwatch.operators.cleaning import prepare_events
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.small import create_local_df
from tillwatch.scaling.trailing import TrailingSum, with_trailing_totals
from tillwatch.sources.storage import write_tables
from tillwatch.workspace import releasing, stage_as_parquet

LIMITS = (500, 1000, 2000, 5000)


def replay_limits(
    transactions: DataFrame, output_folder: str, limits: Sequence[int] = LIMITS
) -> DataFrame:
    """Write the purchases each dollar limit would have declined to the ``declined`` table, and return totals per limit.

    A purchase is declined if it would push the card's approved spend in the trailing 24 hours over the limit.
    """
    spark = transactions.sparkSession
    with releasing(spark):
        purchases = prepare_events(
            transactions, "card_id", to_cents("amount").alias("cents"), "is_fraud"
        )
        purchase_count = purchases.count()
        tables = write_tables(
            {"declined": _find_declined_purchases(purchases, limits)},
            output_folder,
            partition_by="limit_dollars",
        )

    per_limit = tables["declined"].groupBy("limit_dollars")
    per_limit = per_limit.agg(
        F.count("*").alias("declined"),
        F.expr("count_if(is_fraud = 1) AS frauds_stopped"),
        F.expr("sum(if(is_fraud = 1, cents, 0)) AS loss_stopped_cents"),
        F.expr(
            "count(DISTINCT if(is_fraud = 1, NULL, card_id)) AS inconvenienced_cards"
        ),
    )
    limits_df = create_local_df(
        spark, [(limit,) for limit in limits], "limit_dollars int"
    )
    limits_df = limits_df.join(per_limit, "limit_dollars", "left").fillna(0)
    return limits_df.select(
        "limit_dollars",
        (purchase_count - F.col("declined")).alias("approved"),
        *per_limit.columns[1:],
    )


def _find_declined_purchases(purchases: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return one row per declined (purchase, limit) pair.

    A purchase is always declined if it exceeds the limit on its own, and always approved if it stays within the limit
    even with all other purchases in the trailing 24 hours. Any other decision depends on earlier decisions, which no
    window function can express, so those purchases are replayed sequentially per card, limit and interval.
    """
    # Cleaning removes negative amounts. If a caller keeps them, refunds can allow a purchase larger than the limit.
    refund_cents = (
        purchases.filter("cents < 0").agg(F.sum(-F.col("cents"))).first()[0] or 0
    )
    limits = sorted(set(limits))
    exceeds_limit = (
        F.col("cents") > 100 * F.col("limit_dollars").cast("long") + refund_cents
    )
    exploded_limits = F.explode(F.lit(limits).cast("array<int>"))
    always_declined = purchases.withColumn("limit_dollars", exploded_limits).filter(
        exceeds_limit
    )

    days = F.expr(f"explode(sequence(since div {DAY}, until div {DAY}))")
    intervals = stage_as_parquet(
        _find_replay_intervals(purchases, limits, refund_cents).withColumn("day", days),
        "stretches",
    )
    replay_candidates = (
        skew_join(
            purchases.withColumn("day", F.expr(f"second div {DAY}")),
            intervals,
            ["card_id", "day"],
            "inner",
        )
        .filter(
            F.col("second").between(F.col("since"), F.col("until")) & ~exceeds_limit
        )
        .repartition("card_id", "limit_dollars", "since")
        .sortWithinPartitions("card_id", "limit_dollars", "second", "txn_id")
        .select(always_declined.columns)
    )
    return always_declined.unionByName(_replay_sequentially(replay_candidates))


def _find_replay_intervals(
    purchases: DataFrame, limits: Sequence[int], refund_cents: int
) -> DataFrame:
    """Return the intervals to replay per card and limit, as epoch seconds from ``since`` to ``until`` inclusive.

    A second needs replay if its trailing 24-hour spend would exceed the limit with every eligible purchase approved.
    Such seconds less than a day apart are merged into one interval, which starts with a 24-hour lookback. Every
    eligible purchase in the lookback is approved, so intervals are independent, and they never overlap.
    """
    eligible_amounts = {
        f"now_{limit}": F.expr(
            f"if(cents <= {100 * limit + refund_cents}, cents, NULL)"
        )
        for limit in limits
    }
    upper_bounds = (
        F.sum(F.when(amount < 0, 0).otherwise(amount)).alias(name)
        for name, amount in eligible_amounts.items()
    )
    # Trailing totals exclude the current second, so aggregate purchases in the same second into one event.
    spend_per_second = purchases.groupBy("card_id", "second").agg(
        F.min("txn_id").alias("txn_id"), *upper_bounds
    )
    trailing_sums = {
        f"before_{limit}": TrailingSum(F.col(f"now_{limit}"), DAY - 1)
        for limit in limits
    }
    exceeded_limits = [
        F.when(F.col(f"before_{limit}") + F.col(f"now_{limit}") > 100 * limit, limit)
        for limit in limits
    ]

    # With one row per day, even the busiest card's partition is small enough for a regular window function.
    day_window = Window.partitionBy("card_id", "limit_dollars").orderBy("day")
    is_interval_start = F.coalesce(
        F.col("since") > F.lag("until").over(day_window), F.lit(True)
    )
    return (
        with_trailing_totals(
            stage_as_parquet(spend_per_second, "seconds"), "card_id", **trailing_sums
        )
        .withColumn(
            "limit_dollars", F.explode(F.array(*exceeded_limits).cast("array<int>"))
        )
        .filter("limit_dollars IS NOT NULL")
        .groupBy("card_id", "limit_dollars", F.expr(f"second div {DAY} AS day"))
        .agg(
            (F.min("second") - (DAY - 1)).alias("since"), F.max("second").alias("until")
        )
        .withColumn(
            "since", F.max(F.when(is_interval_start, F.col("since"))).over(day_window)
        )
        .groupBy("card_id", "limit_dollars", "since")
        .agg(F.max("until").alias("until"))
    )


def _replay_sequentially(sorted_purchases: DataFrame) -> DataFrame:
    """Return the declined purchases from input sorted by card, limit and time.

    Each task keeps only the trailing 24 hours of approved purchases as state.
    """

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        recent_approvals = deque()
        trailing_spend = 0
        for batch in batches:
            declined_indices = []
            columns = (
                batch[name].to_numpy().tolist()
                for name in ("card_id", "limit_dollars", "second", "cents")
            )
            for row_index, (card_id, limit, second, amount) in enumerate(
                zip(*columns, strict=True)
            ):
                if (card_id, limit) != current_key:
                    current_key = (card_id, limit)
                    recent_approvals = deque()
                    trailing_spend = 0
                while recent_approvals and recent_approvals[0][0] <= second - DAY:
                    trailing_spend -= recent_approvals.popleft()[1]
                if trailing_spend + amount > 100 * limit:
                    declined_indices.append(row_index)
                elif amount:
                    recent_approvals.append((second, amount))
                    trailing_spend += amount
            yield batch.take(pa.array(declined_indices, pa.int64()))

    return sorted_purchases.mapInArrow(replay_partition, sorted_purchases.schema)
