"""Check approximate queries against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import assert_matches_sql, run_sql
from tillwatch.operators.sketches import approx_heavy_merchants
from tillwatch.plans import amounts, factors, geography, merchants
from tillwatch.plans.index import prepend_shared_views


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_quantile(
    sorted_amounts: list[float], amount: float, quantile: float
) -> None:
    min_rank = bisect_left(sorted_amounts, amount) + 1
    max_rank = bisect_right(sorted_amounts, amount)
    tolerance = len(sorted_amounts) / 10000 + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= len(sorted_amounts) * quantile
        <= max_rank + tolerance
    )


def test_amount_stats_are_exact_except_median(spark, data):
    stats = amounts.amount_stats(spark, data)
    expected_sql = """
        SELECT is_fraud, count(*) AS transaction_count, avg(amt) AS avg_amount, min(amt) AS min_amount,
            max(amt) AS max_amount, stddev_samp(amt) AS stddev_amount
        FROM clean GROUP BY is_fraud
    """
    assert_matches_sql(
        stats.drop("median_amount"), prepend_shared_views(expected_sql), data
    )
    sorted_amounts = dict(
        run_sql(
            data, "SELECT is_fraud, list(amt ORDER BY amt) FROM clean GROUP BY is_fraud"
        )
    )
    for row in stats.collect():
        assert_approx_quantile(sorted_amounts[row.is_fraud], row.median_amount, 0.5)


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = run_sql(
        data,
        "SELECT category, is_fraud, list(amt ORDER BY amt) FROM clean GROUP BY ALL",
    )
    sorted_amounts = {(category, label): values for category, label, values in groups}
    rows = amounts.approx_amount_quantiles(spark, data).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 6 * len(sorted_amounts)
    for category, label, percentile, count, amount in rows:
        assert count == len(sorted_amounts[category, label])
        assert_approx_quantile(
            sorted_amounts[category, label], amount, percentile / 100
        )


def test_distinct_card_estimates_are_within_ten_percent(spark, data):
    sql = """
        SELECT state, txn_month, count(*), count(DISTINCT card_id), count(DISTINCT card_id) FILTER (is_fraud = 1)
        FROM timed WHERE card_id IS NOT NULL GROUP BY CUBE (state, txn_month)
    """
    exact_counts = {row[:2]: row[2:] for row in run_sql(data, sql)}
    rows = geography.approx_distinct_cards(spark, data).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        assert row.transactions == exact_counts[row[:2]][0]
        for estimate, expected in zip(row[3:], exact_counts[row[:2]][1:], strict=True):
            assert abs(estimate - expected) <= (
                max(3, expected / 10) if expected else 0
            )


def assert_heavy_hitters(rows: list, counts: dict[int, int]) -> None:
    total = sum(counts.values())
    assert {row.merchant_id for row in rows} >= {
        merchant for merchant, n in counts.items() if n >= 0.005 * total
    }
    for row in rows:
        assert row.scope_rows == total and counts[row.merchant_id] >= 0.004 * total
        assert abs(row.estimated_rows - counts[row.merchant_id]) <= total / 1000


def test_finds_all_heavy_hitter_merchants(spark, data):
    rows = merchants.approx_heavy_merchants(spark, data).collect()
    for scope, condition in (("all", "true"), ("fraud", "is_fraud = 1")):
        sql = f"SELECT merchant_id, count(*) FROM clean WHERE merchant_id IS NOT NULL AND {condition} GROUP BY ALL"
        assert_heavy_hitters(
            [row for row in rows if row.scope == scope], dict(run_sql(data, sql))
        )


def test_finds_merchant_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    merchant_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS merchant_id"
    df = spark.range(0, 400_000, numPartitions=6).selectExpr(
        merchant_expr, "0 AS is_fraud"
    )
    assert_heavy_hitters(
        approx_heavy_merchants(df).collect(),
        dict(df.groupBy("merchant_id").count().collect()),
    )


def test_fraud_rate_uncertainty_matches_clustered_standard_error(spark, data):
    sql = "SELECT category, count(*), sum(fraud) FROM clean WHERE card_id IS NOT NULL GROUP BY category, card_id"
    cards_by_category: dict[str, list] = {}
    for category, num_rows, num_frauds in run_sql(data, sql):
        cards_by_category.setdefault(category, []).append((num_rows, num_frauds))
    actual = factors.fraud_rate_uncertainty(spark, data).collect()
    assert {row.merchant_category for row in actual} == {
        c for c in cards_by_category if sum(n for n, _ in cards_by_category[c]) >= 10
    }
    for row in actual:
        card_stats = cards_by_category[row.merchant_category]
        num_rows, num_frauds = map(sum, zip(*card_stats, strict=True))
        assert (row.cards, row.fraud_rate_percent) == (
            len(card_stats),
            pytest.approx(100 * num_frauds / num_rows),
        )
        assert 0 <= row.low_percent <= row.high_percent <= 100
        if 20 <= sum(f > 0 for _, f in card_stats) <= len(card_stats) - 20:
            expected_std_error = (
                100
                * math.sqrt(
                    sum((f - num_frauds / num_rows * n) ** 2 for n, f in card_stats)
                )
                / num_rows
            )
            assert row.standard_error == pytest.approx(expected_std_error, rel=0.3)
            assert row.low_percent <= row.fraud_rate_percent <= row.high_percent
