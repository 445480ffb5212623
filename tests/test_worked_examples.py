"""Small test cases with hand-computed results, mostly covering boundary conditions."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import (
    make_clean_df,
    frame,
    make_transaction,
    make_transactions,
    make_label_update,
    write_tables,
)
from tillwatch.functions.times import month_start
from tillwatch.operators import cards, merchants
from tillwatch.plans.index import get_all_queries
from tillwatch.sources import catalog

NOON = datetime(2024, 3, 2, 12)
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def run(spark, data_dir, query_name: str, feed=(), **tables) -> list:
    return get_all_queries()[query_name](
        spark, write_tables(data_dir, card_transactions=feed, **tables)
    ).collect()


def lines(*files: list[str]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files, start=1)
        for line_no, text in enumerate(file_lines, start=1)
    ]


def test_header_parsing_preserves_case_whitespace_and_duplicates(spark, tmp_path):
    actual = run(
        spark,
        tmp_path,
        "source_columns",
        export_lines=lines([',"a,b", Amt,x,x,', "1,2"], ["", "y"]),
    )
    assert sorted(actual) == [
        (1, position, name)
        for position, name in enumerate(["_c0", "a,b", " Amt", "x", "x", "_c5"])
    ]


def test_fraud_extract_includes_only_clean_rows_with_label_one(spark, tmp_path):
    fraud_txn = make_transaction("soon", txn_id=7, is_fraud=1, city=None, state=" aa")
    feed = [
        fraud_txn,
        fraud_txn,
        make_transaction(is_fraud=2),
        make_transaction(is_fraud=1, amt=10000.0),
        make_transaction(),
    ]
    expected = (
        7,
        "soon",
        "food",
        20.0,
        "First",
        "Last",
        "F",
        None,
        " aa",
        30.5,
        -80.5,
        100,
        "Tester",
        1,
    )
    assert run(spark, tmp_path, "fraud_rows_extract", feed) == [expected] * 2
    assert len(run(spark, tmp_path, "normalized_transactions", feed)) == 5


def test_mean_amounts_exclude_non_binary_labels_and_handle_missing_class(
    spark, tmp_path
):
    feed = make_transactions(8, amt=10.0) + [
        make_transaction(amt=50.0, is_fraud=1),
        make_transaction(amt=999.0, is_fraud=2),
    ]
    feed += make_transactions(10, category="fuel", amt=28.0) + [
        make_transaction(category="rare", amt=150.0, is_fraud=1)
    ]
    expected = [
        ("food", 50.0, 10.0, 5.0),
        ("fuel", None, 28.0, None),
        (None, 100.0, 20.0, 5.0),
    ]
    assert_same_rows(run(spark, tmp_path, "amount_comparison", feed), expected)


def test_fraud_per_capita_counts_each_city_once_using_max_population(spark, tmp_path):
    feed = make_transactions(17, 2, city_pop=100) + [
        make_transaction(city_pop=300),
        make_transaction(city=None, city_pop=100, is_fraud=2),
    ]
    feed += [
        make_transaction(city="Port", city_pop=None),
        *make_transactions(20, 1, state="BB", city_pop=0),
        *make_transactions(19, state="CC"),
    ]
    expected = [("AA", 20, 4, 3, 400, 1000.0), ("BB", 20, 1, 1, 0, None)]
    assert_same_rows(run(spark, tmp_path, "fraud_per_capita", feed), expected)


def test_amount_band_percentages_accumulate_in_numeric_order(spark, tmp_path):
    feed = [make_transaction(amt=amount) for amount in (9.99, 50.0, 99.99, 100.0)] + [
        make_transaction(amt=500.0, is_fraud=1)
    ]
    expected = [(0, 1, "Under $10", 1, 25.0, 25.0), (0, 3, "$50-$100", 2, 50.0, 75.0)]
    expected += [
        (0, 4, "$100-$500", 1, 25.0, 100.0),
        (1, 5, "Over $500", 1, 100.0, 100.0),
    ]
    assert_same_rows(run(spark, tmp_path, "amount_distribution", feed), expected)


def test_hotspot_lift_threshold_of_two_is_inclusive(spark, tmp_path):
    feed = (
        make_transactions(30, 2)
        + make_transactions(31, 2, city="Port")
        + make_transactions(59, city=None)
    )
    assert_same_rows(
        run(spark, tmp_path, "city_hotspots", feed),
        [("AA", "Town", 30, 2, 100 / 15, 2.0, 1)],
    )


def test_feed_health_counts_each_quality_issue_once_per_transaction(spark, tmp_path):
    late_txn = make_transaction(NOON - 24 * HOUR - SECOND, posted_at=NOON)
    feed = [
        late_txn,
        late_txn,
        make_transaction(NOON - 24 * HOUR, posted_at=NOON),
        make_transaction("soon", posted_at=NOON, amt=0.0),
    ]
    assert run(spark, tmp_path, "feed_health_by_day", feed) == [
        (NOON.date(), 4, 1, 1, 1, 1)
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark, tmp_path):
    feed = (
        make_transactions(3)
        + make_transactions(2, 1, category="Food ")
        + [make_transaction(category="foods", state="aa")]
    )
    expected = [("category", "Food ", "food", 2, 1), ("state", "aa", "AA", 1, 0)]
    assert sorted(run(spark, tmp_path, "spelling_variants", feed)) == expected


def test_counts_duplicate_lines_within_and_across_exports(spark, tmp_path):
    exports = lines(["h", "a", "a", "b", ""], ["h", "b", "b", "c"])
    actual = run(spark, tmp_path, "repeated_export_lines", export_lines=exports)
    assert sorted(actual) == [(1, 3, 1, 0, 2), (2, 3, 1, 1, 1)]


def test_label_update_is_overturned_by_later_conflicting_update(spark, tmp_path):
    cardholder_updates = [
        make_label_update(1, 1, NOON, reported_by=" Cardholder"),
        make_label_update(2, 1, NOON, reported_by="cardholder"),
    ]
    updates = [
        *cardholder_updates,
        *cardholder_updates,
        make_label_update(1, 0, NOON + SECOND),
        make_label_update(2, None, NOON + HOUR),
    ]
    expected = [("analyst", 1, 0, 0, 0.0), ("cardholder", 2, 2, 1, 50.0)]
    assert (
        sorted(run(spark, tmp_path, "verdict_reliability", label_updates=updates))
        == expected
    )


def test_rate_and_mix_effects_sum_to_total_rate_change(spark, tmp_path):
    april = datetime(2024, 4, 1)
    feed = (
        make_transactions(2, 1)
        + make_transactions(2, category="fuel")
        + make_transactions(3, 3, at=april)
        + [make_transaction(april, category="fuel")]
    )
    expected = [
        (date(2024, 4, 1), "food", 50.0, 100.0, 31.25, 18.75),
        (date(2024, 4, 1), "fuel", 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run(spark, tmp_path, "fraud_rate_change_breakdown", feed), expected
    )


def test_duplicate_charge_window_of_300_seconds_is_inclusive(spark):
    feed = [
        make_transaction(NOON + seconds * SECOND, txn_id=seconds)
        for seconds in (0, 300, 601)
    ]
    duplicates_df = cards.double_charges(make_clean_df(spark, feed + feed))
    assert duplicates_df.select(
        "txn_id", "previous_txn_id", "gap_seconds"
    ).collect() == [(300, 0, 300)]


def test_fraud_episode_splits_only_when_gap_exceeds_48_hours(spark):
    feed = [
        make_transaction(event_time, is_fraud=1)
        for event_time in (NOON, NOON + 48 * HOUR, NOON + 96 * HOUR + SECOND)
    ]
    episodes_df = cards.fraud_episodes(make_clean_df(spark, feed))
    assert sorted(episodes_df.select("episode_no", "frauds").collect()) == [
        (1, 2),
        (2, 1),
    ]


def test_merchant_trailing_window_includes_720_hours_and_excludes_current_second(spark):
    event_times = (NOON, NOON, NOON + 720 * HOUR, NOON + 720 * HOUR + SECOND)
    feed = [
        make_transaction(event_time, txn_id=n, is_fraud=int(n == 0))
        for n, event_time in enumerate(event_times)
    ]
    risk_df = merchants.merchant_trailing_risk(make_clean_df(spark, feed))
    expected = [(0, 0, 0), (1, 0, 0), (2, 2, 1), (3, 1, 0)]
    assert (
        sorted(risk_df.select("txn_id", "prior_transactions", "prior_frauds").collect())
        == expected
    )


def test_label_join_matches_delays_from_zero_to_1440_hours_inclusive(spark, tmp_path):
    delays = (-SECOND, 0 * SECOND, 1440 * HOUR, 1440 * HOUR + SECOND)
    updates = [make_label_update(1, 1, NOON + delay) for delay in delays]
    actual = run(
        spark,
        tmp_path,
        "stream_label_match",
        [make_transaction(NOON, txn_id=1)],
        label_updates=updates,
    )
    assert sorted(row.delay_seconds for row in actual) == [0, 1440 * 3600]


def test_impossible_travel_flags_simultaneous_transactions_only_at_distant_merchants(
    spark,
):
    latitudes = enumerate((0.0, 4.0, 14.0))
    merchant_rows = [
        {"merchant_id": n, "merchant_name": "", "merch_lat": lat, "merch_long": 0.0}
        for n, lat in latitudes
    ]
    feed = [make_transaction(txn_id=n, merchant_id=n) for n in range(3)]
    (alert,) = cards.impossible_travel(
        make_clean_df(spark, feed), frame(spark, merchant_rows, "merchants")
    ).collect()
    assert (
        alert.txn_id,
        alert.previous_txn_id,
        round(alert.distance_km),
        alert.gap_seconds,
    ) == (2, 1, 1112, 0)


def test_seeded_sample_selects_about_ten_percent_of_each_month(spark, large_data):
    txn_months_df = catalog.transactions(spark, large_data).select(
        "txn_id", month_start("posted_at").alias("month")
    )
    sampled_df = get_all_queries()["sample_seeded"](spark, large_data).join(
        txn_months_df.distinct(), "txn_id"
    )
    sample_counts = dict(sampled_df.groupBy("month").agg(F.count("*")).collect())
    for month, row_count in txn_months_df.groupBy("month").count().collect():
        assert (
            abs(sample_counts.get(month, 0) - row_count / 10)
            <= 2 * math.sqrt(row_count) + 5
        )
