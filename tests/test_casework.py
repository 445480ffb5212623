"""Tests for review queues, case files, limit replays, data releases and address histories, using hand-computed cases."""

import json
import logging
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import make_clean_df, frame, make_transaction, make_label_update
from tests.stopping import stop_while_writing
from tillwatch import settings
from tillwatch.jobs import release
from tillwatch.jobs.addresses import AddressHistory
from tillwatch.jobs.limits import LIMITS, replay_limits
from tillwatch.jobs.review import write_case_files
from tillwatch.operators.verdicts import fraud_loss_projection
from tillwatch.plans import casework, stores
from tillwatch.plans.index import get_reference_sql, prepend_shared_views

NOON = datetime(2024, 3, 2, 12)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)


def test_review_queue_ranks_alerts_from_all_four_detectors(spark, awkward_data):
    detectors = (
        "impossible_travel",
        "double_charges",
        "amount_outliers",
        "stream_card_testing_alerts",
    )
    alerts = " UNION ALL ".join(
        f"SELECT txn_id, '{name}' AS signal FROM ({get_reference_sql(name)})"
        for name in detectors
    )
    expected_sql = f"""
        SELECT txn_date, card_id,
            row_number() OVER (PARTITION BY txn_date ORDER BY signals DESC, flagged_cents DESC, card_id) AS rank,
            * EXCLUDE (txn_date, card_id)
        FROM (
            SELECT txn_date, card_id, list_unique(flatten(list(shown)))::INT AS signals, count(*) AS flagged,
                sum(cents)::BIGINT AS flagged_cents, sum(fraud)::BIGINT AS frauds
            FROM card_events JOIN (SELECT txn_id, list(signal) AS shown FROM ({alerts}) GROUP BY ALL) USING (txn_id)
            GROUP BY ALL
        )
    """
    assert_matches_sql(
        casework.daily_review_queue(spark, awkward_data),
        prepend_shared_views(expected_sql),
        awkward_data,
    )


def test_case_file_covers_one_day_each_side_and_nests_label_updates(spark, tmp_path):
    offsets = [-DAY - SECOND, -DAY, 0 * DAY, DAY, DAY + SECOND]
    feed = [
        make_transaction(NOON + offset, txn_id=n) for n, offset in enumerate(offsets)
    ]
    feed.append(make_transaction(txn_id=9, card_id=2, is_fraud=1))
    note = 'Zeile "eins"\n' * 1000
    updates = [
        make_label_update(2, 1, NOON + 2 * DAY + SECOND / 10**6, note=note),
        make_label_update(2, None, NOON),
        make_label_update(9, 0, NOON),
    ]
    tables = (
        make_clean_df(spark, feed),
        frame(spark, updates * 2, "label_updates"),
        frame(spark, [], "merchants"),
    )

    for rows_per_record, expected_records in ((2, 2), (100, 1)):
        actual = write_case_files(*tables, str(tmp_path), rows_per_record)
        actual = actual.select(
            "card_id", "position", "txn_id", "standing_label", "verdicts"
        )
        assert sorted(actual.collect()) == [
            (1, 1, 1, 0, 0),
            (1, 2, 2, 1, 2),
            (1, 3, 3, 0, 0),
        ]
        cases = [
            json.loads(line)
            for path in tmp_path.glob("cases/*.json")
            for line in path.read_text().splitlines()
        ]
        assert len(cases) == expected_records
    undecided, confirmed = cases[0]["transactions"][1]["verdicts"]
    assert "is_fraud" not in undecided
    assert (confirmed["note"], confirmed["reported_at"]) == (
        note,
        "2024-03-04T12:00:00.000001",
    )


def test_limit_ignores_declined_amounts_and_expires_approved_amounts_after_one_day(
    spark, tmp_path
):
    purchases = [
        (NOON, 300.0),
        (NOON, 200.01),
        (NOON, 200.0),
        (NOON + DAY - SECOND, 0.01),
        (NOON + DAY, 500.0),
    ]
    feed = [
        make_transaction(ts, txn_id=n, amt=amount, is_fraud=int(n == 1))
        for n, (ts, amount) in enumerate(purchases)
    ]
    totals = replay_limits(
        make_clean_df(spark, feed + feed), str(tmp_path), (500, 5000)
    )
    assert sorted(totals.collect()) == [(500, 3, 2, 1, 20001, 1), (5000, 5, 0, 0, 0, 0)]
    assert sorted(
        spark.read.parquet(f"{tmp_path}/declined").select("txn_id").collect()
    ) == [(1,), (3,)]


def test_limit_replay_matches_sequential_reference(
    spark, awkward_data, large_scale_plans
):
    purchases = run_sql(
        awkward_data,
        "SELECT card_id, ts, cents, fraud FROM card_events ORDER BY ts, txn_id",
    )
    expected = []
    for limit in LIMITS:
        approved, declined_fraud_cents, false_decline_cards = defaultdict(list), [], []
        for card, ts, cents, is_fraud in purchases:
            if (
                cents
                + sum(
                    amount for prior_ts, amount in approved[card] if ts - prior_ts < DAY
                )
                <= 100 * limit
            ):
                approved[card].append((ts, cents))
            elif is_fraud:
                declined_fraud_cents.append(cents)
            else:
                false_decline_cards.append(card)
        num_declined = len(declined_fraud_cents) + len(false_decline_cards)
        expected.append(
            (
                limit,
                len(purchases) - num_declined,
                num_declined,
                len(declined_fraud_cents),
                sum(declined_fraud_cents),
                len(set(false_decline_cards)),
            )
        )
    assert (
        sorted(casework.spending_limit_replay(spark, awkward_data).collect())
        == expected
    )


def test_continuously_active_card_is_replayed_only_around_possible_declines(
    spark, tmp_path, monkeypatch
):
    # Synthetic purchases: $10 every hour, a burst of two $200 purchases every 100 hours, and one above every limit.
    purchases = (
        [(hour, 10.0) for hour in range(600)]
        + [(hour, 200.0) for hour in range(50, 600, 100)] * 2
        + [(90, 6000.0)]
    )
    feed = [
        make_transaction(NOON + hour * DAY / 24, txn_id=n, amt=amount)
        for n, (hour, amount) in enumerate(purchases)
    ]
    transactions = make_clean_df(spark, feed)
    original_map_in_arrow = type(transactions).mapInArrow
    partition_sizes = []

    def map_in_arrow_spy(df, *args):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(transactions), "mapInArrow", map_in_arrow_spy)
    with settings.overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        replay_limits(transactions, str(tmp_path), (500, 5000))
    declined = spark.read.parquet(f"{tmp_path}/declined").select(
        "limit_dollars", "txn_id"
    )
    assert sorted(declined.collect()) == [(500, n) for n in range(606, 613)] + [
        (5000, 612)
    ]
    # Each burst is replayed with the preceding 23 hours and the following 23, in which it could cause declines.
    assert sum(partition_sizes) == 6 * (23 + 3 + 23) and len(partition_sizes) > 1


def test_ties_expirations_and_refunds_match_sequential_reference(
    spark, tmp_path, either_plan
):
    # Synthetic purchases on a six-hour grid with one second of jitter, so many tie or fall on the one-day boundary.
    rng = random.Random(0)
    amounts = (0, 5, 5, 50, 100, 250, 250, 500, 501, 1000, 1200, -300)
    timestamps = sorted(
        NOON + rng.randrange(240) * DAY / 4 + rng.choice((-1, 0, 0, 1)) * SECOND
        for _ in range(400)
    )
    purchases = [
        (rng.choice((1, 1, 1, 2)), ts, rng.choice(amounts)) for ts in timestamps
    ]
    feed = [
        make_transaction(ts, txn_id=n, card_id=card, amt=amount + 1000.0)
        for n, (card, ts, amount) in enumerate(purchases)
    ]
    transactions = make_clean_df(spark, feed).withColumn(
        "amount", F.col("amount") - 1000
    )

    for min_amount in (0, -300):
        approved, expected = defaultdict(list), []
        for limit in (500, 1000):
            for n, (card, ts, amount) in enumerate(purchases):
                if amount < min_amount:
                    continue
                if (
                    amount
                    + sum(
                        prior_amount
                        for prior_ts, prior_amount in approved[card, limit]
                        if ts - prior_ts < DAY
                    )
                    > limit
                ):
                    expected.append((limit, n))
                else:
                    approved[card, limit].append((ts, amount))
        replay_limits(
            transactions.filter(F.col("amount") >= min_amount),
            str(tmp_path),
            (500, 1000),
        )
        declined = spark.read.parquet(f"{tmp_path}/declined").select(
            "limit_dollars", "txn_id"
        )
        assert sorted(declined.collect()) == expected


def test_rare_quasi_identifiers_are_suppressed_incrementally(spark, tmp_path, caplog):
    quasi_identifiers = [
        ("AA", "F", 1981),
        ("AA", "F", 1989),
        ("AA", "F", 1990),
        ("AA", "F", 1970),
        ("AA", "M", 1970),
    ]
    quasi_identifiers += [("AA", None, 1970), ("BB", "F", 1981)]
    feed = [
        make_transaction(
            card_id=n, state=values[0], gender=values[1], dob=date(values[2], 1, 1)
        )
        for n, values in enumerate(quasi_identifiers)
    ]
    feed.append(feed[-1] | {"txn_id": -1})
    with caplog.at_level(logging.INFO, "tillwatch"):
        actual = release.write_release(
            make_clean_df(spark, feed), str(tmp_path), min_cards=2
        )
    expected = [("AA", "F", 1980, 0), ("AA", "F", None, 1), ("AA", None, None, 2)] * 2
    assert_same_rows(
        actual.select(*release.QUASI_IDENTIFIERS, "hidden_traits").collect(), expected
    )
    assert "{0: 2, 1: 2, 2: 2}; rows withheld: 2" in caplog.text


def test_release_writes_nothing_on_k_anonymity_violation(spark, tmp_path, monkeypatch):
    def skip_suppression(cardholders, min_cards):
        return cardholders.select(
            "traits", F.col("traits").alias("pool"), F.lit(0).alias("hidden_traits")
        )

    monkeypatch.setattr(release, "_outcomes", skip_suppression)
    with pytest.raises(release.DisclosureError):
        release.write_release(make_clean_df(spark, [make_transaction()]), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_late_transaction_splits_address_version_and_retry_after_crash_is_idempotent(
    spark, tmp_path
):
    def make_batch(*days_and_cities):
        return make_clean_df(
            spark,
            [
                make_transaction(datetime(2024, 1, day), city=city)
                for day, city in days_and_cities
            ],
        )

    states = frame(
        spark, [{"state": "AA", "state_name": "A", "region": "North"}], "state_regions"
    )
    history = AddressHistory(spark, str(tmp_path), states)
    history.apply(
        date(2024, 1, 1), make_batch((1, "Town"), (2, "Town"), (4, "Town"), (6, "Port"))
    )
    late_batch = make_batch((3, "Hill"), (5, "Port"))
    with stop_while_writing(tmp_path / "versions"):
        history.apply(date(2024, 2, 1), late_batch)
    for _ in range(2):
        history.apply(date(2024, 2, 1), late_batch)
    actual = history.read().select(
        "version_no", "city", F.day("valid_from"), F.day("valid_to"), "transactions"
    )
    expected = [
        (1, "Town", 1, 3, 2),
        (2, "Hill", 3, 4, 1),
        (3, "Town", 4, 5, 1),
        (4, "Port", 5, None, 2),
    ]
    assert sorted(actual.collect()) == expected


def test_loss_projection_applies_historical_development_factors(spark):
    losses = [
        (1, 1, 100.0),
        (1, 2, 50.0),
        (1, 3, 30.0),
        (2, 2, 100.0),
        (2, 3, 150.0),
        (3, 3, 10.0),
    ]
    feed = [
        make_transaction(datetime(2024, month, 28), txn_id=n, amt=loss)
        for n, (month, _, loss) in enumerate(losses)
    ]
    updates = [
        make_label_update(n, 1, datetime(2024, month, 1))
        for n, (_, month, _) in enumerate(losses)
    ]
    actual = fraud_loss_projection(
        make_clean_df(spark, feed), frame(spark, updates, "label_updates")
    )
    actual = actual.select(F.month("txn_month"), "reported_loss", "projected_loss")
    assert_same_rows(
        actual.collect(),
        [(1, 180.0, 180.0), (2, 250.0, 250 * 1.2), (3, 10.0, 10 * 2 * 1.2)],
    )


def test_compaction_merges_daily_loads_into_one_file_per_month(spark, awkward_data):
    months = stores.store_compaction(spark, awkward_data).collect()
    posting_days_expr = "count(DISTINCT posted_at::DATE)"
    expected_sql = f"SELECT txn_month, count(*), sum(fraud), sum(amt), {posting_days_expr}, 1 FROM once GROUP BY txn_month"
    assert_same_rows(
        [(*month[:5], month.files_after) for month in months],
        run_sql(awkward_data, expected_sql),
    )
    assert all(month.files_before >= month.posting_days for month in months)
