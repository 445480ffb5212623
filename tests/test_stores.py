from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import (
    make_clean_df,
    frame,
    make_transaction,
    make_transactions,
    make_label_update,
)
from tests.stopping import stop_while_writing
from tillwatch import settings
from tillwatch.jobs.deliveries import ProfileStore, TransactionStore
from tillwatch.jobs.labels import LabelStore
from tillwatch.sources import segments
from tillwatch.sources.storage import BatchTable, get_latest_versions

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def simulate_incomplete_batch(batch_dir: Path) -> None:
    """Remove the batch's success marker to simulate a job that failed just before committing."""
    (batch_dir / "_SUCCESS").unlink()


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd [name] {1}"), "id bigint")
    assert table.latest().collect() == []
    table.write(spark.range(2), 0)
    table.write(spark.range(100, 200), 1)
    simulate_incomplete_batch(Path(table.path) / "batch=1")
    assert table.batches() == [0] and table.read().count() == 2

    table.write(spark.range(1, 3), 1)
    table.write(spark.range(500), 1)
    assert sorted(table.read().collect()) == [(0, 0), (1, 0), (1, 1), (2, 1)]
    assert sorted(get_latest_versions(table.read(), "id").collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_late_and_duplicate_rows_load_once_into_their_month_partition(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path))
    first = make_transactions(3, at=datetime(2024, 1, 20)) + [make_transaction("2024")]
    second = [
        make_transaction(datetime(2024, 1, 20), posted_at=datetime(2024, 2, 3)),
        *make_transactions(2, 1, at=datetime(2024, 2, 9)),
    ]
    expected = [
        (JANUARY, 4, 0, 80.0, 1),
        (FEBRUARY, 2, 1, 40.0, 0),
        (None, 1, 0, 20.0, 0),
    ]
    for delivery in (first + first, second + first[-2:], second, first):
        store.load(make_clean_df(spark, delivery))
    assert_same_rows(store.summary().collect(), expected)

    # Simulate the second load failing after writing only its January file.
    for path in tmp_path.glob("txn_month=2024-02-01/*/*.parquet"):
        path.unlink()
    store.load(make_clean_df(spark, second))
    assert_same_rows(store.summary().collect(), expected)
    assert spark.read.parquet(str(tmp_path)).count() == 7


def test_retrying_interrupted_load_creates_no_duplicates(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path / "store"))
    for completed_loads, event_time in enumerate(
        (datetime(2024, 1, 20), datetime(2024, 1, 21))
    ):
        delivery_df = make_clean_df(spark, make_transactions(3, at=event_time))
        with stop_while_writing(tmp_path / "store"):
            store.load(delivery_df)
        assert store.read().count() == 3 * completed_loads
        store.load(delivery_df)
    assert (
        store.read().count() == spark.read.parquet(str(tmp_path / "store")).count() == 6
    )


def test_file_count_stays_bounded_across_many_appends(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in [*range(100), 3, 99]:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(list(tmp_path.rglob("*.parquet"))) <= 3 * segments.FAN_IN
    assert sorted(table.read().collect()) == [
        (batch_id, batch_id) for batch_id in range(100)
    ]
    assert table.batches() == list(range(100)) and table.latest().collect() == [(99,)]


@pytest.fixture
def fragmented(spark, tmp_path) -> TransactionStore:
    rows = [
        make_transaction(datetime(2024, 1, 29) + timedelta(days), is_fraud=days % 2)
        for days in range(4)
    ]
    rows += [make_transaction(None, posted_at=datetime(2024, 2, day)) for day in (1, 2)]
    store = TransactionStore(spark, str(tmp_path / "store"))
    store.load_days(make_clean_df(spark, rows + rows))
    return store


def test_compaction_is_idempotent_and_later_loads_still_deduplicate(
    spark, tmp_path, fragmented
):
    rows = fragmented.read().collect()
    february_files = list(tmp_path.glob("store/txn_month=2024-02-01/*/*"))
    expected = [
        (JANUARY, 3, 1, 60.0, 3, 3, 1),
        (FEBRUARY, 1, 1, 20.0, 1, 1, 1),
        (None, 2, 0, 40.0, 2, 2, 1),
    ]
    assert_same_rows(fragmented.compact().collect(), expected)
    assert_same_rows(fragmented.read().collect(), rows)
    files = sorted(tmp_path.rglob("*.parquet"))
    assert (
        len(files) == 3
        and all(path.exists() for path in february_files)
        and fragmented.leftovers() == []
    )
    fragmented.compact()
    assert sorted(tmp_path.rglob("*.parquet")) == files

    duplicate_txn = make_transaction(
        datetime(2024, 1, 29), txn_id=min(row.txn_id for row in rows)
    )
    fragmented.load(
        make_clean_df(spark, [duplicate_txn, make_transaction(datetime(2024, 1, 29))])
    )
    assert fragmented.read().count() == 7


def test_interrupted_compaction_preserves_rows_and_can_be_retried(
    tmp_path, fragmented, monkeypatch
):
    rows = fragmented.read().collect()
    with stop_while_writing(tmp_path / "store"):
        fragmented.compact()
    assert_same_rows(fragmented.read().collect(), rows)

    # Simulate a retry in a new process, which does not delete files written by the first.
    monkeypatch.setattr(segments, "_written", set())
    assert [month.files_after for month in fragmented.compact().collect()] == [1, 1, 1]
    assert_same_rows(fragmented.read().collect(), rows)
    assert len(fragmented.leftovers()) == 5 + 2


def test_compaction_keeps_original_files_when_validation_fails(fragmented, monkeypatch):
    monkeypatch.setattr(
        segments.SegmentStore,
        "write",
        lambda self, df, path: df.limit(1).write.parquet(path),
    )
    with pytest.raises(segments.CompactionError):
        fragmented.compact()
    assert fragmented.read().count() == 6 and fragmented.leftovers() == []


def test_large_partition_is_compacted_once_into_multiple_files(spark, tmp_path):
    daily_df = make_clean_df(
        spark,
        [
            make_transaction(datetime(2024, 1, day), category="x" * 2500)
            for day in range(1, 5)
        ],
    )
    ids_df = spark.range(30_000, numPartitions=2)
    large_df = ids_df.crossJoin(daily_df).withColumn(
        "txn_id", daily_df.txn_id * 30_000 + ids_df.id
    )
    store = TransactionStore(spark, str(tmp_path))
    store.load_days(large_df)
    (month,) = store.compact().collect()
    assert (month.transactions, month.posting_days, month.files_after) == (
        120_000,
        4,
        2,
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    assert max(pq.read_metadata(path).num_rows for path in files) < 80_000
    store.compact()
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_partition_with_few_rows_compacts_to_one_file_regardless_of_row_size(
    fragmented, monkeypatch
):
    monkeypatch.setattr(segments, "BYTES_PER_FILE", 1)
    assert [month.files_after for month in fragmented.compact().collect()] == [1, 1, 1]


def test_profile_refresh_is_idempotent_and_resumable(spark, tmp_path):
    january_df = make_clean_df(spark, make_transactions(4, 1))
    march_df = make_clean_df(
        spark, make_transactions(6, 3) + [make_transaction(None, state="BB")]
    )
    store = ProfileStore(spark, str(tmp_path))
    store.refresh(JANUARY, january_df)
    store.refresh(MARCH, march_df)
    simulate_incomplete_batch(tmp_path / "batch=202403")
    assert store.current().filter("dimension = 'state'").collect() == [
        ("state", "AA", 4, 1, 25.0)
    ]

    resumed_store = ProfileStore(spark, str(tmp_path))
    for month, delivery_df in (
        (JANUARY, january_df),
        (MARCH, march_df),
        (MARCH, march_df),
        (JANUARY, january_df),
    ):
        resumed_store.refresh(month, delivery_df)
    expected = [
        ("category", "food", 11, 4),
        ("state", "AA", 10, 4),
        ("state", "BB", 1, 0),
        ("hour", "12", 10, 4),
    ]
    assert_same_rows(
        resumed_store.current().drop("fraud_rate_percent").collect(), expected
    )
    with pytest.raises(ValueError, match="2024-02"):
        resumed_store.refresh(FEBRUARY, january_df)


@pytest.fixture
def disputed() -> tuple[list[dict], list[dict]]:
    feed = [
        make_transaction(txn_id=1),
        make_transaction(txn_id=2, is_fraud=None),
        make_transaction(txn_id=3, is_fraud=1, amt=-1.0),
    ]
    day = datetime(2024, 4, 1)
    updates = [
        make_label_update(1, 0, datetime(2024, 3, 9), update_id=30),
        make_label_update(1, 0, day, update_id=10),
    ]
    updates += [
        make_label_update(1, 1, day, update_id=20),
        make_label_update(2, 0, day, update_id=40),
    ]
    return feed, updates + [
        make_label_update(3, None, day, update_id=50),
        make_label_update(99, 1, day, update_id=60),
    ]


def collect_labels(store: LabelStore) -> list[tuple]:
    return sorted(
        store.read()
        .select("txn_id", "original_label", "is_fraud", "changed", "update_id")
        .collect()
    )


@pytest.mark.parametrize("order", [1, -1])
def test_label_merge_is_order_independent(spark, tmp_path, disputed, order):
    feed, updates = disputed
    store = LabelStore(spark, str(tmp_path))
    store.add_transactions(frame(spark, feed + feed))
    for batch in (updates[:2], updates[2:])[::order]:
        store.merge(frame(spark, batch + batch, "label_updates"))
    assert collect_labels(store) == [
        (1, 0, 1, True, 20),
        (2, None, 0, True, 40),
        (3, 1, 1, False, None),
    ]
    non_label_columns = [name for name in feed[0] if name != "is_fraud"]
    assert_same_rows(
        store.read().select(non_label_columns).collect(),
        frame(spark, feed).select(non_label_columns).collect(),
    )


def test_label_merge_is_atomic_and_idempotent(spark, tmp_path, disputed):
    feed = disputed[0]
    updates_df = frame(spark, disputed[1], "label_updates")
    store = LabelStore(spark, str(tmp_path))
    store.add_transactions(frame(spark, feed))
    labels_before = collect_labels(store)
    with stop_while_writing(tmp_path / "unmatched_updates"):
        store.merge(updates_df)
    store.merge(updates_df)
    labels_after = collect_labels(store)
    simulate_incomplete_batch(tmp_path / "transactions" / "batch=1")
    assert collect_labels(store) == labels_before

    store.merge(updates_df)
    store.merge(updates_df)
    assert (
        collect_labels(store) == labels_after
        and not (tmp_path / "transactions" / "batch=2").exists()
    )
    assert [row.update_id for row in store.unmatched_updates().collect()] == [60]

    store.add_transactions(frame(spark, [*feed, make_transaction(txn_id=99)]))
    store.merge(store.unmatched_updates())
    assert collect_labels(store) == [*labels_after, (99, 0, 1, True, 60)]


def test_reading_merged_labels_avoids_sort_and_shuffle(spark, tmp_path, disputed):
    store = LabelStore(spark, str(tmp_path))
    store.add_transactions(frame(spark, disputed[0]))
    store.merge(frame(spark, disputed[1], "label_updates"))
    plan = store.read()._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and " Exchange" not in plan


def test_label_compaction_preserves_labels_and_allows_later_updates(
    spark, tmp_path, disputed
):
    store = LabelStore(spark, str(tmp_path))
    table_dir = tmp_path / "transactions"
    store.add_transactions(frame(spark, disputed[0]))
    store.merge(frame(spark, disputed[1], "label_updates"))
    rows_before = store.read().collect()
    with stop_while_writing(table_dir):
        store.fold()
    assert_same_rows(store.read().collect(), rows_before)

    store.fold()
    files = sorted(table_dir.glob("batch=*/*.parquet"))
    store.fold()
    assert (
        sorted(table_dir.glob("batch=*/*.parquet")) == files
        and spark.read.parquet(*map(str, files)).count() == 3
    )
    assert_same_rows(store.read().collect(), rows_before)

    newer_update = make_label_update(1, 0, datetime(2024, 5, 1), update_id=70)
    stale_update = make_label_update(2, 1, datetime(2024, 3, 1), update_id=80)
    store.merge(frame(spark, [newer_update, stale_update], "label_updates"))
    assert collect_labels(store) == [
        (1, 0, 0, False, 70),
        (2, None, 0, True, 40),
        (3, 1, 1, False, None),
    ]


def test_merge_compacts_changes_above_broadcast_threshold_without_breaking_readers(
    spark, tmp_path, disputed
):
    store = LabelStore(spark, str(tmp_path))
    table_dir = tmp_path / "transactions"
    store.add_transactions(frame(spark, disputed[0]))
    single_row_broadcast_conf = {
        settings.BROADCAST_BYTES_KEY: "60",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings.overridden(spark, single_row_broadcast_conf):
        store.merge(frame(spark, disputed[1][:3], "label_updates"))
        assert sorted(path.name for path in table_dir.glob("batch=*")) == [
            "batch=0",
            "batch=1",
        ]

        snapshot_df = store.read()
        store.merge(frame(spark, disputed[1], "label_updates"))
        assert snapshot_df.filter("changed").count() == 1
        assert (
            " Exchange"
            not in store.read()._jdf.queryExecution().executedPlan().toString()
        )

        store.merge(frame(spark, disputed[1], "label_updates"))
    assert len(list(table_dir.glob("batch=*"))) == 1
    assert collect_labels(store) == [
        (1, 0, 1, True, 20),
        (2, None, 0, True, 40),
        (3, 1, 1, False, None),
    ]
