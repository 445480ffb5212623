"""Streaming results must match a single batch run despite multiple micro-batches, out-of-order data and failures."""

import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    count_scanned_rows,
    run_sql,
)
from tests.made_up import (
    csv_lines,
    make_transaction,
    make_transactions,
    write_parquet_file,
)
from tests.stopping import stop_while_writing
from tillwatch.models import classifier
from tillwatch.plans import streams
from tillwatch.plans.index import get_reference_sql
from tillwatch.schema import FEED_SCHEMA, SOURCE_COLUMNS, VERDICT_SCHEMA
from tillwatch.sources import catalog, storage
from tillwatch.sources.feeds import read_parquet_stream, read_file_path_stream
from tillwatch.streaming.cards import CardSessions, CardTestingAlerts, VelocityAlerts
from tillwatch.streaming.ingest import CleanIngest, CsvIngest
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.journal import DeduplicatedEventLog, days_around
from tillwatch.streaming.rates import CategoryRiskAggregator, HourlyStateRateAggregator
from tillwatch.streaming.scoring import FraudScorer
from tillwatch.streaming.verdicts import TransactionLabelJoiner

FEED = made_up.make_edge_case_transactions()

# For each job, the table whose write is interrupted.
INTERRUPTED_TABLE_BY_JOB = {
    CategoryRiskAggregator: "category_risk",
    CleanIngest: "transactions",
    FraudScorer: "scores",
    HourlyStateRateAggregator: "late_rows",
    **dict.fromkeys((VelocityAlerts, CardSessions, CardTestingAlerts), "journal"),
}


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def fail_after_writing(job: StreamJob, *input_streams) -> None:
    """Fail the job after it writes a batch but before the checkpoint commit, so the batch is replayed."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(*input_streams)


def run_in_parts(
    spark,
    base_dir: Path,
    batches: list[list[dict]],
    job_class: type[StreamJob],
    **options,
) -> StreamJob:
    """Deliver the batches one at a time, restarting the job for each.

    The second batch is processed three times: the job fails mid-write, fails again after all writes, then succeeds.
    """
    for batch_index, rows in enumerate(batches):
        write_parquet_file(base_dir / "feed" / f"{batch_index}.parquet", rows)
        stream_df = read_parquet_stream(spark, str(base_dir / "feed"), FEED_SCHEMA)
        job = job_class(spark, str(base_dir / "job"), **options)
        if batch_index == 1:
            with stop_while_writing(
                base_dir / "job" / INTERRUPTED_TABLE_BY_JOB[job_class]
            ):
                job.catch_up(stream_df)
            fail_after_writing(job, stream_df)
        else:
            job.catch_up(stream_df)
    return job


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (CategoryRiskAggregator, "stream_category_risk"),
        (VelocityAlerts, "stream_velocity_alerts"),
        (CardSessions, "stream_card_sessions"),
        (CardTestingAlerts, "stream_card_testing_alerts"),
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, tmp_path, awkward_data, job, name, monkeypatch
):
    # Force lookups by card, as with a production-sized event log.
    monkeypatch.setattr(storage, "_ROW_BYTES", 0)
    completed_job = run_in_parts(spark, tmp_path, split_into_thirds(FEED), job)
    assert_matches_sql(completed_job.result(), get_reference_sql(name), awkward_data)


def test_clean_ingest_deduplicates_and_quarantines_invalid_rows(
    spark, tmp_path, awkward_data
):
    job = run_in_parts(spark, tmp_path, split_into_thirds(FEED), CleanIngest)
    assert_matches_sql(
        job.result(), get_reference_sql("stream_clean_ingest"), awkward_data
    )
    rejected_df = job.rejected().select(
        "txn_id", "reason", "category", "state", "is_fraud"
    )
    assert_matches_sql(
        rejected_df, get_reference_sql("rejected_rows_quarantine"), awkward_data
    )


def test_hourly_rates_count_on_time_rows_and_store_late_rows_separately(
    spark, tmp_path, awkward_data
):
    job = run_in_parts(
        spark, tmp_path, split_into_thirds(FEED), HourlyStateRateAggregator
    )
    assert_matches_sql(
        job.result(), get_reference_sql("stream_hourly_state_rates"), awkward_data
    )
    expected_late_rows = run_sql(
        awkward_data,
        "SELECT txn_id FROM timed WHERE posted_at > ts + INTERVAL 24 HOURS",
    )
    assert_same_rows(job.late_rows().select("txn_id").collect(), expected_late_rows)


def test_hourly_rates_match_reference_with_out_of_order_single_file_batches(
    spark, tmp_path, awkward_data
):
    newest_first = sorted(FEED, key=lambda row: row["posted_at"], reverse=True)
    for offset in range(0, len(FEED), len(FEED) // 9):
        write_parquet_file(
            tmp_path / "feed" / f"{offset}.parquet",
            newest_first[offset : offset + len(FEED) // 9],
        )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), FEED_SCHEMA, batch_bytes=1
    )
    job = HourlyStateRateAggregator(spark, str(tmp_path / "job")).catch_up(stream_df)
    assert_matches_sql(
        job.result(), get_reference_sql("stream_hourly_state_rates"), awkward_data
    )
    assert len(list((tmp_path / "job" / "hourly_totals").iterdir())) < 5


def test_late_event_merges_two_sessions(spark, tmp_path):
    base_time = datetime(2024, 1, 31, 23, 30)
    txn_by_minute = {
        minutes: make_transaction(base_time + timedelta(minutes=minutes))
        for minutes in (-30, 0, 30, 60, 91)
    }
    batches = [
        [txn_by_minute[0], txn_by_minute[60], txn_by_minute[91]],
        [txn_by_minute[30], txn_by_minute[0]],
        [txn_by_minute[-30]],
    ]
    job = run_in_parts(spark, tmp_path, batches, CardSessions)
    sessions = job.result().select("start_time", "end_time", "transactions").collect()
    minute = timedelta(minutes=1)
    actual = [
        ((start - base_time) / minute, (end - base_time) / minute, txn_count)
        for start, end, txn_count in sessions
    ]
    assert sorted(actual) == [(-30, 60, 4), (91, 91, 1)]


def test_label_join_matches_regardless_of_which_side_arrives_first(
    spark, tmp_path, awkward_data
):
    updates = made_up.make_edge_case_label_updates(FEED)
    txn_batches = split_into_thirds(FEED[:150])
    txn_batches[1] += FEED[150:]
    for batch_index, (txn_batch, update_batch) in enumerate(
        zip(txn_batches, split_into_thirds(updates), strict=True)
    ):
        write_parquet_file(tmp_path / "feed" / f"{batch_index}.parquet", txn_batch)
        write_parquet_file(
            tmp_path / "verdicts" / f"{batch_index}.parquet",
            update_batch,
            "label_updates",
        )
        input_streams = [
            read_parquet_stream(spark, str(tmp_path / "feed"), FEED_SCHEMA)
        ]
        input_streams += [
            read_parquet_stream(spark, str(tmp_path / "verdicts"), VERDICT_SCHEMA)
        ]
        job = TransactionLabelJoiner(spark, str(tmp_path / "job"))
        if batch_index == 1:
            for event_log_name in ("purchases", "verdicts"):
                with stop_while_writing(tmp_path / "job" / event_log_name):
                    job.catch_up(*input_streams)
            fail_after_writing(job, *input_streams)
        else:
            job.catch_up(*input_streams)
    assert_matches_sql(
        job.result(), get_reference_sql("stream_label_match"), awkward_data
    )


def test_streamed_scores_equal_batch_scores(spark, tmp_path, awkward_data):
    transactions_df = catalog.transactions(spark, awkward_data)
    model_path = str(tmp_path / "model")
    model = classifier.train(transactions_df)
    model.save(spark, model_path)
    job = run_in_parts(
        spark, tmp_path, split_into_thirds(FEED), FraudScorer, model_path=model_path
    )
    expected_df = (
        classifier.score(transactions_df, model)
        .select("txn_id", "posted_at", "fraud_probability")
        .distinct()
    )
    assert_same_rows(job.result().collect(), expected_df.collect())


def test_scores_only_transactions_posted_on_or_after_cutoff(spark, awkward_data):
    scores_df = streams.stream_fraud_scoring(spark, awkward_data)
    expected = run_sql(
        awkward_data,
        "SELECT txn_id, posted_at FROM once WHERE posted_at >= '2024-04-01'",
    )
    assert_same_rows(
        scores_df.filter("fraud_probability BETWEEN 0 AND 1")
        .drop("fraud_probability")
        .collect(),
        expected,
    )


def test_csv_ingest_processes_each_file_once_and_skips_invalid_files(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"

    def write_export(name: str, lines: list[str]) -> None:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text("\n".join(lines))

    write_export("2024-01-15.csv", csv_lines(make_transactions(3, 1)))
    fail_after_writing(
        CsvIngest(spark, str(tmp_path / "job")),
        read_file_path_stream(spark, str(input_dir)),
    )
    write_export(
        "late [1]/2024-02-15.csv", csv_lines(make_transactions(2), SOURCE_COLUMNS[::-1])
    )
    write_export("empty.csv", [])
    for part in range(2):
        write_export(
            f"file_id=2/part={part}/lines.txt",
            csv_lines(make_transactions(9), SOURCE_COLUMNS[1:]),
        )
    with caplog.at_level(logging.WARNING, "tillwatch"):
        job = CsvIngest(spark, str(tmp_path / "job")).catch_up(
            read_file_path_stream(spark, str(input_dir), batch_bytes=1)
        )
    assert sorted(job.result().drop("file_id").collect()) == [
        (2, 0, 40.0),
        (3, 1, 60.0),
    ]
    assert job.refused_files().select("file_id", "missing").collect() == [
        (2, ["trans_date_trans_time"])
    ]
    assert "file_id=2: missing" in caplog.text


def test_late_event_lookup_avoids_scanning_full_days(spark, tmp_path):
    def make_events(first_id: int, count: int, second_expr: str):
        ids_df = spark.range(first_id, first_id + count, numPartitions=1)
        return ids_df.selectExpr(
            "id AS txn_id", "id % 9973 AS card_id", f"{second_expr} AS second"
        ).coalesce(1)

    event_log = DeduplicatedEventLog(
        spark,
        str(tmp_path),
        "txn_id bigint, card_id bigint",
        key="txn_id",
        subject="card_id",
    )
    month_df = make_events(0, 300_000, "id div 10000 * 86400")
    event_log.admit(month_df, 0)
    late_df = make_events(300_000, 30, "id % 30 * 86400")
    new_events_df = event_log.admit(
        make_events(400_000, 1500, "31L * 86400")
        .union(late_df)
        .union(month_df.limit(1)),
        1,
    )
    assert new_events_df.count() == 1530

    history_df = event_log.earlier_events(1, new_events_df, before=0, after=0).select(
        "txn_id"
    )
    assert count_scanned_rows(history_df) < 300_000 / 10
    required_df = month_df.join(late_df, ["card_id", "second"], "left_semi").select(
        "txn_id"
    )
    assert set(required_df.collect()) <= set(history_df.collect())


def test_lookback_includes_only_days_affected_by_batch():
    expected = {date(2024, 2, 29), date(2024, 3, 1), date.min}
    assert days_around([date(2024, 3, 1), date.min], before=3600, after=0) == expected
