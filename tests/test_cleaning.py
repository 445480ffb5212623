import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    make_clean_df,
    csv_lines,
    frame,
    make_transaction,
    make_transactions,
)
from tillwatch.operators import cleaning
from tillwatch.operators.profiles import fraud_by_category, fraud_by_hour
from tillwatch.operators.sampling import sample
from tillwatch.sources import catalog
from tillwatch.sources.exports import read_csv


def test_drops_only_incomplete_or_out_of_range_rows(spark):
    valid_rows = [
        make_transaction(amt=0.01),
        make_transaction(amt=9999.99),
        make_transaction(category=" "),
        make_transaction("2024"),
        make_transaction(None, is_fraud=2),
    ]
    invalid_rows = [
        make_transaction(amt=amount)
        for amount in (0.0, -5.0, 10000.0, math.nan, math.inf, None)
    ]
    invalid_rows += [
        make_transaction(category=None),
        make_transaction(state=None),
        make_transaction(is_fraud=None),
    ]
    actual = [
        row.txn_id
        for row in make_clean_df(
            spark, valid_rows + invalid_rows + valid_rows[:1]
        ).collect()
    ]
    assert sorted(actual) == sorted(
        row["txn_id"] for row in valid_rows + valid_rows[:1]
    )


def test_reports_first_matching_rejection_reason(spark):
    rows = [
        make_transaction(amt=None, category=None),
        make_transaction(category=None, state=None),
        make_transaction(state=None, is_fraud=None),
    ]
    rows += [
        make_transaction(is_fraud=None, amt=0.0),
        make_transaction(amt=math.nan),
        make_transaction(),
    ]
    reasons = [
        row.reason
        for row in cleaning.with_rejection_reason(frame(spark, rows)).collect()
    ]
    assert reasons == [*cleaning.REJECTION_REASONS, None]


def test_error_lists_missing_source_columns(spark):
    with pytest.raises(
        cleaning.MissingColumnsError, match="lacks the column.s. amt, job"
    ):
        cleaning.clean(frame(spark, []).drop("amt", "job"))


@pytest.mark.parametrize("infer_schema", [False, True])
def test_csv_cleaning_is_independent_of_schema_inference(spark, tmp_path, infer_schema):
    txn_time = datetime(2020, 3, 2, 22, 5)
    rows = [
        make_transaction(txn_time, is_fraud="1.0", city_pop="7.9"),
        make_transaction(txn_time, amt="abc"),
        make_transaction(txn_time, city_pop="3e10"),
    ]
    (tmp_path / "payments.csv").write_text("\n".join(csv_lines(rows)))
    transactions = cleaning.clean(
        read_csv(spark, str(tmp_path / "payments.csv"), infer_schema)
    )
    assert transactions.select("amount", "city_population", "is_fraud").collect() == [
        (20.0, 7, 1),
        (20.0, None, 0),
    ]
    assert fraud_by_hour(transactions).collect() == [(22, 2, 1, 50.0)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = (
        fraud_by_category(catalog.transactions(spark, small_data))
        ._jdf.queryExecution()
        .sparkPlan()
    )
    scan = plan.collectLeaves().head().metadata()
    assert "GreaterThan(amt,0.0), LessThan(amt,10000.0)" in scan.apply("PushedFilters")
    assert (
        scan.apply("ReadSchema")
        == "struct<category:string,amt:double,state:string,is_fraud:int>"
    )


@pytest.mark.parametrize("key", [None, "txn_id"])
def test_sample_accepts_boundary_fractions_and_rejects_out_of_range(spark, key):
    df = make_clean_df(spark, make_transactions(50))
    assert [sample(df, fraction, key=key).count() for fraction in (None, 0, 1)] == [
        50,
        0,
        50,
    ]
    for fraction in (-0.1, 1.5, math.nan):
        with pytest.raises(ValueError, match="from 0 to 1"):
            sample(df, fraction, key=key)


def test_seeded_sample_is_deterministic_and_uniform(spark, small_data):
    df = catalog.transactions(spark, small_data).select(
        "txn_id", "merchant_category", "state", "is_fraud"
    )
    all_rows = df.collect()
    sampled_rows = sample(df, 0.1).collect()
    assert sampled_rows == sample(df, 0.1).collect()
    assert Counter(sampled_rows) <= Counter(all_rows)
    for column in df.columns[1:]:
        sampled_counts = Counter(row[column] for row in sampled_rows)
        for value, size in Counter(row[column] for row in all_rows).items():
            assert abs(sampled_counts[value] - size / 10) <= 2 * math.sqrt(size) + 5


def test_keyed_sample_keeps_all_rows_per_card_regardless_of_partitioning(
    spark, small_data
):
    df = catalog.transactions(spark, small_data)
    counts_by_card = dict(df.groupBy("card_id").count().collect())
    sampled_counts = dict(
        sample(df, 0.1, key="card_id").groupBy("card_id").count().collect()
    )
    repartitioned_sample = sample(
        df.repartition(5, F.col("amount")), 0.1, key="card_id"
    )
    assert sampled_counts and sampled_counts.items() <= counts_by_card.items()
    assert (
        dict(repartitioned_sample.groupBy("card_id").count().collect())
        == sampled_counts
    )
