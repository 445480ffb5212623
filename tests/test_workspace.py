from pathlib import Path

import pytest

from tests.made_up import make_clean_df, frame, make_transaction
from tillwatch.operators import cards, merchants
from tillwatch.workspace import releasing, stage_as_parquet, create_temp_dir


def test_releasing_cleans_up_only_temp_dirs_created_in_scope(spark):
    outer_dir = create_temp_dir(spark, "outer")
    with releasing(spark):
        files = [
            Path(uri.removeprefix("file:"))
            for uri in stage_as_parquet(spark.range(3), "numbers").inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files) and Path(outer_dir).exists()


@pytest.mark.parametrize(
    "history",
    [
        cards.card_velocity,
        cards.card_spend_deviation,
        cards.impossible_travel,
        merchants.merchant_trailing_risk,
    ],
)
def test_time_sliced_history_queries_scan_source_once(
    spark, large_scale_plans, history
):
    source_df = make_clean_df(spark, [make_transaction() for _ in range(100)])
    scanned_rows = spark.sparkContext.accumulator(0)
    instrumented_df = (
        source_df.coalesce(1)
        .rdd.map(lambda row: scanned_rows.add(1) or row)
        .toDF(source_df.schema)
    )
    merchant_row = {
        "merchant_id": 1,
        "merchant_name": "Shop",
        "merch_lat": 0.0,
        "merch_long": 0.0,
    }
    extra_inputs = (
        [frame(spark, [merchant_row], "merchants")]
        if history is cards.impossible_travel
        else []
    )
    history(instrumented_df, *extra_inputs).collect()
    assert scanned_rows.value == 100
