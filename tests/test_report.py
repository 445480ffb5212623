import math
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_clean_df, make_transaction, make_transactions
from tillwatch.jobs.reporting import build_report, export_charts
from tillwatch.operators import amounts, profiles, ranking, report
from tillwatch.operators.profiles import Profiles
from tillwatch.sources import catalog


def at_hour(hour: int) -> datetime:
    return datetime(2024, 3, 2, hour)


def test_category_risk_table_applies_min_support_tie_breaks_and_risk_levels(spark):
    category_counts = {
        "tiny": (9, 9),
        "edge": (10, 1),
        "high": (99, 1),
        "one_b": (200, 2),
        "one_a": (100, 1),
    }
    category_counts |= {"medium": (249, 1), "low": (250, 1)}
    rows = [
        row
        for category, counts in category_counts.items()
        for row in make_transactions(*counts, category=category)
    ]
    risk_df = report.category_risk_table(
        profiles.fraud_by_category(make_clean_df(spark, rows))
    )
    assert risk_df.select("rank", "merchant_category", "risk_level").collect() == [
        (1, "edge", "HIGH"),
        (2, "high", "HIGH"),
        (3, "one_a", "MEDIUM"),
        (4, "one_b", "MEDIUM"),
        (5, "medium", "MEDIUM"),
        (6, "low", "LOW"),
    ]


def test_state_profile_requires_twenty_rows_and_averages_non_null_populations(spark):
    rows = make_transactions(19, 19, state="AA") + make_transactions(
        18, 1, state="BB", city_pop=None
    )
    rows += [
        make_transaction(state="BB", city_pop=0),
        make_transaction(state="BB", city_pop=300),
    ]
    assert profiles.fraud_by_state(make_clean_df(spark, rows)).collect() == [
        ("BB", 20, 1, 5.0, 150.0)
    ]


def test_peak_hour_requires_min_support_and_breaks_ties_by_earliest_hour(spark):
    rows = (
        make_transactions(9, 9, at=at_hour(3))
        + make_transactions(10, 2, at=at_hour(5))
        + make_transactions(20, 4, at=at_hour(22))
    )
    hourly_df = profiles.fraud_by_hour(make_clean_df(spark, rows))
    assert ranking.peak_hour(hourly_df).collect() == [(5, 10, 2, 20.0)]
    assert [row.hour_label for row in report.hourly_report(hourly_df).collect()] == [
        "5:00",
        "22:00",
    ]
    points = (
        report.hour_series(hourly_df).select("position", "subject", "label").collect()
    )
    assert points == [(1, "3", None), (2, "5", None), (3, "22", "20.00%")]


def test_no_peak_hour_or_fraud_mean_without_fraud(spark):
    fraud_profiles = Profiles.of(make_clean_df(spark, make_transactions(20)))
    assert sorted(report.key_findings(fraud_profiles).collect()) == [
        ("category", "food", 0.0, 20),
        ("state", "AA", 0.0, 20),
    ]
    bars = (
        report.amount_series(fraud_profiles.classes)
        .select("subject", "value", "label")
        .collect()
    )
    assert bars == [("Fraudulent", None, None), ("Legitimate", 20.0, "$20.00")]


def test_label_two_is_summed_in_profiles_but_not_counted_as_fraud_in_overview(spark):
    df = make_clean_df(spark, make_transactions(9, 1) + [make_transaction(is_fraud=2)])
    assert profiles.overview(df).collect() == [(10, 1, 10.0)]
    assert profiles.fraud_by_category(df).first().fraud_transactions == 3


def test_median_is_not_interpolated_and_single_row_stddev_is_null(spark):
    df = make_clean_df(
        spark,
        [make_transaction(amt=amount) for amount in (1.0, 2.0, 3.0, 4.0)]
        + [make_transaction(amt=9.0, is_fraud=1)],
    )
    expected = [
        (0, 4, 2.5, 2.0, 1.0, 4.0, math.sqrt(5 / 3)),
        (1, 1, 9.0, 9.0, 9.0, 9.0, None),
    ]
    assert_same_rows(amounts.amount_stats(df).collect(), expected)
    assert_same_rows(amounts.amount_stats(df, exact=True).collect(), expected)


def test_single_scan_report_matches_separate_analyses(spark, awkward_data):
    df = catalog.transactions(spark, awkward_data)
    tables = build_report(df)
    ordered_analyses = (
        profiles.fraud_by_category,
        profiles.fraud_by_state,
        profiles.fraud_by_hour,
        amounts.amount_bands,
    )
    for analysis in (*ordered_analyses, profiles.overview):
        assert_same_rows(
            tables[analysis.__name__].collect(), analysis(df).collect(), ordered=True
        )
    assert_same_rows(
        tables["amount_stats"].collect(), amounts.amount_stats(df).collect()
    )


def test_sampled_report_tables_share_one_deterministic_sample(spark, small_data):
    df = catalog.transactions(spark, small_data)
    tables = build_report(df, 0.1)
    sample_size = tables["overview"].first().total_records
    for name in ("amount_stats", "amount_bands", "amount_summary"):
        assert (
            sum(row.transaction_count for row in tables[name].collect()) == sample_size
        )

    sample_rates = tables["rates_by_dimension"].collect()
    assert_same_rows(
        build_report(df, 0.1)["rates_by_dimension"].collect(), sample_rates
    )
    full_rates = {
        row[:2]: row for row in report.rates_by_dimension(Profiles.of(df)).collect()
    }
    for row in sample_rates:
        for column in ("total_transactions", "fraud_transactions"):
            full_count = full_rates[row[:2]][column]
            assert abs(row[column] - full_count / 10) <= 2 * math.sqrt(full_count) + 5


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json", "orc"])
def test_chart_exports_round_trip_and_overwrite_previous_run(
    spark, tmp_path, file_format
):
    output_dir = tmp_path / "new" / "charts"
    export_charts(
        make_clean_df(spark, make_transactions(30, 3, category="earlier")),
        str(output_dir),
        file_format,
    )
    (output_dir / "notes.txt").write_text("not part of the report")
    df = make_clean_df(
        spark,
        make_transactions(20, 1, category=' caf"é, ')
        + make_transactions(10, category=" "),
    )
    exported = export_charts(df, str(output_dir), file_format)
    for name, series_df in report.chart_series(Profiles.of(df)).items():
        assert_same_rows(exported[name].collect(), series_df.collect())
    assert sorted(path.name for path in output_dir.iterdir()) == sorted(
        [*exported, "notes.txt"]
    )
