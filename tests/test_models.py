"""Test trained models against brute-force reference fits and on held-out data."""

import math
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import area_under_roc, assert_same_rows, run_sql, run_sql_to_pandas
from tests.made_up import make_clean_df, make_transaction, make_transactions
from tillwatch.models import anomalies, classifier, clusters, fitting, forecast, rules
from tillwatch.models.scorecard import Scorecard
from tillwatch.plans import cards, detection, streams, trends
from tillwatch.plans.detection import TEST_FROM
from tillwatch.scaling.small import create_local_df
from tillwatch.sources import catalog

LATER = datetime(2024, 5, 1, 12)


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("data", "joint_levels"),
    [("large_data", 2000), ("awkward_data", 2000), ("large_data", 50)],
    indirect=["data"],
)
def test_odds_ratios_match_dense_fit(spark, data, joint_levels, monkeypatch):
    monkeypatch.setattr(
        classifier,
        "fit_scorecard",
        partial(fitting.fit_scorecard, joint_levels=joint_levels),
    )
    factors = ["category", "state", "hour", "amount_range"]
    counts_pdf = run_sql_to_pandas(
        data,
        f"SELECT {', '.join(factors)}, count(*) AS n, sum(fraud) AS f FROM timed_once GROUP BY ALL",
    )
    one_hot_pdf = pd.get_dummies(
        counts_pdf[factors].astype(str), prefix_sep="=", dtype=float
    )
    x = one_hot_pdf.assign(intercept=1.0).to_numpy()
    n = counts_pdf.n.to_numpy(float)
    f = counts_pdf.f.to_numpy(float)
    penalty = np.append(np.full(one_hot_pdf.shape[1], 2 * 0.000005 * n.sum()), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve(
            (x.T * n * p * (1 - p)) @ x + np.diag(penalty),
            x.T @ (n * p - f) + penalty * weights,
        )
        weights -= step / max(1, np.abs(step).max())

    actual = {
        f"{row.factor}={row.factor_value}": row
        for row in detection.fraud_odds_model(spark, data).collect()
    }
    assert actual.keys() == set(one_hot_pdf.columns)
    assert [actual[name].transactions for name in one_hot_pdf] == list(
        n @ one_hot_pdf.to_numpy()
    )
    assert [actual[name].odds_ratio for name in one_hot_pdf] == pytest.approx(
        np.exp(weights[:-1]), rel=0.005
    )


def test_fit_converges_on_a_trillion_rows_with_rare_and_single_class_levels(spark):
    counts = [
        (f"a{a}", f"b{b}", 10**11, int(10**11 / (1 + math.exp(7 - a - b))))
        for a in range(3)
        for b in range(3)
    ]
    counts += [
        ("rare", "b0", 1, 1),
        ("always", "b1", 10**6, 10**6),
        ("never", "b2", 10**9, 0),
    ]
    counts_df = create_local_df(
        spark, counts, "a string, b string, transactions bigint, frauds bigint"
    )
    model = fitting.fit_scorecard(
        counts_df, dict.fromkeys("ab", fitting.Ridge(fixed=1))
    )
    fitted = [row.fraud_probability for row in model.score(counts_df, "ab").collect()]
    assert fitted[:9] == pytest.approx(
        [frauds / total for *_, total, frauds in counts[:9]], rel=1e-4
    )
    assert fitted[9] < 0.1 and fitted[10] > 0.999 and fitted[11] < 1e-6


def test_rare_all_fraud_category_scores_high_despite_high_cardinality(spark):
    common_df = spark.range(84_000).selectExpr(
        "string(id % 1200) AS merchant_category", "int(id % 149 = 0) AS is_fraud"
    )
    df = common_df.union(spark.range(60).selectExpr("'rare'", "1")).selectExpr(
        "*",
        "monotonically_increasing_id() AS txn_id",
        "'' AS transaction_time",
        "20D AS amount",
        "'AA' AS state",
    )
    model = classifier.train(df)
    assert model.levels.where("factor = 'merchant_category'").count() == 1201
    scores = dict(
        classifier.score(df, model)
        .select("merchant_category", "fraud_probability")
        .distinct()
        .collect()
    )
    assert (
        scores.pop("rare") == pytest.approx(0.85, abs=0.02)
        and max(scores.values()) < 0.05
    )


def test_streaming_scores_beat_amount_baseline(spark, large_data):
    scores_pdf = streams.stream_fraud_scoring(spark, large_data).toPandas()
    joined_pdf = run_sql_to_pandas(
        large_data, "SELECT txn_id, is_fraud, amt FROM once"
    ).merge(scores_pdf, validate="1:1")
    assert area_under_roc(joined_pdf.fraud_probability, joined_pdf.is_fraud) > max(
        0.85, area_under_roc(joined_pdf.amt, joined_pdf.is_fraud)
    )


def test_classifier_beats_amount_baseline_and_is_calibrated(spark, large_data):
    scores_pdf = detection.fraud_classifier_scores(spark, large_data).toPandas()
    test_pdf = run_sql_to_pandas(
        large_data,
        f"SELECT txn_id, is_fraud, amt FROM timed_once WHERE ts >= '{TEST_FROM}'",
    )
    joined_pdf = test_pdf.merge(scores_pdf, validate="1:1")
    assert len(joined_pdf) == len(test_pdf) == len(scores_pdf)
    assert area_under_roc(joined_pdf.fraud_probability, joined_pdf.is_fraud) > max(
        0.85, area_under_roc(joined_pdf.amt, joined_pdf.is_fraud)
    )
    ((train_fraud_rate,),) = run_sql(
        large_data, f"SELECT avg(fraud) FROM timed_once WHERE ts < '{TEST_FROM}'"
    )
    assert (
        train_fraud_rate / 2
        < scores_pdf.fraud_probability.mean()
        < train_fraud_rate * 2
    )


def test_saved_model_round_trips_and_ignores_test_labels(
    spark, awkward_data, tmp_path, either_plan
):
    df = catalog.transactions(spark, awkward_data)
    train_df, test_df = classifier.split_train_test(df, TEST_FROM)
    model = classifier.train(train_df)
    model.save(spark, str(tmp_path / "saved"))
    loaded_model = Scorecard.load(spark, str(tmp_path / "saved"))
    assert (loaded_model.intercept, loaded_model.training_rows) == (
        model.intercept,
        model.training_rows,
    )
    assert sorted(loaded_model.levels.collect()) == sorted(model.levels.collect())

    relabelled_df = train_df.union(test_df.withColumn("is_fraud", F.lit(1)))
    scores_df = classifier.train_and_score(
        relabelled_df, TEST_FROM, str(tmp_path / "again")
    ).drop("is_fraud")
    assert_same_rows(
        scores_df.collect(),
        classifier.score(test_df, model).select(scores_df.columns).distinct().collect(),
    )
    unseen_df = make_clean_df(
        spark, [make_transaction(None, category="new", state="new", amt=1e-300)]
    )
    assert 0 < classifier.score(unseen_df, model).first().fraud_probability < 1


@pytest.mark.parametrize(
    ("rows", "frauds", "share"), [(0, 0, 0.0), (5, 0, 0.0), (5, 5, 1.0)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(
    spark, tmp_path, rows, frauds, share
):
    df = make_clean_df(
        spark, make_transactions(rows, frauds) + make_transactions(2, 1, at=LATER)
    )
    scores_df = classifier.train_and_score(df, TEST_FROM, str(tmp_path / "model"))
    assert [row.fraud_probability for row in scores_df.collect()] == [share, share]
    assert classifier.compute_odds_ratios(
        make_clean_df(spark, make_transactions(rows, frauds))
    ).isEmpty()


def test_calibration_compares_expected_and_actual_frauds(spark):
    rows = [(0.0, 1), (0.1, 0), (0.4, 1), (0.5, 2), (1.0, 1)]
    scores_df = create_local_df(spark, rows, "fraud_probability double, is_fraud int")
    expected = [
        (0.0, 0.1, 1, 1, 0.0, None),
        (0.1, 0.5, 2, 1, 0.5, 2.0),
        (0.5, 1.0, 2, 1, 1.5, 1 / 1.5),
    ]
    assert_same_rows(
        classifier.compute_calibration(scores_df, (0.1, 0.5)).collect(), expected
    )


def test_explanation_contributions_reproduce_the_score(spark, awkward_data):
    reasons_pdf = (
        detection.fraud_score_explanations(spark, awkward_data)
        .toPandas()
        .sort_values("reason_rank")
    )
    assert len(reasons_pdf) and reasons_pdf.fraud_probability.min() >= 0.05
    for _, txn_reasons_pdf in reasons_pdf.groupby("txn_id"):
        assert sorted(txn_reasons_pdf.attribute) == [
            "amount",
            "amount for category",
            "category",
            "hour",
            "state",
        ]
        assert txn_reasons_pdf.contribution.is_monotonic_decreasing
        log_odds = (
            txn_reasons_pdf.baseline_log_odds.iloc[0]
            + txn_reasons_pdf.contribution.sum()
        )
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(
            txn_reasons_pdf.fraud_probability.iloc[0]
        )


def test_backtest_metrics_match_saved_scores(spark, data, tmp_path):
    monthly_metrics = classifier.run_monthly_backtest(
        catalog.transactions(spark, data), str(tmp_path)
    ).collect()
    txns_pdf = run_sql_to_pandas(
        data, "SELECT txn_id, txn_month::TEXT AS month, is_fraud, amt FROM timed_once"
    )
    scores_pdf = pd.read_parquet(tmp_path / "scores")
    assert (
        sorted(str(row.txn_month) for row in monthly_metrics)
        == sorted(set(txns_pdf.month))[-3:]
    )
    for row in monthly_metrics:
        test_pdf = txns_pdf[txns_pdf.month == str(row.txn_month)].merge(
            scores_pdf, validate="1:1"
        )
        assert row[1:4] == (
            (txns_pdf.month < str(row.txn_month)).sum(),
            len(test_pdf),
            (test_pdf.is_fraud == 1).sum(),
        )
        if 0 < row.test_frauds < row.test_rows:
            assert row.amount_auc == pytest.approx(
                area_under_roc(test_pdf.amt, test_pdf.is_fraud)
            )
            assert row.model_auc == pytest.approx(
                area_under_roc(test_pdf.fraud_probability, test_pdf.is_fraud)
            )
            assert row.test_frauds < 50 or row.model_auc > row.amount_auc


def test_backtest_skips_earliest_month(spark, tmp_path):
    metrics_df = classifier.run_monthly_backtest(
        make_clean_df(spark, make_transactions(4, 1) + make_transactions(2, at=LATER)),
        str(tmp_path),
    )
    assert metrics_df.collect() == [(date(2024, 5, 1), 4, 2, 0, None, None)]


def assert_top_percent_is_flagged(scores_pdf: pd.DataFrame) -> None:
    ranked_pdf = scores_pdf.sort_values(
        ["anomaly_score", "txn_id"], ascending=[False, True]
    )
    flagged_count = math.ceil(len(scores_pdf) / 100)
    assert np.isfinite(scores_pdf.anomaly_score).all() and scores_pdf.txn_id.is_unique
    assert list(ranked_pdf.flagged) == [True] * flagged_count + [False] * (
        len(scores_pdf) - flagged_count
    )


def test_flagged_anomalies_have_elevated_fraud_rate(spark, large_data):
    scores_pdf = detection.transaction_anomaly_scores(spark, large_data).toPandas()
    assert [(len(scores_pdf),)] == run_sql(large_data, "SELECT count(*) FROM once")
    assert_top_percent_is_flagged(scores_pdf)
    assert (scores_pdf[scores_pdf.flagged].is_fraud == 1).mean() >= 3 * (
        scores_pdf.is_fraud == 1
    ).mean()


def test_anomaly_scores_ignore_labels_and_break_ties_by_id(
    spark, awkward_data, large_scale_plans
):
    df = catalog.transactions(spark, awkward_data)
    scores_df = anomalies.anomaly_scores(df).drop("is_fraud")
    assert_top_percent_is_flagged(scores_df.toPandas())
    unlabelled_scores_df = anomalies.anomaly_scores(
        df.withColumn("is_fraud", F.lit(0))
    ).drop("is_fraud")
    assert_same_rows(unlabelled_scores_df.collect(), scores_df.collect())
    assert_top_percent_is_flagged(
        anomalies.anomaly_scores(
            make_clean_df(spark, make_transactions(301, at=None))
        ).toPandas()
    )


def test_segments_are_compact_clusters_of_card_profiles(spark, large_data):
    segments = cards.cardholder_segments(spark, large_data)
    night_share = "avg((hour >= 22 OR hour < 4)::INT)"
    sql = f"SELECT card_id, count(*), sum(fraud), avg(amt), {night_share} FROM card_events GROUP BY card_id"
    assert_same_rows(segments.drop("segment").collect(), run_sql(large_data, sql))
    segments = segments.toPandas()
    features = np.column_stack(
        [
            np.log(segments.transactions),
            np.log(segments.avg_amount),
            segments.night_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments.segment) == set(range(5))
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances[range(len(segments)), segments.segment].sum()
        <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 5.0], [5.0, 5.0, 50.0]])
def test_handles_fewer_distinct_card_profiles_than_segments(spark, amounts):
    segments_df = clusters.segment_cardholders(
        make_clean_df(
            spark, [make_transaction(card_id=n, amt=a) for n, a in enumerate(amounts)]
        )
    )
    assert segments_df.count() == len(amounts) and segments_df.select(
        "segment"
    ).distinct().count() == len(set(amounts))


def test_forecast_beats_recent_mean_baseline(spark, large_data):
    forecast_pdf = trends.daily_volume_forecast(spark, large_data).toPandas()
    txns_pdf = run_sql_to_pandas(
        large_data,
        "SELECT category, fraud, max(txn_date) OVER () - txn_date AS age FROM timed_once",
    )
    history_pdf = txns_pdf[txns_pdf.age >= 28]
    categories = history_pdf.category.value_counts()[lambda counts: counts >= 10].index
    holdout_pdf = txns_pdf[(txns_pdf.age < 28) & txns_pdf.category.isin(categories)]
    assert (
        len(forecast_pdf)
        == len(forecast_pdf.drop_duplicates(["merchant_category", "txn_date"]))
        == 28 * len(categories)
    )
    assert (forecast_pdf.transactions.sum(), forecast_pdf.frauds.sum()) == (
        len(holdout_pdf),
        holdout_pdf.fraud.sum(),
    )

    baseline = forecast_pdf.merchant_category.map(
        history_pdf[history_pdf.age < 56].category.value_counts() / 28
    ).fillna(0)
    assert (
        forecast_pdf.forecast_transactions - forecast_pdf.transactions
    ).abs().sum() < (baseline - forecast_pdf.transactions).abs().sum()
    assert forecast_pdf.forecast_frauds.between(
        0, forecast_pdf.forecast_transactions
    ).all()
    assert (
        0.5
        < forecast_pdf.forecast_frauds.sum()
        / forecast_pdf.forecast_transactions.sum()
        / history_pdf.fraud.mean()
        < 2
    )


def test_forecast_reproduces_weekly_seasonality_and_ignores_holdout(spark):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(56)]
    rows = [
        row for day in days[:28] for row in make_transactions(day.isoweekday(), at=day)
    ] + make_transactions(90, 90, at=days[-1])
    forecast_df = forecast.daily_volume_forecast(make_clean_df(spark, rows))
    forecast_df = forecast_df.select(
        "txn_date", "forecast_transactions", "forecast_frauds"
    )
    assert_same_rows(
        forecast_df.collect(),
        [(day.date(), float(day.isoweekday()), 0.0) for day in days[28:]],
    )


def test_forecast_uses_history_older_than_a_year(spark):
    sunday = date(2024, 6, 30)
    flat_year = [("food", sunday - timedelta(age), 10, 0) for age in range(364)]
    seasonal_year = [
        ("food", sunday - timedelta(age), 10 if age % 7 else 150, 0)
        for age in range(364, 728)
    ]
    schema = (
        "merchant_category string, txn_date date, transactions bigint, frauds bigint"
    )
    week = sorted(
        forecast.forecast_volume(
            create_local_df(spark, flat_year + seasonal_year, schema), sunday, 7
        ).collect()
    )
    assert week[-1].forecast_transactions == pytest.approx(
        8 * week[0].forecast_transactions
    )


def test_recovers_known_rules_from_synthetic_data(spark):
    def make_month_rows(month: int) -> list[dict]:
        return [
            make_transaction(
                datetime(2024, month, 2, hour), category=category, amt=amount
            )
            | {
                "is_fraud": int(
                    amount >= 200
                    and not 2 <= hour < 22
                    or category == "web"
                    and amount < 2
                )
            }
            for hour in range(24)
            for category in ("food", "fuel", "toys", "web")
            for amount in (1.0, 3.0, 7.0, 20.0, 70.0, 150.0, 250.0, 700.0)
        ]

    learned_rules = (
        rules.learn_and_evaluate_rules(
            make_clean_df(spark, make_month_rows(3) + make_month_rows(4)), TEST_FROM
        )
        .orderBy("rule_no")
        .collect()
    )
    assert [row.rule for row in learned_rules] == [
        "amount is at least $200 and time is from 22:00 until 2:00",
        "category is 'web' and amount is under $2",
    ]
    assert [(row.test_alerts, row.test_frauds) for row in learned_rules] == [
        (32, 32),
        (24, 24),
    ]
    assert learned_rules[-1].cumulative_recall_percent == 100


def test_learned_rules_meet_recall_and_alert_rate_thresholds_on_test_set(
    spark, large_data
):
    last_rule = (
        detection.learned_screening_rules(spark, large_data)
        .orderBy(F.desc("rule_no"))
        .first()
    )
    assert (
        last_rule.cumulative_recall_percent > 50
        and last_rule.cumulative_alert_percent < 5
    )
