"""Fraud detection rules and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import anomalies, classifier, rules
from tillwatch.operators import screening
from tillwatch.sources import catalog
from tillwatch.workspace import make_temp_output_path

# Train/test cutoff: rules and models are trained on data before this date and evaluated on the rest.
TEST_FROM = date(2024, 4, 1)


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-set precision and recall of five rules derived from the report."""
    return screening.risk_rule_backtest(
        catalog.transactions(spark, data_dir), TEST_FROM
    )


def learned_screening_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a short list of interpretable rules from the training set and evaluate them on the test set."""
    return rules.learn_and_evaluate_rules(
        catalog.transactions(spark, data_dir), TEST_FROM
    )


def fraud_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training set and predict a fraud probability for every test transaction."""
    return classifier.train_and_score(
        catalog.transactions(spark, data_dir),
        TEST_FROM,
        make_temp_output_path(spark, "model"),
    )


def fraud_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature score contributions for each high-scoring test transaction."""
    train_df, test_df = classifier.split_train_test(
        catalog.transactions(spark, data_dir), TEST_FROM
    )
    return classifier.explain_scores(test_df, classifier.train(train_df))


def classifier_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model for each of the last three months and compare it with a rank-by-amount baseline."""
    return classifier.run_monthly_backtest(
        catalog.transactions(spark, data_dir), make_temp_output_path(spark, "backtest")
    )


def fraud_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratio of each category, state, hour and amount band, controlling for the other features."""
    return classifier.compute_odds_ratios(catalog.transactions(spark, data_dir))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction and flag the top 1%."""
    return anomalies.anomaly_scores(catalog.transactions(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual fraud counts per predicted probability bin."""
    return classifier.compute_calibration(fraud_classifier_scores(spark, data_dir))
