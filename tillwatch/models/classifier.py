"""Fraud prediction and explanation from merchant category, amount, state and hour of day.

Transactions are deduplicated, and only rows labelled exactly 1 count as fraud.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.labels import hour_label, format_money
from tillwatch.functions.money import amount_band, amount_log_bucket, band_index
from tillwatch.functions.rates import fraud_counts, sum_columns
from tillwatch.functions.times import month_start
from tillwatch.models.fitting import Ridge, fit_scorecard
from tillwatch.models.scorecard import Scorecard
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    filter_valid_event_time,
    with_event_time,
)
from tillwatch.scaling.order_statistics import area_under_roc
from tillwatch.scaling.small import run_concurrently, create_local_df, union_all
from tillwatch.sources.storage import write_tables
from tillwatch.workspace import materialize, stage_as_parquet

# Model features and their L2 penalties. Fraud occurs in bursts per card and each card belongs to one state,
# so rows within a state are correlated and the state weights need much stronger regularisation.
FEATURES = {
    "merchant_category": Ridge(fixed=1),
    "amount_step": Ridge(fixed=1),
    "amount_in_category": Ridge(fixed=2),
    "hour_of_day": Ridge(fixed=1),
    "state": Ridge(fixed=30),
}

PROBABILITY_EDGES = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3)

# Source columns for the features. Training shuffles only these narrow columns.
_ATTRIBUTES = ("merchant_category", "step", "hour", "state")


def _add_model_attributes(transactions: DataFrame) -> DataFrame:
    return with_event_time(transactions).withColumn("step", amount_log_bucket("amount"))


def _add_features(df: DataFrame) -> DataFrame:
    """Add categorical features. Null hours become 'unknown'; the category interaction merges every 3 amount buckets."""
    return df.selectExpr(
        "*",
        "string(step) AS amount_step",
        "concat(floor(step / 3), ' in ', merchant_category) AS amount_in_category",
        "coalesce(string(hour), 'unknown') AS hour_of_day",
    )


def _aggregate_fraud_counts(transactions: DataFrame, *columns: str) -> DataFrame:
    return materialize(
        deduplicate_transactions(transactions, *columns, "is_fraud")
        .groupBy(*columns)
        .agg(*fraud_counts())
    )


def _fit(cells: DataFrame) -> Scorecard:
    return fit_scorecard(_add_features(cells), FEATURES, tolerance=0.2)


def train(transactions: DataFrame) -> Scorecard:
    """Train a fraud model on labelled transactions."""
    return _fit(
        _aggregate_fraud_counts(_add_model_attributes(transactions), *_ATTRIBUTES)
    )


def score(transactions: DataFrame, model: Scorecard) -> DataFrame:
    """Add ``fraud_probability`` along with the feature and weight columns. Labels are not used."""
    return model.score(_add_features(_add_model_attributes(transactions)), FEATURES)


def split_train_test(
    transactions: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split into train (before ``test_from``) and test (on or after) sets, dropping rows with no valid event time."""
    valid_df = filter_valid_event_time(transactions)
    is_train = F.col("event_time").cast("date") < F.lit(test_from)
    return valid_df.filter(is_train), valid_df.filter(~is_train)


def train_and_score(
    transactions: DataFrame, test_from: date, model_path: str
) -> DataFrame:
    """Train on transactions before ``test_from``, save the model, then reload it to score the test set."""
    spark = transactions.sparkSession
    train_df, test_df = split_train_test(transactions, test_from)
    train(train_df).save(spark, model_path)
    return deduplicate_transactions(
        score(test_df, Scorecard.load(spark, model_path)),
        "is_fraud",
        "fraud_probability",
    )


def compute_calibration(
    scores: DataFrame, edges: Sequence[float] = PROBABILITY_EDGES
) -> DataFrame:
    """Compare expected and actual fraud counts per ``fraud_probability`` bin to assess calibration."""
    bounds = collection_literal([0, *edges, 1], "array<double>")
    return (
        scores.groupBy(band_index("fraud_probability", edges).alias("band"))
        .agg(*fraud_counts(), F.sum("fraud_probability").alias("expected_frauds"))
        .select(
            bounds[F.col("band") - 1].alias("from_probability"),
            bounds[F.col("band")].alias("to_probability"),
            "transactions",
            "frauds",
            "expected_frauds",
            F.try_divide("frauds", "expected_frauds").alias("actual_to_expected"),
        )
    )


def explain_scores(
    transactions: DataFrame, model: Scorecard, min_probability: float = 0.05
) -> DataFrame:
    """Return one row per feature for each transaction scoring at least ``min_probability``, largest contribution first.

    ``contribution`` is the feature's effect on the log-odds relative to the average training row, and ``odds_factor``
    is the equivalent odds multiplier. The model is additive, so the contributions and ``baseline_log_odds`` sum
    exactly to the predicted log-odds.
    """
    display_fields = {
        "merchant_category": ("category", F.col("merchant_category")),
        "amount_step": ("amount", format_money("amount")),
        "amount_in_category": (
            "amount for category",
            F.concat_ws(" in ", format_money("amount"), "merchant_category"),
        ),
        "state": ("state", F.col("state")),
        "hour_of_day": ("hour", hour_label("hour")),
    }
    mean_weights = model.mean_weights()
    contributions = [
        F.struct(
            (F.col(f"{feature}_weight") - mean_weights.get(feature, 0.0)).alias(
                "contribution"
            ),
            F.lit(attribute).alias("attribute"),
            value.alias("attribute_value"),
        )
        for feature, (attribute, value) in display_fields.items()
    ]
    flagged_df = score(transactions, model).filter(
        F.col("fraud_probability") >= min_probability
    )
    weight_cols = [f"{feature}_weight" for feature in FEATURES]
    flagged_df = deduplicate_transactions(
        flagged_df, *FEATURES, *weight_cols, "amount", "hour", "fraud_probability"
    )
    ranked_contributions = F.posexplode(
        F.sort_array(F.array(*contributions), asc=False)
    ).alias("place", "part")
    baseline = F.lit(model.intercept + sum(mean_weights.values())).alias(
        "baseline_log_odds"
    )
    return flagged_df.select(
        "txn_id", "fraud_probability", baseline, ranked_contributions
    ).selectExpr(
        "txn_id",
        "fraud_probability",
        "place + 1 AS reason_rank",
        "part.attribute",
        "part.attribute_value",
        "part.contribution",
        "exp(part.contribution) AS odds_factor",
        "baseline_log_odds",
    )


def run_monthly_backtest(
    transactions: DataFrame, output_folder: str, num_months: int = 3
) -> DataFrame:
    """Run an expanding-window backtest over the last ``num_months`` months, with ranking by amount as the baseline.

    Scores for all test transactions are written to the ``scores`` table, and the exact ROC AUC values are
    computed from that table.
    """
    spark = transactions.sparkSession
    df = _add_model_attributes(filter_valid_event_time(transactions)).withColumn(
        "txn_month", month_start("event_time")
    )
    cells = _aggregate_fraud_counts(df, "txn_month", *_ATTRIBUTES)
    # Drop the earliest month fetched: it either has no training data or falls outside the backtest window.
    month_counts = (
        cells.groupBy("txn_month")
        .agg(*sum_columns("transactions", "frauds"))
        .orderBy(F.desc("txn_month"))
    )
    month_counts = month_counts.take(num_months + 1)[:-1]

    def fit_on_prior_months(month: date) -> Scorecard:
        return _fit(cells.filter(F.col("txn_month") < F.lit(month)))

    test_months = [row.txn_month for row in month_counts]
    models = dict(
        zip(
            test_months,
            run_concurrently(spark, fit_on_prior_months, test_months),
            strict=True,
        )
    )
    scores = write_tables({"scores": _score_by_month(df, models)}, output_folder)[
        "scores"
    ]

    unpivot_expr = "stack(2, 'amount_auc', amount, 'model_auc', fraud_probability) AS (measure, value)"
    auc_df = area_under_roc(
        scores.selectExpr("txn_month", "is_fraud", unpivot_expr),
        ["txn_month", "measure"],
        "value",
    )
    auc_df = (
        auc_df.groupBy("txn_month")
        .pivot("measure", ["amount_auc", "model_auc"])
        .max("auc")
    )
    split_sizes = [
        (month, models[month].training_rows, count, frauds)
        for month, count, frauds in month_counts
    ]
    schema = (
        "txn_month date, training_rows bigint, test_rows bigint, test_frauds bigint"
    )
    return create_local_df(spark, split_sizes, schema).join(auc_df, "txn_month", "left")


def _score_by_month(df: DataFrame, models: dict[date, Scorecard]) -> DataFrame:
    """Score each transaction with the model for its month, skipping months that have no model."""
    output_cols = ["txn_month", "is_fraud", "amount"]
    test_df = deduplicate_transactions(
        df.filter(F.col("txn_month").isin(list(models))), *output_cols, *_ATTRIBUTES
    )
    test_df = _add_features(stage_as_parquet(test_df, "tested"))
    scored_dfs = [
        model.score(test_df.filter(f"txn_month = DATE '{month}'"), FEATURES)
        for month, model in models.items()
    ]
    scores = (
        union_all(scored_dfs)
        if scored_dfs
        else test_df.withColumn("fraud_probability", F.lit(0.0))
    )
    return scores.select("txn_id", *output_cols, "fraud_probability")


def compute_odds_ratios(
    transactions: DataFrame, penalty: float = 0.000005
) -> DataFrame:
    """Compute the fraud odds ratio for each category, state, hour and amount range, adjusted for the other factors.

    The weights minimise the mean logistic loss plus ``penalty`` times their sum of squares. Every observed
    value gets a weight. The result is empty unless both classes are present.
    """
    factors = {
        "category": F.col("merchant_category"),
        "state": F.col("state"),
        "hour": F.col("hour").cast("string"),
        "amount_range": amount_band("amount"),
    }
    cells = _aggregate_fraud_counts(
        filter_valid_event_time(transactions).withColumns(factors), *factors
    )
    model = fit_scorecard(cells, dict.fromkeys(factors, Ridge(per_row=penalty)))
    return model.levels.withColumn("odds_ratio", F.exp("weight")).drop("weight")
