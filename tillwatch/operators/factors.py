"""Measure the association between transaction attributes and fraud."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import amount_band
from tillwatch.functions.rates import fraud_counts, label_totals, pooled_label_totals
from tillwatch.functions.times import age_in_years
from tillwatch.operators.cleaning import with_event_time
from tillwatch.operators.profiles import RATE_COLUMNS, with_fraud_rate, filter_min_count
from tillwatch.scaling.small import create_names_df
from tillwatch.workspace import materialize

# Maps each risk factor's display name to its column.
FACTOR_COLUMNS = {
    "category": "merchant_category",
    "state": "state",
    "gender": "gender",
    "job": "job",
    "hour": "hour",
    "amount_range": "amount_range",
}


def with_factors(transactions: DataFrame) -> DataFrame:
    """Add the derived factor columns ``hour`` and ``amount_range``."""
    return with_event_time(transactions).withColumn(
        "amount_range", amount_band("amount")
    )


def fraud_by_demographics(transactions: DataFrame, min_count: int = 10) -> DataFrame:
    """Compute fraud rates and affected cards by gender and age decade at purchase. Nulls form their own groups."""
    with_age = with_event_time(transactions).withColumn(
        "age", age_in_years("dob", F.col("event_time").cast("date"))
    )
    card_totals = with_age.groupBy(
        "gender", F.expr("age - age % 10 AS age_decade"), "card_id"
    ).agg(*label_totals(), F.expr("bool_or(is_fraud = 1) AS defrauded"))
    group_totals = card_totals.groupBy("gender", "age_decade").agg(
        *pooled_label_totals(),
        F.expr("count(card_id) AS cards"),
        F.expr("count(card_id) FILTER (WHERE defrauded) AS fraud_cards"),
    )
    rates = with_fraud_rate(filter_min_count(group_totals, min_count))
    return rates.select("gender", "age_decade", *RATE_COLUMNS, "cards", "fraud_cards")


def risk_factor_strength(transactions: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each factor and fraud. Null is a separate level."""
    stack_args = ", ".join(
        f"'{factor}', string({column})" for factor, column in FACTOR_COLUMNS.items()
    )
    unpivoted = with_factors(transactions).selectExpr(
        "is_fraud", f"stack({len(FACTOR_COLUMNS)}, {stack_args})"
    )
    level_counts = materialize(
        unpivoted.toDF("is_fraud", "factor", "value")
        .groupBy("factor", "value")
        .agg(*fraud_counts())
    )
    overall_rate = level_counts.selectExpr("sum(frauds) / sum(transactions)").scalar()
    # With a binary label, a level's two cells deviate equally from their expected counts, so their terms combine.
    term_sql = "try_divide(pow(frauds - transactions * share, 2), transactions * share * (1 - share))"
    factors = create_names_df(transactions.sparkSession, "factor", FACTOR_COLUMNS)
    return (
        level_counts.withColumn("share", overall_rate)
        .unionByName(factors, allowMissingColumns=True)
        .groupBy("factor")
        .agg(
            F.expr("count(transactions) AS levels"),
            F.expr(f"sum({term_sql}) AS chi_square"),
            F.expr(f"sqrt(sum({term_sql}) / sum(transactions)) AS cramers_v"),
        )
    )
