"""Cluster bootstrap confidence intervals for fraud rates, accounting for correlated fraud on the same card."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rates import fraud_counts, rate_percent
from tillwatch.operators.profiles import MIN_CATEGORY_ROWS
from tillwatch.operators.sampling import SEED

# A Poisson count with mean 1 exceeds this less than once in a billion draws.
_MAX_DRAWS = 11


def _poisson_count(random_int: str) -> Column:
    """Convert a uniform 32-bit integer to a Poisson count with mean 1."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_DRAWS)
    )
    upper_bounds = (int(2**32 * probability) - 2**31 for probability in cdf)
    branches = " ".join(
        f"WHEN {random_int} < {bound} THEN {count}"
        for count, bound in enumerate(upper_bounds)
    )
    return F.expr(f"CASE {branches} ELSE {_MAX_DRAWS} END")


def fraud_rate_uncertainty(
    transactions: DataFrame,
    resamples: int = 200,
    seed: int = SEED,
    min_count: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Return each category's fraud rate, with a standard error and 95% confidence interval from resampling by card.

    Uses the Poisson bootstrap: each card gets a Poisson weight per resample, derived from a hash of the card id and
    resample number. Weights do not depend on other cards, and a card has the same weight in all its categories.
    """
    card_counts = (
        transactions.filter("card_id IS NOT NULL")
        .groupBy("merchant_category", "card_id")
        .agg(*fraud_counts())
    )
    # Resample 0 is the original data.
    resampled = (
        card_counts.withColumn("resample", F.expr(f"explode(sequence(0, {resamples}))"))
        .withColumn(
            "luck", F.expr(f"shiftright(xxhash64({seed}, card_id, resample), 32)")
        )
        .withColumn(
            "draws", F.when(F.col("resample") == 0, 1).otherwise(_poisson_count("luck"))
        )
        .groupBy("merchant_category", "resample")
        .agg(
            F.expr("sum(draws) AS cards"),
            F.expr("sum(draws * transactions) AS transactions"),
            F.expr("sum(draws * frauds) AS frauds"),
        )
        .filter("transactions > 0")
        .withColumn("rate", rate_percent("frauds", "transactions"))
    )
    observed_filter = "FILTER (WHERE resample = 0)"
    bootstrap_filter = "FILTER (WHERE resample > 0)"
    category_stats = resampled.groupBy("merchant_category").agg(
        F.expr(f"max(transactions) {observed_filter} AS support"),
        F.expr(f"max(cards) {observed_filter} AS cards"),
        F.expr(f"max(rate) {observed_filter} AS fraud_rate_percent"),
        F.expr(f"stddev_samp(rate) {bootstrap_filter} AS standard_error"),
        F.expr(f"percentile(rate, 0.025) {bootstrap_filter} AS low_percent"),
        F.expr(f"percentile(rate, 0.975) {bootstrap_filter} AS high_percent"),
    )
    return category_stats.filter(f"support >= {min_count}").drop("support")
