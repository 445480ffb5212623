"""Learn a short list of interpretable screening rules by sequential covering."""

from dataclasses import astuple, dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.money import band_index
from tillwatch.functions.rates import fraud_counts, rate_percent, sum_columns
from tillwatch.operators.cleaning import (
    deduplicate_transactions,
    filter_valid_event_time,
)
from tillwatch.scaling.small import create_local_df
from tillwatch.workspace import materialize

# Candidate thresholds, in dollars, for a rule's lower or upper amount bound.
AMOUNT_LIMITS = (2, 5, 10, 50, 100, 200, 300, 500, 1000)

# Candidate time window lengths, in hours. Windows start on an even hour.
HOUR_SPANS = (2, 4, 6, 8)

_OUTCOME_SCHEMA = """
    rule_no int, rule string, merchant_category string, state string, min_amount int, max_amount int,
    from_hour int, until_hour int, history_alerts bigint, history_frauds bigint, test_alerts bigint,
    test_frauds bigint, alerts_so_far bigint, frauds_so_far bigint
"""


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions; None means unconstrained. Lower bounds are inclusive, upper bounds exclusive."""

    merchant_category: str | None = None
    state: str | None = None
    min_amount: int | None = None
    max_amount: int | None = None
    from_hour: int | None = None
    until_hour: int | None = None

    def _conditions(self) -> dict[str, Column]:
        conditions = {}
        if self.merchant_category is not None:
            conditions[f"category is {self.merchant_category!r}"] = (
                F.col("merchant_category") == self.merchant_category
            )
        if self.state is not None:
            conditions[f"state is {self.state!r}"] = F.col("state") == self.state
        if self.min_amount is not None:
            conditions[f"amount is at least ${self.min_amount}"] = (
                F.col("amount") >= self.min_amount
            )
        if self.max_amount is not None:
            conditions[f"amount is under ${self.max_amount}"] = (
                F.col("amount") < self.max_amount
            )
        if self.from_hour is not None:
            in_window = F.expr(
                f"pmod(hour - {self.from_hour}, 24) < {(self.until_hour - self.from_hour) % 24}"
            )
            conditions[
                f"time is from {self.from_hour}:00 until {self.until_hour}:00"
            ] = in_window
        return conditions

    def describe(self) -> str:
        """Return a human-readable description of the rule."""
        return " and ".join(self._conditions())

    def matches(self) -> Column:
        """Return the rule as a predicate on ``merchant_category``, ``state``, ``amount`` and ``hour``."""
        predicate = F.lit(True)
        for condition in self._conditions().values():
            predicate &= condition
        return predicate


def first_matching_rule(rules: list[Rule]) -> Column:
    """Return the 1-based index of the first rule a row matches, or null if none match."""
    match_exprs = (
        F.when(rule.matches(), rule_no) for rule_no, rule in enumerate(rules, start=1)
    )
    return F.coalesce(*match_exprs, F.lit(None).cast("int"))


def learn_and_evaluate_rules(
    transactions: DataFrame, test_from: date, max_rules: int = 6
) -> DataFrame:
    """Learn rules from transactions before ``test_from`` and evaluate them on those from that date onwards.

    Each transaction is attributed to its first matching rule, so the cumulative columns give the recall and
    alert rate of the rule list up to and including each rule.
    """
    lower_bounds = collection_literal([0, *AMOUNT_LIMITS], "array<int>")
    binned_df = deduplicate_transactions(
        filter_valid_event_time(transactions),
        (F.col("event_time").cast("date") >= F.lit(test_from)).alias("is_tested"),
        "merchant_category",
        "state",
        F.element_at(lower_bounds, band_index("amount", AMOUNT_LIMITS)).alias("amount"),
        F.expr("hour - hour % 2 AS hour"),
        "is_fraud",
    )
    cells = materialize(
        binned_df.groupBy(
            "is_tested", "merchant_category", "state", "amount", "hour"
        ).agg(*fraud_counts())
    )
    return _outcomes(cells, _learn_rules(cells.filter("NOT is_tested"), max_rules))


def _learn_rules(cells: DataFrame, max_rules: int) -> list[Rule]:
    """Greedily select the rule with the highest gain on rows not covered by earlier rules.

    Gain is the rule's fraud count minus its alert count times a break-even precision, defined as the geometric
    mean of the overall fraud rate and 1. Learning stops when the best gain is below two frauds or below 0.5% of
    all frauds.
    """
    num_rows, num_frauds = cells.agg(*sum_columns("transactions", "frauds")).first()
    rules: list[Rule] = []
    while num_frauds and len(rules) < max_rules:
        gain = F.col("frauds") - F.col("transactions") * (num_frauds / num_rows) ** 0.5
        rule_cols = [field.name for field in fields(Rule)]
        candidates = _aggregate_candidate_rules(
            cells.filter(first_matching_rule(rules).isNull())
        )
        eligible_df = candidates.filter(gain >= max(2, num_frauds / 200))
        best = eligible_df.orderBy(gain.desc(), *rule_cols).select(*rule_cols).first()
        if best is None:
            break
        rules.append(Rule(*best))
    return rules


def _aggregate_candidate_rules(cells: DataFrame) -> DataFrame:
    """Aggregate counts for every candidate rule by exploding each cell into all the rules it matches.

    A rule may filter on category or state but never both, since such narrow rules tend to overfit.
    """
    count_aggs = sum_columns("transactions", "frauds")
    grouping_sets = "stack(3, merchant_category, NULL, NULL, state, NULL, NULL) AS (merchant_category, state)"
    cells = cells.selectExpr(grouping_sets, "amount", "hour", "transactions", "frauds")
    cells = cells.groupBy("merchant_category", "state", "amount", "hour").agg(
        *count_aggs
    )
    # Each (category, state) key has at most 120 cells, and both aggregations below reuse this partitioning.
    cells = cells.repartition("merchant_category", "state")

    cells = cells.withColumn(
        "bound", F.explode(collection_literal([None, *AMOUNT_LIMITS], "array<int>"))
    )
    amount_exprs = [
        "if(amount >= bound, bound, NULL) AS min_amount",
        "if(amount < bound, bound, NULL) AS max_amount",
    ]
    cells = cells.groupBy(
        "merchant_category", "state", *map(F.expr, amount_exprs), "hour"
    ).agg(*count_aggs)

    window_offsets = [
        None,
        *(
            [-offset, span - offset]
            for span in HOUR_SPANS
            for offset in range(0, span, 2)
        ),
    ]
    cells = cells.withColumn(
        "stretch", F.explode(collection_literal(window_offsets, "array<array<int>>"))
    )
    hour_exprs = [
        "pmod(hour + stretch[0], 24) AS from_hour",
        "pmod(hour + stretch[1], 24) AS until_hour",
    ]
    return cells.groupBy(
        "merchant_category",
        "state",
        "min_amount",
        "max_amount",
        *map(F.expr, hour_exprs),
    ).agg(*count_aggs)


def _outcomes(cells: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return one row per rule with its alert and fraud counts for the train and test periods."""
    rule_counts = (
        cells.groupBy("is_tested", first_matching_rule(rules))
        .agg(*sum_columns("transactions", "frauds"))
        .collect()
    )
    train_counts = {
        rule_no: (alerts, frauds)
        for is_test, rule_no, alerts, frauds in rule_counts
        if not is_test
    }
    test_counts = {
        rule_no: (alerts, frauds)
        for is_test, rule_no, alerts, frauds in rule_counts
        if is_test
    }

    rows = []
    cumulative_alerts = 0
    cumulative_frauds = 0
    for rule_no, rule in enumerate(rules, start=1):
        alerts, frauds = test_counts.get(rule_no, (0, 0))
        cumulative_alerts = cumulative_alerts + alerts
        cumulative_frauds = cumulative_frauds + frauds
        counts = (
            *train_counts[rule_no],
            alerts,
            frauds,
            cumulative_alerts,
            cumulative_frauds,
        )
        rows.append((rule_no, rule.describe(), *astuple(rule), *counts))

    num_test_rows = sum(alerts for alerts, _ in test_counts.values())
    num_test_frauds = sum(frauds for _, frauds in test_counts.values())
    rates = {
        "test_precision_percent": rate_percent("test_frauds", "test_alerts"),
        "cumulative_recall_percent": rate_percent(
            "frauds_so_far", F.lit(num_test_frauds)
        ),
        "cumulative_alert_percent": rate_percent("alerts_so_far", F.lit(num_test_rows)),
    }
    outcomes = create_local_df(cells.sparkSession, rows, _OUTCOME_SCHEMA)
    return outcomes.withColumns(rates).drop("alerts_so_far", "frauds_so_far")
