"""Anonymise transactions for release to external analysts, using k-anonymity."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.cleaning import deduplicate_transactions, with_event_time
from tillwatch.scaling.joins import skew_join
from tillwatch.sources.storage import write_tables
from tillwatch.workspace import materialize, releasing, stage_as_parquet

log = logging.getLogger(__name__)

# Cardholder attributes, suppressed from last to first.
QUASI_IDENTIFIERS = ("state", "gender", "birth_decade")


class DisclosureError(RuntimeError):
    """Raised when a release would include a quasi-identifier combination shared by too few cards."""


def write_release(
    transactions: DataFrame, output_folder: str, min_cards: int = 5
) -> DataFrame:
    """Write the ``release`` table, in which at least ``min_cards`` cards share every quasi-identifier combination.

    Rows in smaller groups have their quasi-identifiers suppressed one at a time and are regrouped with each other after
    each step. Rows still below the threshold after full suppression are withheld. Logs the row count per outcome.
    """
    with releasing(transactions.sparkSession):
        df = with_event_time(transactions.filter("card_id IS NOT NULL"))
        df = df.withColumn("birth_decade", F.expr("int(floor(year(dob) / 10) * 10)"))
        passthrough_columns = ("hour", "merchant_category", "amount", "is_fraud")
        df = stage_as_parquet(
            deduplicate_transactions(
                df,
                "card_id",
                F.struct(*QUASI_IDENTIFIERS).alias("traits"),
                *passthrough_columns,
            ),
            "identified",
        )
        cardholders = materialize(
            df.groupBy("traits", "card_id").agg(F.count("*").alias("transactions"))
        )
        outcomes = _outcomes(cardholders, min_cards)

        card_outcomes = skew_join(cardholders, outcomes, ["traits"])
        equivalence_classes = card_outcomes.filter("hidden_traits IS NOT NULL").groupBy(
            "pool"
        )
        if (
            not equivalence_classes.agg(F.count_distinct("card_id").alias("cards"))
            .filter(F.col("cards") < min_cards)
            .isEmpty()
        ):
            raise DisclosureError(
                f"Some traits would be released for fewer than {min_cards} cards"
            )
        counts = dict(
            card_outcomes.groupBy("hidden_traits").agg(F.sum("transactions")).collect()
        )
        withheld_count = counts.pop(None, 0)
        log.info(
            "Rows released, by traits hidden: %s; rows withheld: %d",
            dict(sorted(counts.items())),
            withheld_count,
        )

        release_df = skew_join(
            df, outcomes.filter("hidden_traits IS NOT NULL"), ["traits"], "inner"
        )
        return write_tables(
            {
                "release": release_df.select(
                    "pool.*", "hidden_traits", *passthrough_columns
                )
            },
            output_folder,
        )["release"]


def _suppress_quasi_identifiers(count: int) -> Column:
    """Return the ``traits`` struct with its last ``count`` fields set to null."""
    retained_fields = QUASI_IDENTIFIERS[: len(QUASI_IDENTIFIERS) - count]
    return F.struct(
        *(
            F.when(F.lit(name in retained_fields), F.col("traits")[name]).alias(name)
            for name in QUASI_IDENTIFIERS
        )
    )


def _outcomes(cardholders: DataFrame, min_cards: int) -> DataFrame:
    """Map each ``traits`` combination to its equivalence class (``pool``) in the release.

    ``hidden_traits`` is the number of suppressed fields, or null if the combination is withheld.
    """
    is_unresolved = F.isnull("hidden_traits")
    outcomes = cardholders.selectExpr(
        "traits", "traits AS pool", "int(NULL) AS hidden_traits"
    ).distinct()
    for suppressed_count in range(len(QUASI_IDENTIFIERS) + 1):
        outcomes = materialize(
            outcomes.withColumn(
                "pool",
                F.when(
                    is_unresolved, _suppress_quasi_identifiers(suppressed_count)
                ).otherwise(F.col("pool")),
            )
        )
        unresolved_df = skew_join(
            cardholders, outcomes.filter(is_unresolved), ["traits"], "inner"
        )
        class_sizes = unresolved_df.groupBy("pool").agg(
            F.count_distinct("card_id").alias("cards")
        )
        outcome = F.coalesce(
            "hidden_traits", F.when(F.col("cards") >= min_cards, suppressed_count)
        )
        outcomes = (
            outcomes.join(class_sizes, "pool", "left")
            .withColumn("hidden_traits", outcome)
            .drop("cards")
        )
    return materialize(outcomes)
