"""Unsupervised anomaly scoring for transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import amount_log_bucket
from tillwatch.operators.cleaning import deduplicate_transactions, with_event_time
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.sequences import Sequences, position, sum_preceding, sum_overall
from tillwatch.workspace import materialize, stage_as_parquet

_CELL_COLUMNS = ("merchant_category", "step", "hour")
_UNKNOWN_HOUR = -1

# Each category's amount distribution is smoothed toward the overall distribution with a prior of this many rows.
_PRIOR_ROWS = 20


def anomaly_scores(transactions: DataFrame, flag_percent: int = 1) -> DataFrame:
    """Score every transaction and flag exactly the top ``flag_percent`` percent, breaking ties by smallest ``txn_id``.

    The score is the surprisal (negative log probability, in nats) of the amount bucket given the category, plus the
    surprisal of the hour of day. An unknown hour gets the mean surprisal.
    """
    features = (
        with_event_time(transactions)
        .withColumn("step", amount_log_bucket("amount"))
        .fillna({"hour": _UNKNOWN_HOUR})
    )
    features = stage_as_parquet(
        deduplicate_transactions(features, "is_fraud", *_CELL_COLUMNS), "anomaly-input"
    )
    cells = materialize(
        _score_cells(
            materialize(
                features.groupBy(*_CELL_COLUMNS).agg(F.count("*").alias("transactions"))
            )
        )
    )
    scored = skew_join(
        features, cells.drop("transactions"), _CELL_COLUMNS, "inner"
    ).select("txn_id", "is_fraud", "anomaly_score")
    return scored.withColumn("flagged", _is_in_top_percent(scored, cells, flag_percent))


def _marginal_frequencies(cells: DataFrame, column: str) -> DataFrame:
    """Return each value's share of the transactions. There are at most 24 hours and a few dozen amount buckets."""
    share = F.sum("transactions") / cells.agg(F.sum("transactions")).scalar()
    return cells.groupBy(column).agg(share.alias(f"{column}_share"))


def _score_cells(cells: DataFrame) -> DataFrame:
    hour_frequencies = _marginal_frequencies(
        cells.filter(f"hour != {_UNKNOWN_HOUR}"), "hour"
    )
    mean_surprisal = hour_frequencies.selectExpr(
        "coalesce(-sum(hour_share * ln(hour_share)), 0)"
    ).scalar()
    hour_surprisal = F.coalesce(-F.ln("hour_share"), mean_surprisal)

    bucket_total = F.sum("transactions").over(
        Window.partitionBy("merchant_category", "step")
    )
    category_total = F.sum("transactions").over(Window.partitionBy("merchant_category"))
    amount_surprisal = -F.ln(
        (bucket_total + F.col("step_share") * _PRIOR_ROWS)
        / (category_total + _PRIOR_ROWS)
    )
    return (
        cells.join(F.broadcast(_marginal_frequencies(cells, "step")), "step")
        .join(F.broadcast(hour_frequencies), "hour", "left")
        .select(
            *_CELL_COLUMNS,
            "transactions",
            (amount_surprisal + hour_surprisal).alias("anomaly_score"),
        )
    )


def _is_in_top_percent(scored: DataFrame, cells: DataFrame, percent: int) -> Column:
    """Build the top-percent predicate. The cutoff comes from the cell counts, so only rows tied at it need sorting."""
    score_counts = cells.groupBy(F.expr("-anomaly_score AS negated")).agg(
        F.sum("transactions").alias("tied")
    )
    by_score_desc = Sequences(score_counts, [], ["negated"])
    score_counts = by_score_desc.with_running(
        score_counts, above=sum_preceding("tied"), total=sum_overall("tied")
    )
    score_counts = score_counts.withColumn(
        "places", F.expr(f"(total * {percent} + 99) div 100 - above")
    )
    cutoff = score_counts.filter("places BETWEEN 1 AND tied").first()
    if cutoff is None:
        return F.lit(False)
    is_at_cutoff = F.col("anomaly_score") == -cutoff.negated
    tied_ids = scored.filter(is_at_cutoff).select("txn_id")
    last_flagged = (
        Sequences(tied_ids, [], ["txn_id"])
        .with_running(tied_ids, place=position())
        .filter(f"place = {cutoff.places}")
        .first()
    )
    return (F.col("anomaly_score") > -cutoff.negated) | (
        is_at_cutoff & (F.col("txn_id") <= last_flagged.txn_id)
    )
