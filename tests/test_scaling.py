import random
from collections import Counter
from itertools import accumulate, groupby, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillwatch import settings, workspace
from tillwatch.scaling import sequences
from tillwatch.scaling.components import with_component
from tillwatch.scaling.joins import fits_broadcast, skew_join
from tillwatch.scaling.order_statistics import (
    area_under_roc,
    cumulative_counts,
    quantile,
)
from tillwatch.scaling.sequences import (
    Sequences,
    max_preceding,
    position,
    sum_preceding,
    sum_overall,
)
from tillwatch.scaling.small import create_local_df
from tillwatch.scaling.trailing import TrailingSum, with_trailing_totals

EVENT_SCHEMA = "key int, second bigint, txn_id bigint, value int"


@pytest.fixture(scope="module")
def skewed_events() -> list[tuple]:
    """Return events where key 0 holds half the rows, about half of which share one timestamp."""
    rng = random.Random(2)
    ids = rng.sample(range(10**9), 1200)
    hot_events = [
        (0, 50 if rng.random() < 0.5 else rng.randrange(-100, 200), i, rng.randrange(9))
        for i in ids[:600]
    ]
    return sorted(
        hot_events
        + [
            (rng.randrange(1, 80), rng.randrange(200), i, rng.randrange(9))
            for i in ids[600:]
        ]
    )


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition after the final shuffle."""
    with settings.overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_and_lag(spark, skewed_events, either_plan, keys):
    expected = []
    for _, group in groupby(
        sorted(skewed_events, key=lambda e: e[1 - len(keys) :]),
        key=lambda e: e[: len(keys)],
    ):
        group = list(group)
        values = [event[3] for event in group]
        prefix_sums = [0, *accumulate(values)]
        prefix_maxima = [None, *accumulate(values, max)]
        for index, event in enumerate(group):
            previous_id = group[index - 1][2] if index else None
            expected.append(
                (
                    *event,
                    index + 1,
                    prefix_sums[index],
                    prefix_sums[-1],
                    prefix_maxima[index],
                    previous_id,
                )
            )

    df = create_local_df(spark, skewed_events[::-1], EVENT_SCHEMA)
    window = Sequences(df, keys, ["second", "txn_id"])
    assert window.is_sliced == (either_plan == "large_scale")
    aggregates = {
        "before": sum_preceding("value"),
        "overall": sum_overall("value"),
        "peak": max_preceding("value"),
    }
    df = window.with_running(df, place=position(), **aggregates)
    assert_same_rows(window.with_previous(df, previous_id="txn_id").collect(), expected)


def test_hot_key_is_spread_across_partitions(spark, large_scale_plans):
    df = spark.range(5000).selectExpr(
        "id div 4900 AS key", "id % 2 AS second", "id AS txn_id"
    )
    ranked_df = Sequences(df, ["key"], ["second", "txn_id"]).with_running(
        df, rank=position()
    )
    assert largest_task_share(ranked_df) < 0.25


def test_slice_count_is_bounded(spark, large_scale_plans, monkeypatch):
    monkeypatch.setattr(sequences, "_MAX_SLICES", 8)
    df = spark.range(5000)
    window = Sequences(df, [], ["id"])
    assert 4 <= len(window._cuts.first()[0]) <= 16
    assert (
        window.with_running(df, rank=position()).filter("rank = id + 1").count() == 5000
    )


def test_planning_and_lookup_scale_to_max_slice_count(spark, large_scale_plans):
    df = spark.range(650_000).selectExpr("id div 1000000 AS key", "id")
    ranked_df = Sequences(df, ["key"], ["id"]).with_running(df, rank=position())
    assert ranked_df.filter("rank = id + 1").count() == 650_000


def test_trailing_totals(spark, skewed_events, either_plan):
    expected = []
    for event in skewed_events:
        preceding = [
            (other[1], other[3])
            for other in skewed_events
            if other[0] == event[0] and other[1] < event[1]
        ]
        trailing_count = sum(event[1] - second <= 5 for second, _ in preceding)
        trailing_sum = sum(
            value for second, value in preceding if event[1] - second <= 60
        )
        expected.append(
            (*event, trailing_count, trailing_sum, max(preceding, default=[None])[0])
        )
    df = create_local_df(spark, skewed_events, EVENT_SCHEMA)
    totals_df = with_trailing_totals(
        df,
        "key",
        recent=TrailingSum(F.lit(1), 5),
        spent=TrailingSum(F.col("value"), 60),
    )
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_plain_join(spark, skewed_events, either_plan, how):
    facts_df = create_local_df(
        spark, skewed_events + [(None, 0, 0, 0)] * 100, EVENT_SCHEMA
    )
    lookup_rows = [(key, f"name {key}") for key in [0, 0, None, *range(2, 200, 2)]]
    lookup_df = create_local_df(spark, lookup_rows, "key int, name string")
    assert_same_rows(
        skew_join(facts_df, lookup_df, ["key"], how).collect(),
        facts_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_spreads_duplicate_rows_across_partitions(
    spark, large_scale_plans, hot_key
):
    facts_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        f"if(id % 100 > 0, {hot_key}, id) AS id"
    )
    assert (
        largest_task_share(
            skew_join(facts_df, spark.range(100).withColumn("name", F.lit("x")), ["id"])
        )
        < 0.3
    )


def test_broadcast_check_accounts_for_string_length(spark):
    broadcast_bytes = settings.get_broadcast_bytes(spark)
    assert fits_broadcast(spark.range(1000).selectExpr("id", "repeat('x', 10) AS name"))
    long_strings_df = spark.range(1000).selectExpr(
        "id", f"repeat('x', {broadcast_bytes // 1000}) AS name"
    )
    assert not fits_broadcast(long_strings_df, max_rows=1000)
    assert not fits_broadcast(spark.range(broadcast_bytes // 8))


def test_connected_components_of_chains_stars_and_isolated_nodes(spark, either_plan):
    rng = random.Random(4)
    components = [list(range(60)), rng.sample(range(100, 200), 100), [-5, 500], [600]]
    edges = [edge for component in components for edge in pairwise(component)] + [
        (600, 600),
        (500, -5),
    ]
    components.append([*range(1000, 1100), 1100])
    edges += [(1100, leaf) for leaf in range(1000, 1100)]
    nodes_df = create_local_df(
        spark,
        [(node,) for component in components for node in component],
        "node bigint",
    )
    actual_df = with_component(
        nodes_df, "node", create_local_df(spark, edges, "a bigint, b bigint"), "root"
    )
    assert_same_rows(
        actual_df.collect(),
        [(node, min(component)) for component in components for node in component],
    )


def test_exact_quantiles_and_area_under_roc(spark, either_plan):
    rng = random.Random(6)
    scored_rows = [
        (rng.randrange(150) / 4 + 5 * label, label)
        for label in rng.choices([0, 1, 2], k=400)
    ]
    df = create_local_df(spark, scored_rows, "score double, is_fraud int")

    sorted_scores = sorted(score for score, _ in scored_rows)
    quantiles_df = cumulative_counts(df, [], "score").agg(
        *(quantile("score", percent) for percent in (1, 50, 90, 100))
    )
    assert quantiles_df.first() == (
        sorted_scores[3],
        sorted_scores[199],
        sorted_scores[359],
        sorted_scores[399],
    )

    concordance = [
        (a > b) + (a == b) / 2
        for a, label_a in scored_rows
        if label_a == 1
        for b, label_b in scored_rows
        if label_b != 1
    ]
    assert area_under_roc(df, [], "score").first().auc == pytest.approx(
        sum(concordance) / len(concordance)
    )
    assert area_under_roc(df.filter("is_fraud != 1"), [], "score").first().auc is None


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    assert workspace.make_unique_path(spark, "anything").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in workspace.stage_as_parquet(spark.range(3), "anything").inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
