import random
from itertools import combinations

import pytest

from tests.made_up import make_clean_df, make_transaction
from tillwatch.operators.networks import fraud_rings


def test_rings_match_brute_force_pairwise_comparison(spark, either_plan):
    rng = random.Random(8)
    merchants_by_card = {
        card: {0, *rng.sample(range(1, 400), rng.randint(0, 2))} for card in range(80)
    }
    merchants_by_card |= {
        card: set(rng.sample(range(400, 440), rng.randint(1, 4)))
        for card in range(80, 160)
    }
    merchants_by_card[160] = set(range(300, 415))
    merchants_by_card |= {
        card: set(rng.sample(range(500, 530), 25)) for card in range(161, 190)
    }
    merchants_by_card |= {card: {0, card} for card in range(500, 530)}
    ring_by_card = {card: card for card in merchants_by_card}
    for card_a, card_b in combinations(merchants_by_card, 2):
        if len(merchants_by_card[card_a] & merchants_by_card[card_b]) >= 2:
            target_ring, source_ring = sorted(
                (ring_by_card[card_a], ring_by_card[card_b])
            )
            ring_by_card = {
                card: target_ring if ring == source_ring else ring
                for card, ring in ring_by_card.items()
            }

    frauds = [
        make_transaction(card_id=card, merchant_id=merchant, is_fraud=1)
        for card, merchants in merchants_by_card.items()
        for merchant in merchants
    ]
    assert (
        dict(
            fraud_rings(make_clean_df(spark, frauds))
            .select("card_id", "ring_id")
            .collect()
        )
        == ring_by_card
    )


def test_high_degree_merchants_and_cards_do_not_cause_join_explosion(spark):
    """A self-join on either high-degree merchant, or on the high-degree card, would produce over 10**9 rows."""
    hot_merchants_df = spark.range(50_000).selectExpr(
        "id AS card_id", "explode(array(-1L, -2L)) AS merchant_id"
    )
    hot_card_df = spark.range(50_000).selectExpr("-1L AS card_id", "id AS merchant_id")
    fraud_exprs = (
        "xxhash64(card_id, merchant_id) AS txn_id",
        "1D AS amount",
        "1 AS is_fraud",
    )
    frauds_df = hot_merchants_df.union(hot_card_df).selectExpr("*", *fraud_exprs)
    rings_df = fraud_rings(frauds_df).drop("card_id").distinct()
    assert sorted(rings_df.collect()) == [(-1, 1, 50_000.0), (0, 50_000, 100_000.0)]


@pytest.mark.parametrize("kept", ["true", "pmod(xxhash64(id), 10) > 0"])
def test_dense_graph_forms_one_ring_with_or_without_missing_edges(spark, kept):
    edge_exprs = ("id div 1000 AS card_id", "id % 1000 AS merchant_id")
    frauds_df = (
        spark.range(1000**2)
        .filter(kept)
        .selectExpr("id AS txn_id", *edge_exprs, "1D AS amount", "1 AS is_fraud")
    )
    assert fraud_rings(frauds_df).drop("card_id").distinct().collect() == [
        (0, 1000, frauds_df.count())
    ]
