"""Fraud analysis on the bipartite graph of cards and the merchants where they were used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.operators.cleaning import deduplicate_transactions, filter_fraud
from tillwatch.scaling.components import with_component
from tillwatch.scaling.joins import SkewedSide, skew_join
from tillwatch.scaling.small import union_all
from tillwatch.workspace import materialize, stage_as_parquet

_HAS_CARD_AND_MERCHANT = "card_id IS NOT NULL AND merchant_id IS NOT NULL"

# Generating paths is much cheaper than sorting rows, so a join group may hold this multiple of the slice row limit.
_PATHS_PER_SLICE_ROW = 20
_GROUPS_PER_TASK = 32
_MAX_TASKS = 100_000
_CANDIDATE_PAIRS_PER_CARD = 12


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Group defrauded cards into rings. Two cards are linked if their frauds share at least two merchants."""
    frauds = deduplicate_transactions(
        filter_fraud(transactions).filter(_HAS_CARD_AND_MERCHANT),
        "card_id",
        "merchant_id",
        "amount",
    )
    edges = materialize(
        frauds.groupBy("card_id", "merchant_id").agg(F.sum("amount").alias("loss"))
    )
    edge_count = edges.count()
    cards = edges.groupBy("card_id").agg(F.sum("loss").alias("loss"))
    members = materialize(
        with_component(
            cards, "card_id", _build_ring_edges(edges, edge_count), "ring_id"
        )
    )
    ring_totals = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_cards"), F.sum("loss").alias("ring_loss")
    )
    members_with_totals = skew_join(
        members, ring_totals, ["ring_id"], "inner", max_rows=edge_count
    )
    return members_with_totals.select("card_id", "ring_id", "ring_cards", "ring_loss")


def _build_ring_edges(card_merchant_edges: DataFrame, edge_count: int) -> DataFrame:
    """Build enough card-to-card edges to connect every pair of cards that shares two merchants.

    The two cards and two merchants form a 4-cycle. Each cycle is enumerated only from its highest-degree node
    (Chiba and Nishizeki, 1985), so a merchant with a million defrauded cards is traversed once per card instead
    of once per pair of cards. The same holds for the merchants of a high-degree card.
    """
    edges, ring_edges = _with_degrees(card_merchant_edges, edge_count), []
    if (path_count := _count_paths(edges)) > _paths_per_group(edges):
        remaining_edges, signature_edges = _prune_dense_groups(edges, edge_count)
        edges, ring_edges = _with_degrees(remaining_edges, edge_count), [
            signature_edges
        ]
        path_count = _count_paths(edges)

    card_paths = _build_degree_ordered_paths(
        edges, "card", "merchant", edge_count, path_count
    )
    ring_edges.append(
        card_paths.groupBy("start", "end")
        .count()
        .filter("count >= 2")
        .select("start", "end")
    )

    # Connect all cards that share a merchant pair as a star around the smallest card ID. This recomputes
    # the paths, which is much cheaper than persisting or shuffling them.
    merchant_paths = _build_degree_ordered_paths(
        edges, "merchant", "card", edge_count, path_count
    )
    hubs = merchant_paths.groupBy("start", "end").agg(
        F.min("via").alias("hub"), F.count("*").alias("cards")
    )
    hubs = materialize(hubs.filter("cards >= 2").drop("cards"))
    ring_edges.append(
        skew_join(merchant_paths, hubs, ["start", "end"], "inner").select("via", "hub")
    )
    return union_all(df.toDF("card_id", "other") for df in ring_edges)


def _with_degrees(card_merchant_edges: DataFrame, edge_count: int) -> DataFrame:
    """Add ``card_degree`` and ``merchant_degree``, keeping only edges where both are at least 2."""
    edges = card_merchant_edges.select("card_id", "merchant_id")
    for node_type in ("card", "merchant"):
        degrees = card_merchant_edges.groupBy(f"{node_type}_id").agg(
            F.count("*").alias(f"{node_type}_degree")
        )
        edges = skew_join(
            edges,
            degrees.filter(f"{node_type}_degree >= 2"),
            [f"{node_type}_id"],
            "inner",
            max_rows=edge_count,
        )
    return materialize(edges)


def _count_paths(edges: DataFrame) -> int:
    return edges.agg(F.sum(F.least("card_degree", "merchant_degree"))).first()[0] or 0


def _paths_per_group(edges: DataFrame) -> int:
    return _PATHS_PER_SLICE_ROW * settings.get_slice_rows(edges.sparkSession)


def _prune_dense_groups(
    edges: DataFrame, edge_count: int
) -> tuple[DataFrame, DataFrame]:
    """Link cards by signature in linear time. Return the edges left to search and the card-to-card edges found.

    A card's signatures are a hash of its full merchant set and a few merchant pairs, chosen so that similar cards
    tend to get the same pairs. Cards that share a signature are linked. Only one card per distinct merchant set
    needs to be traversed, and merchants whose cards are already in one ring are pruned because they add no links.
    """
    bucket = F.pmod(F.hash("merchant_id"), _CANDIDATE_PAIRS_PER_CARD)
    bucket_mins = F.array(
        *(
            F.min(F.when(bucket == i, F.col("merchant_id")))
            for i in range(_CANDIDATE_PAIRS_PER_CARD)
        )
    )
    digests = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "merchant_id")) for seed in (0, 1))
    )
    pairs_sql = ", ".join(
        f"false, lowest[{i}], lowest[{(i + 1) % _CANDIDATE_PAIRS_PER_CARD}]"
        for i in range(_CANDIDATE_PAIRS_PER_CARD)
    )
    signatures_sql = f"stack({_CANDIDATE_PAIRS_PER_CARD + 1}, true, digests[0], digests[1], {pairs_sql}) AS (is_set, one, other)"
    join_keys = ["is_set", "one", "other"]
    signatures = edges.groupBy("card_id").agg(
        bucket_mins.alias("lowest"),
        digests.alias("digests"),
        F.count("*").alias("size"),
    )
    signatures = materialize(
        signatures.filter("size >= 2").selectExpr("card_id", signatures_sql).dropna()
    )
    signatures = materialize(
        skew_join(
            signatures,
            signatures.groupBy(*join_keys).agg(F.min("card_id").alias("hub")),
            join_keys,
            "inner",
        )
    )

    signature_edges = signatures.select("card_id", "hub")
    representatives = signatures.filter("is_set AND card_id = hub").select("card_id")
    rings = with_component(representatives, "card_id", signature_edges, "ring")
    edges_with_ring = stage_as_parquet(
        skew_join(edges, rings, ["card_id"], "inner", max_rows=edge_count), "visits"
    )
    cross_ring_merchants = (
        edges_with_ring.groupBy("merchant_id")
        .agg(F.expr("min(ring) < max(ring) AS is_mixed"))
        .filter("is_mixed")
    )
    return (
        skew_join(
            edges_with_ring,
            cross_ring_merchants,
            ["merchant_id"],
            "inner",
            max_rows=edge_count,
        ),
        signature_edges,
    )


def _build_degree_ordered_paths(
    edges: DataFrame, start_type: str, via_type: str, edge_count: int, path_count: int
) -> DataFrame:
    """Build two-hop paths (``start``, ``via``, ``end``) that start at their highest-degree node, of ``start_type``.

    A few edges can fan out into many paths, so the join is partitioned by expected path count, not input row count.
    """

    def sort_key_sql(node_type: str) -> str:
        return f"struct({node_type}_degree AS degree, {node_type == 'card'} AS is_card, {node_type}_id AS id)"

    oriented_edges = edges.filter(
        f"{sort_key_sql(start_type)} > {sort_key_sql(via_type)}"
    )
    first_hops = oriented_edges.selectExpr(
        f"{via_type}_id AS via",
        f"{start_type}_id AS start",
        f"{start_type}_degree AS start_degree",
    )
    second_hops = edges.selectExpr(
        f"{via_type}_id AS via",
        f"{start_type}_id AS end",
        f"{start_type}_degree AS end_degree",
    )
    paths_per_group = _paths_per_group(edges)
    if path_count <= paths_per_group:
        paths = skew_join(
            second_hops, first_hops, ["via"], "inner", max_rows=edge_count
        )
    else:
        salt_counts = oriented_edges.groupBy(F.col(f"{via_type}_id").alias("via"))
        salt_counts = materialize(
            salt_counts.agg(
                F.ceil(F.sum(f"{via_type}_degree") / paths_per_group).alias("ways")
            )
        )
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(path_count // (_GROUPS_PER_TASK * paths_per_group), 2 * parallelism),
            _MAX_TASKS,
        )

        def salt_and_repartition(hops: DataFrame, salt_sql: str) -> DataFrame:
            salted = skew_join(
                hops, salt_counts, ["via"], "inner", max_rows=edge_count
            ).withColumn("way", F.expr(salt_sql))
            return salted.repartition(num_partitions, "via", "way")

        replicated_hops = salt_and_repartition(
            first_hops, "explode(sequence(0, ways - 1))"
        )
        paths = salt_and_repartition(second_hops, "pmod(hash(`end`), ways)").join(
            replicated_hops.hint("merge"), ["via", "way"]
        )
    degree_order_sql = (
        "end_degree < start_degree OR end_degree = start_degree AND `end` < start"
    )
    return paths.filter(degree_order_sql).select("start", "via", "end")


def fraud_risk_propagation(
    transactions: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score every card and merchant with ``iterations`` rounds of personalised PageRank seeded from defrauded cards.

    The score is a weighted sum of the random walk's probability mass after each step. The walk alternates
    between cards and merchants, so each step traverses the edges in one direction only.
    """
    card_merchant_pairs = transactions.filter(_HAS_CARD_AND_MERCHANT).groupBy(
        "card_id", "merchant_id"
    )
    card_merchant_pairs = materialize(
        card_merchant_pairs.agg(F.expr("bool_or(is_fraud = 1) AS is_seed"))
    )
    cards = materialize(
        card_merchant_pairs.groupBy("card_id").agg(
            F.count("*").alias("degree"), F.max("is_seed").alias("is_seed")
        )
    )
    seed_count, edge_count = cards.selectExpr(
        "count_if(is_seed)", "coalesce(sum(degree), 0)"
    ).first()

    src_type, dst_type = "card", "merchant"
    distribution = cards.selectExpr(
        "card_id", "degree", f"int(is_seed) / {max(seed_count, 1)} AS mass"
    )
    distributions = [(src_type, distribution)]
    edges = card_merchant_pairs.select("card_id", "merchant_id")
    with SkewedSide(edges, ["card_id"]) as by_card, SkewedSide(
        edges, ["merchant_id"]
    ) as by_merchant:
        out_edges = {"card": by_card, "merchant": by_merchant}
        for _ in range(iterations):
            contributions = distribution.selectExpr(
                f"{src_type}_id", "mass / degree AS share"
            )
            contributions_by_dst = (
                out_edges[src_type]
                .join(contributions, "inner", max_rows=edge_count)
                .groupBy(f"{dst_type}_id")
            )
            distribution = materialize(
                contributions_by_dst.agg(
                    F.count("*").alias("degree"), F.sum("share").alias("mass")
                )
            )
            src_type, dst_type = dst_type, src_type
            distributions.append((src_type, distribution))

    weights = [(1 - damping) * damping**step for step in range(iterations)] + [
        damping**iterations
    ]
    weighted_scores = union_all(
        df.selectExpr(
            f"'{node_type}' AS node_type",
            f"{node_type}_id AS node_id",
            f"mass * {weight!r}D AS score",
        )
        for (node_type, df), weight in zip(distributions, weights, strict=True)
    )
    return weighted_scores.groupBy("node_type", "node_id").agg(
        F.sum("score").alias("score")
    )
