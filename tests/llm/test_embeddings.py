from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns
from tillwatch.llm import queries
from tillwatch.llm.binary_codes import fit_index, learn_rotation, normalize_rows
from tillwatch.llm.embeddings import embedding_groups
from tillwatch.scaling.small import create_local_df


def table(spark, rows):
    return create_local_df(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    random_rotation, _ = np.linalg.qr(rng.normal(size=(16, 16)))
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()
    assert np.ptp((points @ rotation).std(axis=0)) < 0.2
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize(
    ("width", "key_bits", "shift"), [(64, 20, 0.0), (64, 10, 1.0), (300, 12, 0.0)]
)
def test_held_out_pairs_at_threshold_become_candidates(width, key_bits, shift):
    rng = np.random.default_rng(1)
    sample, held_out = (
        normalize_rows(rng.normal(shift, size=(2000, width))) for _ in range(2)
    )
    index = fit_index(sample, key_bits, min_cosine=0.9, recall=0.98, seed=0)
    codes = index.encode(held_out)
    neighbour_codes = index.encode(rotate_to_cosine(held_out, 0.9, rng))
    has_matching_key = (index.keys(codes) == index.keys(neighbour_codes)).any(axis=1)
    assert (
        has_matching_key
        & (np.bitwise_count(codes ^ neighbour_codes).sum(axis=1) <= index.radius)
    ).mean() > 0.95


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            3 * rotate_to_cosine(unit_vectors[:1000], 0.9 + 1e-9, rng),
            rotate_to_cosine(unit_vectors[1000:], 0.9 - 1e-9, rng),
        ]
    )
    groups_df = embedding_groups(
        table(spark, enumerate(vectors.tolist())), sample_rows=1000, cell_rows=8
    )
    link_counts = np.array([row.n_links for row in sorted(groups_df.collect())])
    expected = brute_force.cosine_links(vectors, 0.9).sum(axis=1)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.95 * expected.sum() == 0.95 * 2000


def test_large_near_duplicate_cluster_is_split_without_double_counting_links(
    spark, large_scale_plans
):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.normal(size=(200, 32)))
    chain = [
        np.cos(angle) * unit_vectors[2] + np.sin(angle) * unit_vectors[3]
        for angle in np.arange(0.1, 1.5, 0.3)
    ]
    tight_cluster = rotate_to_cosine(unit_vectors[[0] * 150], 0.995, rng)
    loose_cluster = rotate_to_cosine(unit_vectors[[0] * 90], 0.968, rng)
    vectors = np.vstack(
        [unit_vectors, tight_cluster, loose_cluster, unit_vectors[[0, 1] * 40], chain]
    )
    adjacency = brute_force.cosine_links(vectors, 0.9)
    component_ids = brute_force.min_component_ids(
        range(len(vectors)), np.argwhere(adjacency)
    )
    expected = [
        (i, adjacency[i].sum(), min_id, i == min_id)
        for i, min_id in enumerate(component_ids)
    ]
    groups_df = embedding_groups(
        table(spark, enumerate(vectors.tolist())), recall=0.9999, stripe_rows=30
    )
    assert sorted(groups_df.collect()) == expected


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (20, [1e300, 1e300]),
        (None, [1e-310, 1.1e-310]),
    ]
    rows += [
        (21, [-1.0, -1.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.1]),
        (24, [1.0, -1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 21, 24]] + [
        (20, 2, 20, True)
    ] * 2
    expected += [(None, 2, 20, False), (22, 1, 22, True), (23, 1, 22, False)]
    actual = embedding_groups(with_conflicting_columns(table(spark, rows))).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, [])).collect() == []


def test_sample_vector_links_approximate_brute_force(spark, small_data):
    rows = sorted(queries.read_table(spark, small_data, "embeddings").collect())
    expected = brute_force.cosine_links(
        np.array([row.embedding for row in rows]), 0.9
    ).sum(axis=1)
    link_counts = np.array(
        [
            row.n_links
            for row in sorted(
                queries.near_duplicate_vectors(spark, small_data).collect()
            )
        ]
    )
    assert (link_counts <= expected).all() and link_counts.sum() >= 0.9 * expected.sum()
