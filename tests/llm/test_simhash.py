import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tillwatch import settings
from tillwatch.llm import queries, simhash, tiles
from tillwatch.llm.simhash import cell_masks, drop_near_duplicates, simhash_groups


def make_near_duplicates() -> list[tuple[int, str]]:
    """Build a chain of single-word edits to one text, many variants of another, and case-insensitive copies of a third."""
    rng = random.Random(0)
    words = generate_text(300, 1).split()
    rows = []
    for doc_id in range(80, 0, -1):
        words[rng.randrange(300)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    variants = [(n, f"{generate_text(200, 2)} variant {n}") for n in range(100, 300)]
    return (
        rows
        + variants
        + [
            (n, generate_text(30, 3).upper() if n % 2 else generate_text(30, 3))
            for n in range(300, 500)
        ]
    )


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**9, 10**12])
@pytest.mark.parametrize("distance", [0, 4, 7])
def test_fingerprints_within_hamming_distance_share_a_cell(fingerprints, distance):
    rng = random.Random(0)
    masks = cell_masks(fingerprints, distance)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not flipped_bits & mask for mask in masks)


def test_skewed_cells_and_edge_cases_match_brute_force(spark, large_scale_plans):
    rows = make_near_duplicates() + make_edge_case_rows()
    with settings.overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        actual = simhash_groups(
            with_conflicting_columns(make_texts_df(spark, rows)),
            pivots=4,
            stripe_rows=16,
        ).collect()
    assert Counter(map(tuple, actual)) == brute_force.simhash_groups(rows)


def test_dense_cluster_is_mostly_connected_before_full_search_without_losing_edges(
    spark, monkeypatch
):
    # Longer suffixes increase the Hamming distance, giving a dense core, a sparse boundary and isolated variants.
    rows = [
        (
            n,
            f"{generate_text(150, 2)} {generate_text(2 + n % 6 if n % 10 else 25, n + 10)}",
        )
        for n in range(1500)
    ]
    connected_fractions = []

    def search_tiles_spy(members, *args):
        if "clique" in members.columns:
            connected_fractions.append(
                members.selectExpr("count(clique) / count(*)").first()[0]
            )
        return tiles.search_tiles(members, *args)

    monkeypatch.setattr(simhash, "search_tiles", search_tiles_spy)
    actual = simhash_groups(make_texts_df(spark, rows), stripe_rows=16).collect()
    assert Counter(map(tuple, actual)) == brute_force.simhash_groups(rows)
    assert (
        len({row.component_id for row in actual}) > 20 and connected_fractions[0] > 0.5
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (7, generate_text(500, 5)),
        (5, generate_text(500, 5).upper()),
        (None, generate_text(500, 5)),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, 998, 999, 999, 1000, *range(1003, 1007), None]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_texts_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, small_data):
    rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_texts(spark, small_data).collect()
    assert Counter(map(tuple, actual)) == brute_force.simhash_groups(rows)
