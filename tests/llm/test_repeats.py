import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tillwatch.llm import queries, repeats
from tillwatch.llm.repeats import with_repeats_removed
from tillwatch.llm.suffix_sort import common_prefix_lengths, sort_suffixes


def assert_matches_brute_force(spark, rows, window: int, **options) -> list:
    actual = with_repeats_removed(
        with_conflicting_columns(make_texts_df(spark, rows)), window, **options
    ).collect()
    assert len(actual) == len(rows) and all(row.doc == "own" for row in actual)
    expected = brute_force.remove_repeats([row.text for row in actual], window)
    assert [
        (row.kept_bytes, list(map(tuple, row.removed))) for row in actual
    ] == expected
    return actual


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(b"\x00\x01aab\xff"), min_size=8),
    st.integers(1, 8),
    st.data(),
)
def test_induced_sort_matches_naive_suffix_sort(byte_values, depth, data):
    text = bytes(byte_values)
    starts = sorted(data.draw(st.sets(st.integers(0, len(text) - depth), min_size=1)))
    order = sort_suffixes(text, np.array(starts), depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == starts and prefixes == sorted(prefixes)
    assert common_prefix_lengths(text, order, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_repeat_must_span_full_window_within_one_document(spark):
    too_short = generate_text(200, 1)[:399]
    exact = generate_text(200, 2)[:400]
    split_passage = generate_text(200, 3)[:600]
    rows = [f"1{too_short}2", f"3{too_short}4", f"5{exact}6", f"é{exact}"]
    rows += [
        split_passage,
        split_passage[:300],
        split_passage[300:],
        "z" * 400,
        "y" * 401,
    ]
    actual = assert_matches_brute_force(
        spark, [*enumerate(rows), *make_edge_case_rows()], 400
    )
    removed = {
        row.doc_id: row.removed for row in actual if row.removed and row.doc_id < 100
    }
    assert removed == {2: [(1, 401)], 3: [(2, 402)], 8: [(0, 401)]}


def test_handles_frequent_passages_duplicates_and_periodic_text(
    spark, large_scale_plans
):
    passage = generate_text(130, 0)
    rows = [
        f"{generate_text(n, n)} {passage[n % 7 :]} {generate_text(90 - n, -n)}"
        for n in range(90)
    ] + [generate_text(150, 1)] * 60
    rows += [
        "ab " * 50_000,
        "z" * 3000 + "a",
        generate_text(13_000, 7) + passage + generate_text(13_000, 8),
    ]
    assert_matches_brute_force(spark, list(enumerate(rows)), 400, group_segments=4)


def count_joined_runs(docs) -> int:
    """Count the window runs joined to an anchor across all passes, and check the output against brute force."""
    original_join, counts = repeats.salted_join, []

    def salted_join_spy(*args):
        joined = original_join(*args)
        counts.append(joined.count())
        return joined

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repeats, "salted_join", salted_join_spy)
        actual = with_repeats_removed(docs, 400, group_segments=4).collect()
    expected = brute_force.remove_repeats([row.text for row in actual], 400)
    assert [
        (row.kept_bytes, list(map(tuple, row.removed))) for row in actual
    ] == expected
    assert len(actual) == docs.count()
    return sum(counts)


def test_join_size_for_duplicates_is_independent_of_partitioning(spark):
    passage = generate_text(150, 1)
    rows = [(n if n % 2 else None, passage) for n in range(24)] + [
        (100, f"<{passage[100:520]}>")
    ]
    docs = make_texts_df(spark, rows)
    assert (
        count_joined_runs(docs.repartition(12))
        == count_joined_runs(docs.coalesce(1))
        < 3 * len(passage)
    )


def test_frequent_periodic_text_is_not_joined_byte_by_byte(spark):
    rows = [
        (
            n,
            f"{generate_text(20, n)} {'to and fro ' * (60 + n)}{generate_text(20, 100 + n)}",
        )
        for n in range(20)
    ]
    assert count_joined_runs(make_texts_df(spark, rows)) < 100 * len(rows)


@pytest.mark.parametrize("window", [1, 13])
def test_random_texts_over_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    assert_matches_brute_force(
        spark,
        [
            (n, "".join(rng.choices("aé", k=rng.randrange(40))) + chr(40 + n))
            for n in range(30)
        ],
        window,
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)


def test_sample_corpus_matches_brute_force(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents").collect()
    expected = {}
    for doc, (kept_bytes, ranges) in zip(
        docs, brute_force.remove_repeats([doc.text for doc in docs], 400), strict=True
    ):
        size = len(doc.text.encode())
        expected[doc.doc_id] = (
            size,
            size - len(kept_bytes),
            len(ranges),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert {
        row.doc_id: row[1:5]
        for row in queries.repeated_passages(spark, small_data).collect()
    } == expected
