from collections import Counter
from itertools import cycle

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.mixing import named_weights, explode_copies, with_mix


def assert_standard_mix(rows) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row, count in Counter(rows).items():
        assert row.copies in (0, 1, 2)
        sizes[row.source] += row.size * count
        sampled_sizes[row.source] += row.size * count * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size * count)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.mix_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), 1.5, 2
    )
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    counts = {"tiny": 10, "small": 100, "large": 490, "unnamed": 400}
    rows = [
        (n, "word", "aa", source)
        for source, count in counts.items()
        for n in range(count)
    ]
    mixed_df = with_mix(
        make_documents_df(spark, rows),
        named_weights({"tiny": 8, "small": 1, "large": 1}),
        max_epochs=3,
    )
    sampled_counts = dict(explode_copies(mixed_df).groupBy("source").count().collect())
    assert sampled_counts == {"tiny": 30, "small": 300, "large": 670}
    assert not uses_python_udf(mixed_df)


def test_oversized_budget_samples_every_source_up_to_its_cap(spark):
    docs = make_documents_df(spark, [(1, "a b", "aa", "one"), (2, "c", "aa", None)])
    mixed_df = with_mix(
        docs,
        named_weights({"one": 1, None: 9}),
        budget_share=10,
        max_epochs=2,
        size="n_chars",
    )
    assert sorted(mixed_df.select("target", "copies").collect()) == [(2, 2), (6, 2)]


def test_mix_of_edge_cases_and_many_sources_is_independent_of_partitioning(
    spark, large_scale_plans
):
    sources = cycle([None, "hot", "", "hot", "Z", "é", "hot", "😀", "￿", "-"])
    rows = [(n, generate_text(n % 50, n), "aa", next(sources)) for n in range(900)]
    rows += [(n, generate_text(n, n), "aa", f"site{n}") for n in range(60)] + [
        (*row, None, "odd") for row in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = queries.with_standard_mix(docs).collect()
    assert len(actual) == len(rows)
    assert all(
        row.size == len(brute_force.split_words(row.text)) and row.draw == "own"
        for row in actual
    )
    assert_standard_mix(actual)
    assert Counter(queries.with_standard_mix(docs.repartition(5)).collect()) == Counter(
        actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    mixed_df = queries.with_standard_mix(make_documents_df(spark, rows))
    assert mixed_df.select("size", "source_size", "target", "copies").collect() == [
        (0, 0, 0, 0)
    ] * len(rows)


def test_sample_corpus_meets_mix_targets(spark, small_data):
    rows = queries.source_mix(spark, small_data).collect()
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_standard_mix(rows)
