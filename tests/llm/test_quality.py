import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.boosted_trees import fit_forest
from tillwatch.llm.quality import fit_quality_model, with_quality
from tillwatch.scaling.small import create_local_df


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(
        features[:3000], labels[:3000], [0, 0, 0], trees=30, depth=3, learning_rate=0.3
    )
    assert ((forest.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.98


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.uniform(size=(3000, 3))
    labels = features[:, 0] - features[:, 1] + np.sin(14 * features).sum(axis=1) / 3 > 0
    forest = fit_forest(
        features, labels, [1, -1, 0], trees=40, depth=4, learning_rate=0.3
    )
    for row in features[:50]:
        sweeps = [
            np.where(np.arange(3) == i, np.linspace(0, 1, 200)[:, None], row)
            for i in range(3)
        ]
        increasing, decreasing, unconstrained = (
            np.diff(forest.probability(sweep)) for sweep in sweeps
        )
        assert (
            increasing.min() >= -1e-12
            and decreasing.max() <= 1e-12
            and unconstrained.min() < 0 < unconstrained.max()
        )


def test_statistics_and_base_rules_on_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é#",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "<|>",
        "a b a\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(400)
    ] + make_edge_case_rows()
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows += [(-1 - n, " ".join(words)) for n, words in enumerate(boundary_cases)]

    docs = with_conflicting_columns(make_texts_df(spark, rows))
    noisy_labels_df = make_labels_df(
        spark, [(1, 1), (2, 0), (2, 1), (3, None), (None, 0), (4, 7), (12345, 0)]
    )
    actual = with_quality(
        docs, fit_quality_model(docs, with_conflicting_columns(noisy_labels_df))
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert brute_force.base_statistics(row.text).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed) and row.quality_score == 0.5
    assert [row.base_failed for row in actual[-4:]] == [True, False, False, True]


def test_model_rejects_low_quality_text_that_passes_base_rules(spark):
    # The uppercase texts are deliberately corrupted to serve as low-quality examples.
    rows = [
        (
            n,
            (
                generate_text(80 + n, n)
                if n % 3
                else generate_text(80 + n, n).upper().replace(" ", "!! ")
            ),
        )
        for n in range(150)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(120)])
    model = fit_quality_model(make_texts_df(spark, rows), labels_df, sample_rows=90)
    assert all(
        row.kept == (row.doc_id % 3 > 0)
        for row in with_quality(make_texts_df(spark, rows), model).collect()
    )


def test_handles_empty_input_and_rejects_unknown_features(spark):
    assert (
        with_quality(
            make_texts_df(spark, []),
            fit_quality_model(make_texts_df(spark, []), make_labels_df(spark, [])),
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="No such features"):
        fit_quality_model(
            make_texts_df(spark, []), make_labels_df(spark, []), monotone={"colour": 1}
        )


def test_classifies_held_out_sample_documents_accurately(spark, small_data, tmp_path):
    labels_df = queries.read_table(spark, small_data, "labels")
    queries.read_table(spark, small_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.where("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    predictions = (
        queries.document_quality(spark, str(tmp_path))
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert (predictions.kept == (predictions.quality == 1))[
        ~predictions.base_failed
    ].mean() > 0.97
