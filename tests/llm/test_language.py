from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tillwatch.llm import chain_crf, queries
from tillwatch.llm.language import fit_language_model, with_language


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(60, n, lang), lang, "web")
        for lang in SYLLABLES
        for n in range(2 if lang == "cc" else 200)
    ]
    invalid_rows = [
        (None, None, "dd", None),
        (0, "123", "ee", None),
        (0, generate_text(50, 0), None, None),
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows + invalid_rows)),
        sample_rows=60,
    )


def test_forward_backward_matches_brute_force_enumeration(monkeypatch):
    monkeypatch.setattr(chain_crf, "_BLOCK_WORDS", 2)
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 7))
    transitions = 3 * rng.normal(size=(3, 3))
    start_mask = np.array([True, False, False, False, False, True, False])
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:], strict=True)
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(7)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(7)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    actual = chain_crf.forward_backward(scores, transitions, start_mask)
    assert actual[0] == pytest.approx(marginals / marginals[:, 0].sum())
    assert actual[1] == pytest.approx(transition_counts / marginals[:, 0].sum())


def test_model_learns_rare_languages_and_prefers_self_transitions(model):
    assert model.languages == ("aa", "bb", "cc")
    assert list(model.transitions.argmax(axis=1)) == [0, 1, 2]


def test_code_switched_text_is_labelled_span_by_span(spark, model):
    segments = [
        ("bb", "Ölberg einkeit straung"),
        ("aa", generate_text(40, 999).rstrip(",.")),
        ("cc", "проция же стваны"),
    ]
    text = " 😀 ".join(segment for _, segment in segments)
    row = with_language(make_texts_df(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert row.lang_pred == "aa"
    assert row.score == pytest.approx(
        sum(map(str.isalpha, segments[1][1])) / sum(map(str.isalpha, text)), abs=0.03
    )


def test_labels_every_edge_case_row(spark, model):
    predictions = with_language(
        with_conflicting_columns(make_texts_df(spark, make_edge_case_rows())), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        assert row.key == row["odd.name"] == "own" and 0 <= row.score <= 1
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
        else:
            assert row.lang_pred in (["aa"] if len(row.text) > 100 else model.languages)


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(30_000, 1, "aa") + " " + generate_text(60_000, 2, "bb")
    row = with_language(make_texts_df(spark, [(1, text)]), model).first()
    assert row.lang_pred == "bb" and [span.lang for span in row.lang_spans] == [
        "aa",
        "bb",
    ]
    assert row.lang_spans[-1].end == len(text.rstrip(",."))


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert (
        with_language(make_texts_df(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert with_language(make_texts_df(spark, []), empty_model).collect() == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_data, tmp_path
):
    docs = queries.read_table(spark, small_data, "documents")
    masked_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leaked', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and "leaked" not in set(
        predictions.lang_pred
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
