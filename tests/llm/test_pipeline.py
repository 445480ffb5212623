from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.workspace import stage_as_parquet


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(100, n, lang), lang, f"site{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    multilingual_text = " ".join(
        generate_text(200, 0, lang)[:600] for lang in SYLLABLES
    )
    dirty_rows = [
        (100, None, "aa", "site0"),
        (101, "12 34", None, None),
        (102, multilingual_text, None, "site0"),
    ]
    dirty_rows += [
        (103, clean_rows[0][1].upper(), "aa", "site1"),
        clean_rows[1],
        (104, generate_text(100, 104, "bb"), None, "site0"),
    ]
    # This is a fake password used only for testing.
    dirty_rows += [
        (105, f"{generate_text(100, 105)} password: made-up-42", "aa", "site0")
    ]

    docs = with_conflicting_columns(make_documents_df(spark, clean_rows + dirty_rows))
    outputs = []
    for stage_name, apply_stage in corpus_pipeline.STAGES:
        docs = stage_as_parquet(apply_stage(spark, docs, str(tmp_path)), stage_name)
        assert (
            stage_name == "packing"
            or docs.dtypes == make_documents_df(spark, []).dtypes
        )
        outputs.append(sorted(docs.collect()))

    filtered, deduplicated, redacted, mixed, pieces = outputs
    assert [row.doc_id for row in filtered] == sorted(
        [*range(60), 1, 103, 104, 105]
    ) and filtered[-2].lang == "bb"
    assert [row.doc_id for row in deduplicated] == [*range(60), 104, 105]
    assert [row[:4] for row in redacted[:60]] == clean_rows
    assert redacted[-1].text == f"{generate_text(100, 105)} [REDACTED]" and redacted[
        -1
    ].n_chars == len(redacted[-1].text)
    assert set(mixed) <= set(redacted) and len(mixed) == pytest.approx(
        1.5 * len(redacted), abs=2
    )
    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("language_id", 9),
        ("simhash_near_dedup", 9),
        ("secret_scan", 14),
        ("source_mixing", None),
        ("packing", None),
    ],
)
def test_every_stage_handles_edge_case_rows(spark, tmp_path, name, rows):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(*row, None, None) for row in make_edge_case_rows()])
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    if rows is None:
        assert {row.doc_id for row in actual} == {
            doc_id for doc_id, _ in make_edge_case_rows()
        }
    else:
        assert len(actual) == rows


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
