"""Word-level language identification with support for code-switched text."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm import chain_crf
from tillwatch.llm.chain_crf import LanguageModel, TokenizedWords
from tillwatch.llm.frames import uniform_draw
from tillwatch.llm.tasks import Columns, with_text_columns
from tillwatch.scaling.joins import skew_join
from tillwatch.workspace import materialize

UNDETERMINED = "und"

# Limit on characters times languages scored per batch. Longer texts are split into consecutive chains.
_MAX_SCORES_PER_BATCH = 1 << 21

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_rows: int = 2000,
    passage_chars: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a word-level model on documents that each have a single language label.

    The model is fitted on a seeded sample of at most ``sample_rows`` distinct passages, stratified evenly by
    language so that rare languages are represented. A passage is up to ``passage_chars`` characters from a random
    offset in its document. Rows with a null language, null text or no letters are ignored; if no rows remain, the
    model has no languages.
    """
    docs_df = labelled_df.select(
        F.col(lang).cast("string").alias("lang"),
        F.col(text).cast("string").alias("text"),
    )
    docs_df = docs_df.dropna().withColumn("draw", uniform_draw(seed, "text"))
    language_counts_df = materialize(
        docs_df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    rows_per_language = sample_rows / max(language_counts_df.count(), 1)

    offset = uniform_draw(seed + 1, "text") * F.greatest(
        F.length("text") - passage_chars, F.lit(0)
    )
    passage = F.substring("text", offset.cast("int") + 1, passage_chars).cast("binary")
    passages_df = (
        skew_join(docs_df, language_counts_df, ["lang"], "inner")
        .filter(F.col("draw") * F.col("texts") < 2 * rows_per_language)
        .select("lang", "draw", passage.alias("passage"))
        .distinct()
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .orderBy("turn", "lang")
        .limit(sample_rows)
    )
    return chain_crf.fit(
        [
            (row.lang, row.passage.decode(errors="replace"))
            for row in passages_df.collect()
        ],
        seed,
    )


def with_language(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of every word using forward-backward, in one pass with no shuffle. Adds:

    - ``lang_pred``: the language with the highest expected letter count, with ties broken alphabetically.
    - ``score``: the expected fraction of letters in that language, from 0 to 1.
    - ``lang_spans``: runs of words in the same language, as end-exclusive code point ranges.

    Text that is null or has no letters gets ``und``, score 0 and no spans, as does all text if the model has no
    languages. Duplicate rows are each labelled.
    """
    chain_chars = _MAX_SCORES_PER_BATCH // max(len(model.languages), 4)
    return with_text_columns(
        docs_df,
        text,
        partial(_predict_languages, model, chain_chars),
        _PREDICTION_SCHEMA,
        slab_bytes=chain_chars,
    )


def _predict_languages(
    model: LanguageModel, chain_chars: int, texts: list[bytes]
) -> Columns:
    decoded = [text.decode(errors="replace") for text in texts]
    letter_counts = np.zeros((len(texts), len(model.languages)))
    spans = [[] for _ in texts]
    for offset in range(0, max(map(len, decoded)), chain_chars):
        words = TokenizedWords(
            [text[offset : offset + chain_chars] for text in decoded]
        )
        if not len(words.text) or not model.languages:
            continue
        is_chain_start = np.diff(words.text, prepend=-1) != 0
        marginals, _ = model.infer(words, is_chain_start)
        letter_counts += np.column_stack(
            [
                np.bincount(words.text, row * words.length, len(texts))
                for row in marginals
            ]
        )

        labels = marginals.argmax(axis=0)
        first_word_idx = np.flatnonzero(
            is_chain_start | (np.diff(labels, prepend=-1) != 0)
        )
        ends = (words.start + words.length)[
            np.append(first_word_idx[1:], len(labels)) - 1
        ]
        runs = np.column_stack(
            [
                words.text[first_word_idx],
                offset + words.start[first_word_idx],
                offset + ends,
                labels[first_word_idx],
            ]
        )
        for text_idx, start, end, label in runs.tolist():
            if spans[text_idx] and spans[text_idx][-1][-1] == model.languages[label]:
                start, _, _ = spans[text_idx].pop()
            spans[text_idx].append((start, end, model.languages[label]))

    fractions = np.round(
        letter_counts / np.maximum(letter_counts.sum(axis=1, keepdims=True), 0.5), 6
    )
    predictions = [
        model.languages[row.argmax()] if row.any() else UNDETERMINED
        for row in fractions
    ]
    return predictions, fractions.max(axis=1, initial=0), spans
