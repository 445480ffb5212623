"""Classify text quality using two heuristic rules and boosted trees trained on document-level statistics."""

import string
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.boosted_trees import Forest, fit_forest
from tillwatch.llm.frames import bounded_sample, uniform_draw
from tillwatch.llm.tasks import Columns, with_text_columns
from tillwatch.workspace import materialize

_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if chr(byte) not in string.whitespace and byte >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_distinct_words",
)

# Model features as (numerator, denominator) statistics. A denominator of None uses the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}

# Monotonic constraints: regardless of the labels, a higher value never raises (-1) or never lowers (1) the score.
MONOTONE = {
    "symbol_share": -1,
    "capital_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
    "distinct_word_share": 1,
}

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    monotone: Mapping[str, int] = MONOTONE,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Forest:
    """Train a quality classifier on a seeded sample of at most ``sample_rows`` labelled documents.

    ``labels`` maps ids to a ``label`` of 1 (good) or 0 (bad). Other values, null ids, unmatched ids and ids with
    conflicting labels are ignored, and duplicate rows count once. A model trained without both classes rejects nothing.
    """
    if unknown := monotone.keys() - FEATURES.keys():
        raise ValueError(f"No such features: {sorted(unknown)}")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    valid_labels = (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).try_cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = bounded_sample(
        materialize(valid_labels), sample_rows, uniform_draw(seed, "id")
    )
    statistics_df = (
        with_statistics(texts.join(F.broadcast(sampled_labels), "id"))
        .drop("text")
        .distinct()
    )
    examples = (
        statistics_df.orderBy("id", *STATISTICS)
        .limit(sample_rows)
        .select("label", *STATISTICS)
        .collect()
    )
    is_good, *statistics = (
        np.array(list(map(tuple, examples)), float).reshape(-1, 1 + len(STATISTICS)).T
    )
    constraints = [monotone.get(name, 0) for name in FEATURES]
    return fit_forest(
        _build_features(statistics),
        is_good == 1,
        constraints,
        num_trees,
        max_depth,
        learning_rate,
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the :data:`STATISTICS` columns for each document; all are 0 for null text. Words split on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs more than once
    in the text, and ``n_stutters`` counts words identical to the preceding word.
    """
    return with_text_columns(docs, text, _compute_statistics, _STATISTICS_SCHEMA)


def with_quality(
    docs: DataFrame,
    model: Forest,
    min_score: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Score each row independently, in one pass with no shuffle. Adds the columns of :func:`with_statistics` and:

    - ``quality_score``: the predicted probability that the text is good.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated words. Null text fails.
    - ``kept``: the text passes the base rules and scores at least ``min_score``.
    """
    scored = with_text_columns(
        docs,
        text,
        partial(_score_texts, model),
        f"{_STATISTICS_SCHEMA}, quality_score double",
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("quality_score") >= min_score)}
    )


def _score_texts(model: Forest, texts: list[bytes]) -> Columns:
    statistics = _compute_statistics(texts)
    return *statistics, model.probability(_build_features(statistics))


def _build_features(statistics: Columns) -> np.ndarray:
    by_name = dict(zip(STATISTICS, statistics, strict=True))
    return np.column_stack(
        [
            by_name[num] / np.maximum(by_name.get(denom, 1), 1)
            for num, denom in FEATURES.values()
        ]
    )


def _compute_statistics(texts: list[bytes]) -> Columns:
    def count_per_doc(doc_idx: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, minlength=len(texts))

    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }

    strings = pa.array(texts, pa.large_binary()).view(pa.large_string())
    doc_idx, lines = _factorize_parts(pc.split_pattern(strings, "\n"))
    counts["n_lines"], counts["n_dup_lines"] = count_per_doc(doc_idx), count_per_doc(
        doc_idx[~_is_first_occurrence(lines)]
    )

    doc_idx, words = _factorize_parts(pc.ascii_split_whitespace(strings))
    counts["n_words"], counts["n_distinct_words"] = count_per_doc(
        doc_idx
    ), count_per_doc(doc_idx[_is_first_occurrence(words)])
    counts["n_stutters"] = count_per_doc(doc_idx[1:][words[1:] == words[:-1]])
    # Documents never share word codes, so a trigram that crosses a document boundary occurs only once.
    trigrams = _factorize(
        _factorize(words[:-2] * len(words) + words[1:-1]) * len(words) + words[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_covered = np.zeros(len(words), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    counts["n_repeat_words"] = count_per_doc(doc_idx[is_covered])
    return [counts[name] for name in STATISTICS]


def _factorize_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank part's document index and an integer code unique to its (document, value) pair."""
    values = parts.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(values), 0), pc.ascii_is_space(values)
    )
    doc_idx = pc.list_parent_indices(parts).filter(is_non_blank).to_numpy()
    return doc_idx, _factorize(
        _factorize(values.filter(is_non_blank)) * len(parts) + doc_idx
    )


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
