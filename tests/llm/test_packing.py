import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    count_shuffled_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_documents,
)
from tillwatch.llm.tokenizing import encoder, get_tokenizer_path
from tillwatch.settings import BROADCAST_BYTES_KEY, overridden


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces += [
            (doc_id, i, len(ids), ids[i : i + capacity].tobytes())
            for i in range(0, len(ids), capacity)
        ]
    return pieces


def get_sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that sequence ids are consecutive and pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(histogram, capacity):
    combinations = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    solution = solve_subset_sum(histogram, capacity)
    assert solution <= Counter(histogram)
    assert sum(solution.elements()) == max(
        total for total in map(sum, combinations) if total <= capacity
    )


def test_finds_exact_fits_missed_by_first_fit_decreasing():
    patterns = [
        (sorted(pattern.elements()), n)
        for pattern, n in minimum_slack_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    ]
    assert patterns == [([2, 3, 5], 1), ([2, 4, 4], 1)]


def test_billions_of_pieces_need_few_patterns():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 1025)}
    patterns = list(minimum_slack_patterns(histogram, 1024))
    packed_counts = Counter()
    for pattern, n_sequences in patterns:
        assert sum(pattern.elements()) <= 1024
        packed_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 2048


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    fragments = [
        *"ab Z9'.\n\t\r\x00\x1c\x85\xa0é中😀",
        "'s",
        "  ",
        " the",
        "<|endoftext|>",
    ]
    for text in [
        *("".join(rng.choices(fragments, k=12)) for _ in range(1000)),
        "a" + " " * 30_000,
        "ab" * 20_000,
    ]:
        assert (
            encoder(tokenizer_json)(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, path, either_plan):
    rows = (
        make_edge_case_rows()
        + [(n, generate_text(n % 40, n)) for n in range(200)]
        + [(n, "same length") for n in range(200, 400)]
    )
    packed_df = pack_documents(
        with_conflicting_columns(make_texts_df(spark, rows)),
        path,
        capacity=64,
        pool_ids=64 * 50,
    )
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    )
    assert actual == Counter(expected_pieces(rows, path, 64))
    assert max(get_sequence_lengths(pieces)) == 64

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, capacity=64, pad_id=7).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.piece_lengths) :].tolist() == [
            7
        ] * (64 - sum(row.piece_lengths))


def test_leftover_pieces_are_packed_across_pools(spark, path):
    rows = [(n, " a" * (39 if n < 60 else 23)) for n in range(120)]
    assert (
        get_sequence_lengths(
            pack_documents(
                make_texts_df(spark, rows), path, capacity=64, pool_ids=64 * 5
            ).collect()
        )
        == [64] * 60
    )


def test_few_pieces_are_shuffled_when_counts_exceed_broadcast_threshold(spark, path):
    rows = [(n, " a" * (n * 7 % 150)) for n in range(3000)]
    with overridden(
        spark,
        {BROADCAST_BYTES_KEY: "120", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        packed_df = pack_documents(
            make_texts_df(spark, rows), path, capacity=64, pool_ids=64 * 400
        )
        pieces = packed_df.collect()
    assert 0 < count_shuffled_rows(packed_df, "ids") < 0.05 * len(pieces)
    assert np.mean(get_sequence_lengths(pieces)) > 0.99 * 64


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(make_texts_df(spark, []), path).collect() == []


def test_sample_corpus_packs_with_little_padding(spark, small_data, path):
    pieces = queries.packed_pieces(spark, small_data).collect()
    rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(rows, path, 1024)
    ]
    assert sorted(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    ) == sorted(expected)
    assert (
        max(get_sequence_lengths(pieces)) == 1024
        and np.mean(get_sequence_lengths(pieces)) > 0.99 * 1024
    )
