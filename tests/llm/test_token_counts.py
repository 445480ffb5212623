from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.token_counts import PieceCounter, load_word_pieces, with_token_counts
from tillwatch.llm.tokenizing import get_tokenizer_path

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4)
)


def expected_counts(text: str | None, vocabulary: set[str]) -> tuple[int, int, int]:
    counts = brute_force.greedy_piece_counts(brute_force.split_words(text), vocabulary)
    return len(counts), sum(count or 1 for count in counts), counts.count(None)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(PIECES, max_size=25), st.lists(st.text("aabbéè ", max_size=70), min_size=1)
)
def test_automaton_counts_equal_greedy_longest_match(pieces, lines):
    for vocabulary in (pieces, pieces | {"a", "b", "##a", "##b", "##é"}):
        actual = zip(
            *PieceCounter(vocabulary).count([line.encode() for line in lines]),
            strict=True
        )
        assert list(actual) == [expected_counts(line, vocabulary) for line in lines]


def test_failure_transition_emits_multiple_pieces_without_backtracking(tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "a\nabcdx\n##b\n##c\n##cdy\n##dz\nq\nqr\n##rs\n"
    )
    counter = PieceCounter(load_word_pieces(str(tmp_path / "vocab.txt")))
    _, token_counts, unknown_counts = counter.count(
        [b"abcdz", b"abcdx", b"abcd", b"qrs", b"##b"]
    )
    assert (list(token_counts), list(unknown_counts)) == (
        [4, 1, 1, 1, 1],
        [0, 0, 1, 1, 1],
    )


def test_counts_edge_cases_and_long_words_without_truncation(spark):
    vocabulary = set(
        load_word_pieces(get_tokenizer_path(queries.WORD_PIECE_VOCABULARY))
    )
    rows = [
        *make_edge_case_rows(),
        (1, "international" * 5000),
        (2, "x" * 5000 + "\U0010ffff"),
        (3, "y" * 48 + " " + "y" * 49),
    ]
    actual = with_token_counts(
        with_conflicting_columns(make_texts_df(spark, rows)), vocabulary
    ).collect()
    assert [row[-3:] for row in actual] == [
        expected_counts(text, vocabulary) for _, text in rows
    ]
    assert with_token_counts(make_texts_df(spark, []), ["a"]).collect() == []


def test_sample_corpus_token_counts_match_tokenizers_library(spark, small_data):
    pieces = [
        "[UNK]",
        *load_word_pieces(get_tokenizer_path(queries.WORD_PIECE_VOCABULARY)),
    ]
    tokenizer = Tokenizer(
        models.WordPiece(
            dict(map(reversed, enumerate(pieces))), max_input_chars_per_word=10**6
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    docs = queries.read_table(spark, small_data, "documents").collect()
    actual = dict(
        queries.word_piece_counts(spark, small_data)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert actual == {doc.doc_id: len(tokenizer.encode(doc.text)) for doc in docs}
