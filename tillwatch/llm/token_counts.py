"""Linear-time WordPiece token counts without materializing the tokens (based on Song et al., 2021, "Fast WordPiece").

Greedy longest-match-first tokenization rescans a word after every piece. Here the vocabulary is a trie in which each
node stores how to handle a mismatch: the number of pieces to pop from the bytes read so far, and a failure link to the
node for the remaining bytes. Resolving the failure links in advance gives an automaton with one transition per byte.
"""

from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from tillwatch.llm.tasks import Columns, with_text_columns

CONTINUATION = "##"

_UNMATCHED, _WORD_START, _WITHIN_WORD = range(3)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

# Processing is vectorized across words for this many bytes. The few longer words are finished individually.
_LOCKSTEP_BYTES = 48


def load_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary from a text file with one piece per line or from a SentencePiece ``.model``.

    SentencePiece pieces that begin with the whitespace marker start a word, and the rest are continuations. Single
    characters get both forms, as is usual in WordPiece vocabularies.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = set()
    for piece in map(model.id_to_piece, ids):
        subword = piece.removeprefix("▁")
        if subword and "▁" not in subword:
            forms = (subword, CONTINUATION + subword)
            pieces.update(forms if len(subword) == 1 else [forms[subword == piece]])
    return sorted(pieces)


class PieceCounter:
    """A token-counting automaton for a vocabulary whose continuation pieces are prefixed with ``##``.

    A word that itself begins with ``##`` is matched literally, starting from the word-initial pieces.
    """

    def __init__(self, vocabulary: Iterable[str]):
        pieces = {
            (
                _WITHIN_WORD if piece.startswith(CONTINUATION) else _WORD_START,
                piece.removeprefix(CONTINUATION).encode(),
            )
            for piece in vocabulary
        }
        prefixes = {
            (root, piece[:size])
            for root, piece in pieces
            for size in range(1, len(piece) + 1)
        }
        node_by_prefix = {
            (root, b""): root for root in (_UNMATCHED, _WORD_START, _WITHIN_WORD)
        }
        children, edges = {}, []
        failure_links = [_UNMATCHED] * 3
        pop_counts = [0] * 3
        # Process shorter prefixes first, because a failure link always points to a shorter prefix.
        for root, prefix in sorted(prefixes, key=lambda entry: (len(entry[1]), entry)):
            parent = node_by_prefix[root, prefix[:-1]]
            byte = prefix[-1]
            if (root, prefix) in pieces:
                link, count = _WITHIN_WORD, 1
            else:
                link = failure_links[parent]
                count = pop_counts[parent]
                while link != _UNMATCHED and (link, byte) not in children:
                    link, count = failure_links[link], count + pop_counts[link]
                link = children.get((link, byte), _UNMATCHED)
            node_by_prefix[root, prefix] = children[parent, byte] = len(failure_links)
            edges.append((len(prefix), parent, byte, len(failure_links)))
            failure_links.append(link)
            pop_counts.append(count)

        self._edges = np.array(edges, np.int32).reshape(-1, 4)
        self._fallback = np.array(failure_links, np.int32)
        self._popped = np.array(pop_counts, np.int32)

    @cached_property
    def _automaton(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The byte-to-column lookup, plus tables of transitions and emitted piece counts indexed by node and column.

        The last column is the end-of-word symbol. The tables are far larger than the trie, so each task builds its own.
        """
        depths, parents, edge_bytes, children = self._edges.T
        alphabet = np.unique(edge_bytes)
        column_by_byte = np.zeros(256, np.uint8)
        column_by_byte[alphabet] = np.arange(1, len(alphabet) + 1)
        transitions = np.full(
            (len(self._fallback), len(alphabet) + 2), _UNMATCHED, np.int32
        )
        emit_counts = np.zeros(
            transitions.shape, np.min_scalar_type(depths.max(initial=0))
        )
        transitions[_WITHIN_WORD, -1] = _WORD_START
        for depth in np.unique(depths):
            at_depth = depths == depth
            nodes = children[at_depth]
            indices = (parents[at_depth], column_by_byte[edge_bytes[at_depth]])
            transitions[indices], emit_counts[indices] = nodes, 0
            transitions[nodes] = transitions[self._fallback[nodes]]
            emit_counts[nodes] = (
                emit_counts[self._fallback[nodes]] + self._popped[nodes, None]
            )
        return column_by_byte, transitions, emit_counts

    def count(self, texts: list[bytes]) -> Columns:
        """Return the word, token and unknown-word counts for each UTF-8 text."""
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        starts, ends = (np.flatnonzero(np.diff(_IS_SPACE[data])) + 1).reshape(-1, 2).T
        text_indices = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), starts
        )
        piece_counts = self._pieces_of_words(data, starts, ends)
        totals = (
            np.bincount(text_indices, weights, len(texts))
            for weights in (None, np.maximum(piece_counts, 1), piece_counts == 0)
        )
        return [total.astype(np.int64) for total in totals]

    def _pieces_of_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if the word cannot be fully tokenized."""
        column_by_byte, transitions, emit_counts = self._automaton
        symbols = column_by_byte[data]
        num_columns = transitions.shape[1]
        capped_lengths = np.minimum(ends - starts, _LOCKSTEP_BYTES + 1).astype(np.uint8)
        order = np.argsort(capped_lengths, kind="stable")
        starts, ends = starts[order], ends[order]
        finished_counts = np.searchsorted(
            capped_lengths[order], np.arange(_LOCKSTEP_BYTES + 1), "right"
        )

        nodes = np.full(len(order), _WORD_START)
        piece_counts = np.zeros(len(order), np.int64)
        for offset, first_active in enumerate(finished_counts[:-1]):
            flat_indices = (
                nodes[first_active:] * num_columns
                + symbols[starts[first_active:] + offset]
            )
            piece_counts[first_active:] += emit_counts.take(flat_indices)
            nodes[first_active:] = transitions.take(flat_indices)
        transitions_view = memoryview(transitions)
        emit_counts_view = memoryview(emit_counts)
        for word_index in range(finished_counts[-1], len(order)):
            node, tail_count = int(nodes[word_index]), 0
            for symbol in symbols[
                starts[word_index] + _LOCKSTEP_BYTES : ends[word_index]
            ].tobytes():
                node, tail_count = (
                    transitions_view[node, symbol],
                    tail_count + emit_counts_view[node, symbol],
                )
            nodes[word_index], piece_counts[word_index] = (
                node,
                piece_counts[word_index] + tail_count,
            )

        result = np.empty_like(piece_counts)
        result[order] = np.where(
            transitions[nodes, -1] == _UNMATCHED,
            0,
            piece_counts + emit_counts[nodes, -1],
        )
        return result


def with_token_counts(
    docs: DataFrame, vocabulary: Iterable[str], text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, in one pass with no shuffle.

    Words are delimited by ASCII whitespace and may be any length. Each is tokenized left to right, longest match first.
    A word that cannot be tokenized counts as one unknown token. All three counts are 0 for null, empty or blank text.
    """
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_text_columns(docs, text, PieceCounter(vocabulary).count, schema)
