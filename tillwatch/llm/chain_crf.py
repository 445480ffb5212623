"""A linear-chain conditional random field (Lafferty et al., 2001) that labels words with their language."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import cycle, islice

import numpy as np

# Cap the weight table at 64 MB, regardless of the number of languages.
_MAX_WEIGHTS = 1 << 24
_MAX_FEATURE_BITS = 18
_AFFIX_LENGTHS = (2, 3, 4)
_LEXICON_MIN_COUNT = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BLOCK_WORDS = 64
_MEAN_RUN_WORDS = 16
_RUNS_PER_STEP = 128
_MIN_STEPS = 60
_FEATURE_RATE, _TRANSITION_RATE = 0.1, 0.3


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its lowercase form, or to 0 if it is not a letter."""
    characters = map(chr, range(0x110000))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def _mix_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + values) * _HASH_MULTIPLIER


class TokenizedWords:
    """The words (runs of letters) in a batch of texts, in order, with their n-gram, affix and whole-word hashes."""

    def __init__(self, texts: Sequence[str]):
        padded = " ".join(["", *texts, " " * max(_AFFIX_LENGTHS)])
        code_points = _lowercase_letter_table()[
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        ]
        starts, ends = (np.flatnonzero(np.diff(code_points != 0)) + 1).reshape(-1, 2).T
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.text = np.searchsorted(text_starts, starts, "right") - 1
        self.start = starts - text_starts[self.text]
        self.length = ends - starts
        self.first_letter = np.cumsum(self.length) - self.length

        ngrams = {1: code_points * _HASH_MULTIPLIER}
        for size in range(2, max(_AFFIX_LENGTHS) + 1):
            ngrams[size] = _mix_hashes(ngrams[size - 1][:-1], code_points[size - 1 :])
        letter_idx = np.flatnonzero(code_points)
        self.grams = [
            ngrams[1][letter_idx],
            _mix_hashes(ngrams[2][letter_idx - 1], 2),
            _mix_hashes(ngrams[3][letter_idx - 1], 3),
        ]
        self.affixes = [
            _mix_hashes(
                ngrams[size][affix_starts] * (self.length >= size), 2 * size + side
            )
            for size in _AFFIX_LENGTHS
            for side, affix_starts in enumerate((starts, np.maximum(ends - size, 0)))
        ]
        positional_hashes = _mix_hashes(
            self.grams[2],
            (letter_idx - np.repeat(starts, self.length)).astype(np.uint32),
        )
        self.spelling = np.add.reduceat(
            _mix_hashes(positional_hashes, 0), self.first_letter, dtype=np.uint32
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hashed feature weights and transition scores for ``languages``, and a lexicon of common words.

    ``lexicon`` holds sorted word hashes. For each word, ``listed_in`` holds a hash of the languages it is common in.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    listed_in: np.ndarray

    def features(
        self, words: TokenizedWords
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the per-letter and per-word features as arrays of row indices into ``weights``."""
        lexicon_idx = np.searchsorted(self.lexicon, words.spelling, "right") - 1
        in_lexicon = self.lexicon[lexicon_idx] == words.spelling
        lexical = [
            _mix_hashes(words.spelling * in_lexicon, 20),
            _mix_hashes(self.listed_in[lexicon_idx] * in_lexicon, 21),
        ]
        shift = 33 - len(self.weights).bit_length()
        return [hashes >> shift for hashes in words.grams], [
            hashes >> shift for hashes in words.affixes + lexical
        ]

    def infer(
        self, words: TokenizedWords, is_chain_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :func:`forward_backward` over the words, starting a new chain wherever ``is_chain_start`` is true."""
        letter_features, word_features = self.features(words)
        scores = np.add.reduceat(
            sum(self.weights.take(ids, axis=0) for ids in letter_features),
            words.first_letter,
        )
        scores += sum(self.weights.take(ids, axis=0) for ids in word_features)
        return forward_backward(
            np.ascontiguousarray(scores.T, float), self.transitions, is_chain_start
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities, with shape (labels, words), and the expected transition counts."""
    emissions = np.exp(scores - scores.max(axis=0))
    transition_potentials = np.exp(transitions)
    forward = _pass_messages(emissions, transition_potentials.T, is_chain_start)
    backward = (
        _pass_messages(
            emissions[:, ::-1], transition_potentials, np.roll(is_chain_start, -1)[::-1]
        )[:, ::-1]
        * emissions
    )
    normalizer = (forward * backward).sum(axis=0)
    alpha = forward * emissions
    pair_weights = (alpha / alpha.sum(axis=0))[:, :-1] @ (
        backward * (~is_chain_start / normalizer)
    )[:, 1:].T
    return forward * backward / normalizer, transition_potentials * pair_weights


def _pass_messages(
    emissions: np.ndarray, transition_potentials: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Compute the message that each word receives from the preceding words in its chain.

    The recurrence is sequential, so it is split into blocks and vectorized across them. Each sweep initializes a block
    with the previous block's outgoing message, until convergence. This takes two or three sweeps at any length.
    """
    num_labels, num_words = emissions.shape
    padding = -num_words % _BLOCK_WORDS
    blocks = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, _BLOCK_WORDS
    )
    step_emissions = np.ascontiguousarray(blocks.transpose(2, 0, 1))
    resets = (
        np.pad(is_chain_start, (0, padding), constant_values=True)
        .reshape(-1, _BLOCK_WORDS)
        .T
    )
    incoming = np.empty_like(step_emissions)
    block_inputs = np.ones(step_emissions.shape[1:])
    for _ in range(step_emissions.shape[2]):
        message = block_inputs
        for step in range(_BLOCK_WORDS):
            incoming[step] = np.where(resets[step], 1, message)
            belief = incoming[step] * step_emissions[step]
            message = transition_potentials @ (belief / belief.sum(axis=0))
        previous_inputs = block_inputs
        block_inputs = np.roll(message, 1, axis=1)
        if np.allclose(previous_inputs, block_inputs, rtol=1e-10, atol=0):
            break
    return incoming.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def fit(passages: Sequence[tuple[str, str]], seed: int) -> LanguageModel:
    """Fit the model to ``(language, text)`` passages by maximizing conditional likelihood with AdaGrad.

    Monolingual passages contain no language switches to learn from, so they are split into short runs of words
    and shuffled. This produces synthetic code-switched text in which every word's label is known.
    """
    passages = [
        (language, text) for language, text in passages if any(map(str.isalpha, text))
    ]
    languages = tuple(sorted({language for language, _ in passages}))
    examples = _make_code_switched_chains(
        passages, languages, np.random.default_rng(seed)
    )
    bits = min(
        _MAX_FEATURE_BITS, (_MAX_WEIGHTS // max(len(languages), 1)).bit_length() - 1
    )
    weights = np.zeros((1 << bits, len(languages)), np.float32)
    transitions = np.zeros((len(languages),) * 2)
    model = LanguageModel(
        languages, weights, transitions, *_build_lexicon(examples, len(languages))
    )

    weight_accumulator = np.full_like(weights, 1e-2)
    transition_accumulator = np.ones_like(transitions)
    for words, labels in islice(cycle(examples), max(len(examples), _MIN_STEPS)):
        marginals, expected_transitions = model.infer(
            words, np.arange(len(labels)) == 0
        )
        one_hot = np.eye(len(languages))[labels]
        errors = one_hot - marginals.T
        letter_features, word_features = model.features(words)
        feature_ids, inverse = np.unique(
            np.concatenate(letter_features + word_features), return_inverse=True
        )
        feature_errors = np.concatenate(
            [errors.repeat(words.length, axis=0)] * len(letter_features)
            + [errors] * len(word_features)
        )
        gradient = np.column_stack(
            [np.bincount(inverse, label_errors) for label_errors in feature_errors.T]
        )
        weight_accumulator[feature_ids] += gradient**2
        weights[feature_ids] += (
            _FEATURE_RATE * gradient / np.sqrt(weight_accumulator[feature_ids])
        )

        gradient = one_hot[:-1].T @ one_hot[1:] - expected_transitions
        transition_accumulator += gradient**2
        transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_accumulator)
    return model


def _make_code_switched_chains(
    passages: Sequence[tuple[str, str]],
    languages: Sequence[str],
    rng: np.random.Generator,
) -> list[tuple[TokenizedWords, np.ndarray]]:
    """Build ``(words, labels)`` training chains from shuffled runs of words."""
    runs = []
    for language, text in passages:
        tokens = text.split()
        while tokens:
            run_length = rng.geometric(1 / _MEAN_RUN_WORDS)
            runs.append((languages.index(language), " ".join(tokens[:run_length])))
            tokens = tokens[run_length:]
    rng.shuffle(runs)
    examples = []
    for start in range(0, len(runs), _RUNS_PER_STEP):
        labels, texts = zip(*runs[start : start + _RUNS_PER_STEP], strict=True)
        words = TokenizedWords(texts)
        if len(words.text):
            examples.append((words, np.array(labels)[words.text]))
    return examples


def _build_lexicon(
    examples: Sequence[tuple[TokenizedWords, np.ndarray]], num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of common words and, for each, a hash of the languages it is common in."""
    # The sentinel entry 0 keeps every binary search in bounds.
    languages_by_word = {0: ()}
    for language in range(num_languages):
        word_hashes = np.concatenate(
            [words.spelling[labels == language] for words, labels in examples]
        )
        unique_hashes, counts = np.unique(word_hashes, return_counts=True)
        for word_hash in unique_hashes[counts >= _LEXICON_MIN_COUNT].tolist():
            languages_by_word[word_hash] = (
                *languages_by_word.get(word_hash, ()),
                language,
            )
    entries = sorted(languages_by_word)
    return np.array(entries, np.uint32), np.array(
        [hash(languages_by_word[entry]) % (1 << 32) for entry in entries], np.uint32
    )
