"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np
import xxhash

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def split_words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def simhash(text: str | None, shingle_words: int = 4) -> int:
    tokens = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + shingle_words])
        for i in range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def min_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest id in each node's connected component. ``edges`` holds pairs of indices into ``ids``."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def simhash_groups(rows: Sequence[tuple], max_distance: int = 4) -> Counter:
    ids = [row[0] for row in rows]
    fingerprints = np.array([simhash(row[1]) for row in rows], np.uint64)
    edges = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return Counter(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            min_component_ids(ids, edges),
            strict=True,
        )
    )


def remove_repeats(
    texts: Sequence[str | None], window: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove repeated byte windows, returning the remaining bytes and the removed ranges for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in encoded for i in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(text, mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (remaining, [match.span() for match in re.finditer(b"x+", mask)])
        )
    return results


def mix_targets(
    sizes: dict, weights: dict, budget_share: float, max_epochs: float
) -> dict:
    targets, budget = {}, Fraction(budget_share) * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        caps = {source: Fraction(max_epochs) * sizes[source] for source in remaining}
        capped_targets = {
            source: cap
            for source, cap in caps.items()
            if weights[source] * budget_per_weight > cap
        }
        targets |= capped_targets or {
            source: weights[source] * budget_per_weight for source in remaining
        }
    return {source: float(target) for source, target in targets.items()}


def cosine_links(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", _ASSIGNMENT, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def base_statistics(text: str | None) -> dict[str, int]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    }


def greedy_piece_counts(words: Iterable[str], vocabulary: set[str]) -> list[int | None]:
    """Return each word's piece count under longest-match-first WordPiece, or None if it cannot be tokenized."""
    max_piece_length = max(map(len, vocabulary), default=0)

    def count_pieces(word: str) -> int | None:
        count, start = 0, 0
        while start < len(word):
            prefix, ends = "##" * bool(start), range(
                min(len(word), start + max_piece_length), start, -1
            )
            start = next(
                (end for end in ends if prefix + word[start:end] in vocabulary), None
            )
            if start is None:
                return None
            count += 1
        return count

    return list(map(count_pieces, words))
