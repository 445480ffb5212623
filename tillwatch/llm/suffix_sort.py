"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefix (LCP) lengths of adjacent suffixes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A suffix starting with these bytes is smaller than its successor (S-type), so induction never runs past them.
TERMINATOR = b"\x00\x01"

_COMPARISON_BATCH_SIZE = 1024


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least ``depth`` bytes long.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. The order of L-type suffixes (larger
    than their successor) is induced by a left-to-right scan of the buckets, which always reaches the successor first.
    """
    data = np.frombuffer(text + TERMINATOR + bytes(depth), np.uint8)
    positions, is_s_type = _with_successors(data, starts)
    s_suffixes = positions[is_s_type]
    l_suffixes = positions[~is_s_type]
    s_counts, l_counts = (
        np.bincount(data[suffixes], minlength=256)
        for suffixes in (s_suffixes, l_suffixes)
    )
    bucket_ends = np.cumsum(s_counts + l_counts)
    l_ends = bucket_ends - s_counts
    bucket_starts = l_ends - l_counts

    suffix_array = np.empty(len(positions), np.int64)
    sort_keys = sliding_window_view(data, depth)[s_suffixes].view(f"V{depth}").ravel()
    _append_to_buckets(
        suffix_array,
        l_ends.copy(),
        s_suffixes[np.argsort(sort_keys, kind="stable")],
        data,
    )

    is_induced = np.zeros(len(data), bool)
    is_induced[l_suffixes] = True
    heads = bucket_starts.copy()
    for byte in np.flatnonzero(bucket_ends > bucket_starts):
        scan_start = bucket_starts[byte]
        while scan_start < bucket_ends[byte]:
            # A run of the same byte appends to the bucket being scanned, so only scan the part filled so far.
            scan_end = heads[byte] if heads[byte] < l_ends[byte] else bucket_ends[byte]
            predecessors = suffix_array[scan_start:scan_end] - 1
            _append_to_buckets(
                suffix_array, heads, predecessors[is_induced[predecessors]], data
            )
            scan_start = scan_end

    is_requested = np.zeros(len(data), bool)
    is_requested[starts] = True
    return suffix_array[is_requested[suffix_array]]


def common_prefix_lengths(
    text: bytes, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length in bytes of each pair of adjacent suffixes in ``suffix_array``, capped at ``depth``."""
    windows = sliding_window_view(np.frombuffer(text + bytes(1), np.uint8), depth + 1)
    lengths = np.empty(len(suffix_array) - 1, np.int64)
    for start in range(0, len(lengths), _COMPARISON_BATCH_SIZE):
        prefixes = windows[suffix_array[start : start + _COMPARISON_BATCH_SIZE + 1]]
        mismatches = prefixes[:-1] != prefixes[1:]
        mismatches[:, depth] = True
        lengths[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lengths


def _with_successors(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes at ``starts`` plus those they are induced from, and a mask of which ones are S-type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type = np.repeat(
        (data[:-1] < data[1:])[run_ends], np.diff(run_ends, prepend=-1)
    )
    is_needed = np.zeros(len(data), bool)
    frontier = starts
    while len(frontier):
        is_needed[frontier] = True
        frontier = frontier[~is_s_type[frontier] & ~is_needed[frontier + 1]] + 1
    positions = np.flatnonzero(is_needed)
    return positions, is_s_type[positions]


def _append_to_buckets(
    suffix_array: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, data: np.ndarray
) -> None:
    """Append each suffix to the bucket for its first byte, preserving input order, and advance ``heads``."""
    first_bytes = data[suffixes]
    counts = np.bincount(first_bytes, minlength=256)
    heads += counts
    slots = np.repeat(heads - np.cumsum(counts), counts) + np.arange(len(suffixes))
    suffix_array[slots] = suffixes[np.argsort(first_bytes, kind="stable")]
