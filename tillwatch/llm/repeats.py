"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array does not fit on one machine, but only identical windows of ``min_bytes`` need to be
co-located. Each window is therefore keyed by its *anchor* (minimizer), the smallest hash of its shorter n-grams, which
identical windows share. Adjacent windows usually share an anchor too, and are combined into one text *segment*. If an
anchor occurs only once, its windows are unique. The remaining segments are shuffled by anchor and suffix-sorted.

A passage shared by many documents turns its anchors into hot keys (``crowded``) too large for one task. Their segments
are rekeyed by longer n-grams, which distinguish the surrounding context, and finally by whole windows. Each such pass
splits a segment into many, so its input is capped at two copies of any segment and two periods of a periodic segment.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import evaluate_once
from tillwatch.llm import spans
from tillwatch.llm.frames import (
    restore,
    pack_original_columns,
    stage_and_clean_shuffle,
    text_bytes,
)
from tillwatch.llm.suffix_sort import TERMINATOR, common_prefix_lengths, sort_suffixes
from tillwatch.llm.tasks import CHUNK_BYTES, Columns, map_batches
from tillwatch.scaling.joins import salted_join, skew_join
from tillwatch.scaling.small import union_all
from tillwatch.workspace import scratch_folder

_WINDOWS_PER_CHUNK = 1 << 16
_SORT_BATCH_BYTES = 1 << 17
_MAX_CACHED_SEGMENTS = 50_000
_HASH_BASE = 0x9E3779B97F4A7C15

_RUN_SCHEMA = (
    "doc binary, start bigint, first int, windows int, anchor bigint, places int"
)
_SEGMENT_SCHEMA = (
    "doc binary, start bigint, end bigint, anchor bigint, crowded boolean, text binary"
)
_SPAN_SCHEMA = "doc binary, start bigint, end bigint"


def with_repeats_removed(
    docs: DataFrame,
    min_bytes: int = 400,
    group_segments: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs elsewhere, within or across documents.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Adds
    ``removed`` (maximal removed byte ranges) and ``kept_bytes`` (remaining UTF-8 text, possibly split mid-character).

    Null text is treated as empty. Duplicate rows count as repeats, and ids may be null or non-unique. An anchor with
    more than ``group_segments`` segments is treated as a hot key, which affects the plan but never the result.
    """
    # Hash the id and text into a compact 128-bit join key that has the same form for any id type.
    doc_key = F.unhex(
        F.md5(
            F.concat(
                F.hex(F.xxhash64(doc_id)).cast("binary"), F.lit(b":"), text_bytes(text)
            )
        )
    )
    keyed_docs = pack_original_columns(docs, doc=evaluate_once(doc_key))
    doc_bytes = text_bytes(f"row.`{text}`")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        repeated_spans = _find_repeated_spans(
            keyed_docs.select("doc", doc_bytes.alias("text")),
            min_bytes,
            group_segments,
            scratch_dir,
        )
        repeated_spans = stage_and_clean_shuffle(
            repeated_spans.groupBy("doc").agg(
                F.collect_set(F.struct("start", "end")).alias("found")
            ),
            "repeats",
        )

    gaps = spans.complement_ranges(
        F.col("found.start"), F.col("found.end"), F.length(doc_bytes)
    )
    joined = keyed_docs.join(repeated_spans, "doc", "left").withColumn("gaps", gaps)
    return restore(
        joined,
        removed=spans.between(F.col("gaps")),
        kept_bytes=spans.join_ranges(doc_bytes, F.col("gaps")),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, group_segments: int, scratch_dir: str
) -> DataFrame:
    """Return unordered, possibly overlapping byte ranges that cover the repeated windows of each ``doc``."""
    chunks = (
        texts.filter(F.length("text") >= window)
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence(0L, length(text) - {window}, {_WINDOWS_PER_CHUNK}))"
            ),
        )
        .selectExpr(
            "doc",
            "start",
            f"substring(text, start + 1, {_WINDOWS_PER_CHUNK + window - 1}) AS text",
        )
    )
    segment_dfs, duplicate_dfs = [], []
    for gram in sorted({max(window // 4, 1), window - window // 12, window}):
        # Windows that share a whole-window anchor are identical, so a task only needs to buffer two of them.
        skew_threshold = group_segments if gram < window else float("inf")
        segments = _find_shared_segments(
            chunks, window, gram, skew_threshold, scratch_dir
        )
        segment_dfs.append(segments.filter("NOT crowded"))
        skewed_segments = segments.filter("crowded")
        if skewed_segments.isEmpty():
            break
        chunks, duplicate_spans = _split_duplicate_segments(
            skewed_segments, scratch_dir
        )
        duplicate_dfs.append(duplicate_spans)

    segments = union_all(segment_dfs)
    grouped = (
        segments.filter("text IS NOT NULL")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeated_spans = map_batches(
        grouped.select("anchor", "doc", "start", "text"),
        partial(_suffix_sort_groups, window),
        _SPAN_SCHEMA,
    )
    return union_all(
        [
            repeated_spans,
            segments.filter("text IS NULL").select("doc", "start", "end"),
            *duplicate_dfs,
        ]
    )


def _split_duplicate_segments(
    segments: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return up to two copies of each segment as chunks, and the ranges of all segments with more than two copies."""
    location = F.struct("doc", "start")
    texts = segments.groupBy("text").agg(
        F.count("*").alias("copies"),
        F.array(F.min(location), F.max(location)).alias("two"),
    )
    texts = stage_and_clean_shuffle(texts, "distinct-segments", scratch_dir)
    duplicates = skew_join(
        segments, texts.filter("copies > 2").select("text"), ["text"], "inner"
    )
    return texts.selectExpr(
        "inline(slice(two, 1, if(copies > 1, 2, 1)))", "text"
    ), duplicates.select("doc", "start", "end")


def _find_shared_segments(
    chunks: DataFrame, window: int, gram: int, skew_threshold: float, scratch_dir: str
) -> DataFrame:
    """Return the segments of ``chunks`` whose anchor occurs more than once."""
    runs = stage_and_clean_shuffle(
        map_batches(chunks, partial(_find_anchor_runs, window, gram), _RUN_SCHEMA),
        "runs",
        scratch_dir,
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        (F.count("*") > skew_threshold).alias("crowded"),
    )
    shared_runs = salted_join(
        runs.drop("places"),
        anchor_counts.filter("places > 1").drop("places"),
        ["anchor"],
        "inner",
    )
    runs_by_chunk = shared_runs.groupBy("doc", "start").agg(
        F.collect_set(F.struct("first", "windows", "anchor", "crowded"))
    )
    candidate_chunks = chunks.join(
        stage_and_clean_shuffle(
            runs_by_chunk.toDF("doc", "start", "runs"), "shared-runs", scratch_dir
        ),
        ["doc", "start"],
    )
    return stage_and_clean_shuffle(
        map_batches(
            candidate_chunks, partial(_extract_segments, window, gram), _SEGMENT_SCHEMA
        ),
        "segments",
        scratch_dir,
    )


def _find_anchor_runs(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the first window, window count and anchor occurrence count for each run of windows sharing an anchor."""
    max_length = _WINDOWS_PER_CHUNK + window
    powers, inverses = (
        np.cumprod(np.full(max_length, pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    positions = np.arange(max_length, dtype=np.uint64)
    position_mask = np.uint64((1 << max_length.bit_length()) - 1)

    def find_runs(text: bytes) -> tuple[np.ndarray, ...]:
        prefix_sums = np.cumulative_sum(
            np.frombuffer(text, np.uint8) * inverses[: len(text)], include_initial=True
        )
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * powers[
            gram : len(prefix_sums)
        ]
        # Store the position in the low bits so that a window's minimum hash also gives its location.
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], window - gram + 1
        )
        starts = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        anchors = hashes[minimizers[starts] & position_mask]
        # Periodic text repeats the same anchor every few bytes. Merge these runs, up to a bounded length.
        is_boundary = (anchors[1:] != anchors[:-1]) | (
            starts[1:] // window != starts[:-1] // window
        )
        run_idx = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        bounds = np.concatenate([starts, [len(minimizers)]])[run_idx]
        return (
            bounds[:-1],
            bounds[1:] - bounds[:-1],
            anchors[run_idx[:-1]].view(np.int64),
            run_idx[1:] - run_idx[:-1],
        )

    for batch in batches:
        runs = [find_runs(text.as_py()) for text in batch["text"]]
        row_idx = np.repeat(np.arange(len(runs)), [len(starts) for starts, *_ in runs])
        yield batch["doc"].take(row_idx), batch["start"].take(row_idx), *map(
            np.concatenate, zip(*runs, strict=True)
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, 256).columns),
                strict=True,
            )


def _extract_segments(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Extract each run's segment. Segments the task has already emitted twice are known repeats and get null text."""
    segment_counts = Counter()
    segments = []
    buffered_bytes = 0
    for doc, start, text, runs in _rows(batches):
        for run in sorted(runs, key=itemgetter("first")):
            segment = text[run["first"] : run["first"] + run["windows"] + window - 1]
            segment_counts[segment] += 1
            ranges = [(0, len(segment), segment_counts[segment] > 2)]
            # A run has more windows than can share one n-gram only if its anchor recurs, as in periodic text.
            if (
                run["crowded"]
                and segment_counts[segment] <= 2
                and run["windows"] > window - gram + 1
            ):
                ranges = _split_periodic_ranges(segment, window)
            for begin, end, is_redundant in ranges:
                metadata = (
                    doc,
                    start + run["first"] + begin,
                    start + run["first"] + end,
                    run["anchor"],
                )
                segments.append(
                    (*metadata, False, None)
                    if is_redundant
                    else (*metadata, run["crowded"], segment[begin:end])
                )
            buffered_bytes += len(segment)
        if len(segment_counts) > _MAX_CACHED_SEGMENTS:
            segment_counts.clear()
        if buffered_bytes >= CHUNK_BYTES:
            yield list(zip(*segments, strict=True))
            segments, buffered_bytes = [], 0
    if segments:
        yield list(zip(*segments, strict=True))


def _split_periodic_ranges(
    segment: bytes, window: int
) -> Iterator[tuple[int, int, bool]]:
    """Split a segment's windows into byte ranges, flagging ranges whose windows have all been seen twice already."""
    window_counts = Counter()

    def check_seen_twice(offset: int) -> bool:
        content = segment[offset : offset + window]
        window_counts[content] += 1
        return window_counts[content] > 2

    for is_redundant, group in groupby(
        range(len(segment) - window + 1), check_seen_twice
    ):
        starts = list(group)
        yield starts[0], starts[-1] + window, is_redundant


def _suffix_sort_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Suffix-sort segments in batches of complete anchor groups, buffering at most two copies of each segment."""
    buffer, repeated_spans, buffered_bytes = [], [], 0
    for _, group in groupby(_rows(batches), itemgetter(0)):
        segment_counts = Counter()
        for _, doc, start, text in group:
            segment_counts[text] += 1
            if segment_counts[text] <= 2:
                buffer.append((doc, start, text))
                buffered_bytes += len(text)
            else:
                repeated_spans.append((doc, start, start + len(text)))
            if len(repeated_spans) >= _MAX_CACHED_SEGMENTS:
                yield list(zip(*repeated_spans, strict=True))
                repeated_spans = []
        if buffered_bytes >= _SORT_BATCH_BYTES:
            repeated_spans += _find_repeats_in_segments(buffer, window)
            buffer, buffered_bytes = [], 0
    if buffer:
        repeated_spans += _find_repeats_in_segments(buffer, window)
    if repeated_spans:
        yield list(zip(*repeated_spans, strict=True))


def _find_repeats_in_segments(
    segments: list[tuple[bytes, int, bytes]], window: int
) -> list[tuple[bytes, int, int]]:
    """Return the byte ranges covered by windows that fully match an adjacent entry in the segments' suffix array."""
    docs, starts, texts = zip(*segments, strict=True)
    concatenated = TERMINATOR.join(texts)
    offsets = np.cumsum([0, *(len(text) + len(TERMINATOR) for text in texts[:-1])])
    window_starts = [
        np.arange(pos, pos + len(text) - window + 1)
        for pos, text in zip(offsets, texts, strict=True)
    ]

    suffix_array = sort_suffixes(concatenated, np.concatenate(window_starts), window)
    matches_next = common_prefix_lengths(concatenated, suffix_array, window) == window
    is_repeated = np.zeros(len(concatenated) + 1, bool)
    is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
        suffix_array[1:][matches_next]
    ] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    shifts = (np.array(starts) - offsets)[segment_idx]
    ranges = zip(
        segment_idx.tolist(),
        (run_starts + shifts).tolist(),
        (run_ends + shifts + window - 1).tolist(),
        strict=True,
    )
    return [(docs[idx], start, end) for idx, start, end in ranges]
