"""Pack documents into fixed-length training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bin packing runs on a length histogram, which has at most ``capacity``
rows regardless of the number of pieces. Packing has two stages. First, each task splits its documents into pieces and
groups those that exactly fill a sequence into a *bundle* (``parcel`` in column names). Each remaining piece becomes its
own bundle. A global plan then assigns each bundle to a sequence by its rank among bundles of equal length (``span``).
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.llm.frames import stage_and_clean_shuffle, text_bytes
from tillwatch.llm.tasks import CHUNK_BYTES, Columns, map_batches
from tillwatch.llm.tokenizing import encoder
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.small import create_local_df, union_all

_ID_BYTES = 4
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_BUNDLE_SCHEMA = "span bigint, rank_in_block bigint, offset_in_parcel bigint"
_SLOT_SCHEMA = "span bigint, first_rank bigint, end_rank bigint, first_sequence bigint, sequences bigint, at bigint"


class _Piece(NamedTuple):
    id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    pool_ids: int = 1 << 24,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document once and pack its pieces into sequences of at most ``capacity`` tokens.

    Each document is terminated with ``end_id`` and split into full sequences plus a shorter remainder. Remainders are
    packed together. ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver.
    Each task buffers at most ``pool_ids`` tokens while searching for exact fits. The sequences it fills are numbered
    by joining to one row per task, so their tokens are not shuffled as long as those rows can be broadcast.

    Returns one row per piece: the document id, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id`` (dense, from 0), ``offset`` in that sequence (gapless, from 0) and ``ids`` (little-endian unsigned
    32-bit). Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed too.
    Ties between pieces of equal length depend on input order. Empty input produces an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("text"))
    split_docs = partial(
        _tokenize_and_split,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        capacity,
        end_id,
    )
    schema = StructType(
        [texts.schema["id"], *StructType.fromDDL(f"{_PIECE_SCHEMA}, {_BUNDLE_SCHEMA}")]
    )
    pieces = map_batches(
        texts,
        partial(_assign_bundles, split_docs, capacity, max(pool_ids // capacity, 1)),
        schema,
    )
    pieces = stage_and_clean_shuffle(
        pieces.withColumn("block", F.spark_partition_id()), "pieces"
    )

    # Rank bundles using per-partition counts to avoid shuffling all bundles of one span into a single task.
    preceding_window = (
        Window.partitionBy("span")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bundle_counts = (
        pieces.filter("offset_in_parcel = 0")
        .groupBy("span", "block")
        .agg(F.count("*").alias("parcels"))
    )
    bundle_counts = stage_and_clean_shuffle(
        bundle_counts.withColumn(
            "ranked", F.coalesce(F.sum("parcels").over(preceding_window), F.lit(0))
        ),
        "parcel-counts",
    )
    histogram = dict(bundle_counts.groupBy("span").agg(F.sum("parcels")).collect())
    slots = create_local_df(
        docs.sparkSession, list(_assign_slots(histogram, capacity)), _SLOT_SCHEMA
    )
    # Join full bundles separately: they hold nearly all the tokens but account for few of the count rows.
    ranked_dfs = [
        skew_join(
            pieces.filter(predicate),
            bundle_counts.filter(predicate).drop("parcels"),
            ["span", "block"],
            "inner",
        )
        for predicate in (F.col("span") == capacity, F.col("span") < capacity)
    ]
    return (
        union_all(ranked_dfs)
        .withColumn("rank", F.col("ranked") + F.col("rank_in_block"))
        .join(F.broadcast(slots), "span")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            F.col("id").alias(doc_id),
            "start",
            "length",
            "doc_tokens",
            F.expr("first_sequence + (rank - first_rank) % sequences AS sequence_id"),
            F.expr(
                "at + (rank - first_rank) div sequences * span + offset_in_parcel AS offset"
            ),
            "ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per :func:`pack_documents` sequence, with ``ids`` padded to ``capacity`` and ``piece_lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.array_join(F.col("parts.ids").cast("array<string>"), "").cast(
        "binary"
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * _ID_BYTES,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("parts.length").alias("piece_lengths"),
    )


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter[int]:
    """Return the piece counts, by length, whose total is closest to ``target`` without exceeding it.

    ``reachable`` is a bitset in which bit s is set if some subset sums to s. Longer pieces are tried first and the
    search stops at an exact fit, which saves shorter pieces for later gaps.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    candidates = []
    for length in filter(length_counts.get, range(target, 0, -1)):
        # Binary decomposition: groups of 1, 2, 4, ... pieces can represent any count.
        remaining = min(length_counts[length], target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            candidates.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & target_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(candidates):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, num_sequences)`` pairs that together pack every piece in the histogram.

    Each pattern includes the longest remaining piece, since long pieces are the hardest to place, and repeats until
    too few pieces of one of its lengths remain. The pattern count thus scales with ``capacity``, not the piece count.
    """
    remaining = Counter(histogram)
    for longest in sorted(remaining, reverse=True):
        while remaining[longest]:
            remaining[longest] -= 1
            pattern = solve_subset_sum(remaining, capacity - longest)
            remaining[longest] += 1
            pattern[longest] += 1
            num_sequences = min(
                remaining[length] // count for length, count in pattern.items()
            )
            yield pattern, num_sequences
            remaining.subtract(
                {length: count * num_sequences for length, count in pattern.items()}
            )


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of bundle ranks to sequences and a start offset."""
    assigned, first_sequence = Counter(), 0
    for pattern, num_sequences in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * num_sequences, first_sequence, num_sequences, offset
            assigned[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Piece]:
    for batch in batches:
        encode = encoder(definition)
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            token_ids = np.append(
                encode(text.as_py().decode(errors="replace")), end_id
            ).astype("<u4")
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                yield _Piece(doc_id, start, len(piece), len(token_ids), piece.tobytes())


def _assign_bundles(
    cut: Callable[..., Iterator[_Piece]],
    capacity: int,
    pool_pieces: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield a partition's pieces in batches, each with its bundle's span and rank and its offset in the bundle."""
    pieces, span_counts = cut(batches), Counter()
    batch_rows = max(CHUNK_BYTES // capacity, 1)
    while buffer := list(islice(pieces, pool_pieces)):
        rows = []
        for bundle in _bundle_pieces(buffer, capacity):
            *offsets, span = accumulate((piece.length for piece in bundle), initial=0)
            rows += [
                (*piece, span, span_counts[span], offset)
                for piece, offset in zip(bundle, offsets, strict=True)
            ]
            span_counts[span] += 1
            if len(rows) >= batch_rows:
                yield list(zip(*rows, strict=True))
                rows = []
        if rows:
            yield list(zip(*rows, strict=True))
        buffer.clear()


def _bundle_pieces(pieces: Sequence[_Piece], capacity: int) -> Iterator[list[_Piece]]:
    """Yield bundles that exactly fill a sequence, then each remaining piece as its own bundle."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[piece.length].append(piece)
    for pattern, num_sequences in minimum_slack_patterns(
        Counter(piece.length for piece in pieces), capacity
    ):
        if sum(pattern.elements()) == capacity:
            yield from (
                [by_length[length].pop() for length in pattern.elements()]
                for _ in range(num_sequences)
            )
    yield from ([piece] for remaining in by_length.values() for piece in remaining)
