"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact search over pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
Hamming distance. Pairs whose lower bound is too large are pruned, and only the remaining candidates are verified. This
only reduces the work by a constant factor, so fingerprints are first bucketed into cells by blocks of their bits, such
that any two within the distance threshold share a cell. Each task builds the pivot table for its own cells.

A large group of near-duplicates skews its cells. Skewed cells are first searched in small random stripes, at linear
cost, which connects most of the group. The full search can then skip fingerprints that are already connected.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import (
    restore,
    row_key,
    pack_original_columns,
    stage_and_clean_shuffle,
    uniform_draw,
)
from tillwatch.llm.tasks import Columns, with_text_columns
from tillwatch.llm.tiles import Search, Tile, search_tiles, with_component_id
from tillwatch.scaling.components import with_component
from tillwatch.scaling.joins import salted_join, skew_join
from tillwatch.workspace import scratch_folder

BITS = 64
_HASH_SEED = 42
_VOTE_BATCH_SIZE = 30_000
_CELL_ROWS = 128
_MAX_MASKS = 128
_EDGE_SCHEMA = "node bigint, other bigint"

# A cell with about this many stripes is skewed. Skew is detected from a sample with this many rows per stripe.
_SKEWED_CELL_STRIPES = 16
_SAMPLES_PER_STRIPE = 4


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Return the unsigned SimHash of a UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated as
    one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    ).astype(">u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    stripe_rows: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: its id, its ``fingerprint`` as 16 hex digits, and the smallest id in its group as
    ``component_id``. Null, empty and blank texts all have fingerprint 0 and are grouped like any other text.
    ``component_id`` is null only if every id in the group is null. Duplicate rows are preserved, and sharing an id
    does not put rows in the same group.
    ``pivots`` and ``stripe_rows`` (the target size when splitting oversized cells) do not affect the result.
    """
    components = _assign_components(
        docs, shingle_words, max_distance, pivots, stripe_rows, doc_id, text
    )
    hex_digits = F.lower(F.lpad(F.hex("node"), BITS // 4, "0"))
    return components.select(
        F.col("key.id").alias(doc_id), hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    stripe_rows: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`simhash_groups`, preserving all its columns.

    Ties on id are broken by the text hash. If both are equal, one of the rows is kept arbitrarily.
    """
    components = _assign_components(
        docs, shingle_words, max_distance, pivots, stripe_rows, doc_id, text
    )
    min_digests = (
        components.filter("key.id <=> component_id")
        .groupBy("root", "component_id")
        .agg(F.min("key.digest"))
    )
    retained_keys = stage_and_clean_shuffle(
        min_digests.toDF("root", "id", "digest").select(
            F.struct("digest", "id").alias("key")
        ),
        "keepers",
    )
    # Matching the key types exactly lets the join reuse the deduplication shuffle.
    join_key = row_key(doc_id, text).cast(retained_keys.schema["key"].dataType)
    return restore(
        pack_original_columns(docs, key=join_key)
        .dropDuplicates(["key"])
        .join(retained_keys, "key")
    )


def cell_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    The bits are split into blocks, at most ``max_distance`` of which can differ, and there is one mask per combination
    of matching blocks. Larger inputs use more blocks, and therefore wider masks, to keep the cells small.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, got {max_distance}"
        )
    mask_blocks = 1
    while num_fingerprints > _CELL_ROWS << (
        BITS * mask_blocks // (mask_blocks + max_distance)
    ):
        if math.comb(mask_blocks + 1 + max_distance, max_distance) > _MAX_MASKS:
            break
        mask_blocks += 1
    blocks = [
        sum(1 << int(bit) for bit in block)
        for block in np.array_split(range(BITS), mask_blocks + max_distance)
    ]
    return [sum(combination) for combination in combinations(blocks, mask_blocks)]


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    pivots: int,
    stripe_rows: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``node``, and its group's ``root`` node and ``component_id``."""
    texts = docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    fingerprints = with_text_columns(
        texts, "text", partial(_compute_fingerprints, shingle_words), "node bigint"
    )
    fingerprints = stage_and_clean_shuffle(fingerprints.drop("text"), "fingerprints")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        # Exact duplicates share a fingerprint, so they are searched as a single node.
        nodes = stage_and_clean_shuffle(
            fingerprints.groupBy("node").agg(F.min("key.id").alias("id")),
            "nodes",
            scratch_dir,
        )
        edges = _find_similarity_edges(
            nodes.select("node"), max_distance, pivots, stripe_rows, scratch_dir
        )
        components = stage_and_clean_shuffle(
            with_component_id(nodes, edges, scratch_dir), "fingerprint-groups"
        )
    return salted_join(fingerprints, components, ["node"])


def _find_similarity_edges(
    nodes: DataFrame, max_distance: int, pivots: int, stripe_rows: int, scratch_dir: str
) -> DataFrame:
    """Return enough (``node``, ``other``) edges to connect every pair of fingerprints within ``max_distance``."""
    masks = (
        np.array(cell_masks(nodes.count(), max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    cells = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(F.lit(mask)))
            for mask in masks
        )
    )
    cell = F.explode(cells).alias("cell")
    pivot_bits = np.random.default_rng(0).integers(0, 1 << BITS, pivots, np.uint64)
    search = partial(_find_edges_by_pivots, pivot_bits, max_distance)

    sample_fraction = min(_SAMPLES_PER_STRIPE / stripe_rows, 1.0)
    sampled = nodes.filter(uniform_draw(0, "node") < sample_fraction).select(cell)
    cell_sizes = sampled.groupBy("cell").agg(
        (F.count("*") / sample_fraction).alias("size")
    )
    skewed_cells = stage_and_clean_shuffle(
        cell_sizes.filter(F.col("size") >= _SKEWED_CELL_STRIPES * stripe_rows),
        "crowds",
        scratch_dir,
    )
    if skewed_cells.isEmpty():
        return search_tiles(
            nodes.select(cell, "node"), search, _EDGE_SCHEMA, stripe_rows, scratch_dir
        )

    stripe_edges = _find_edges_within_stripes(
        nodes.select(cell, "node"), skewed_cells, search, stripe_rows, scratch_dir
    )
    components = with_component(nodes, "node", stripe_edges, "root").select(
        "node", F.nullif("root", "node").alias("clique")
    )
    components = stage_and_clean_shuffle(components, "connected", scratch_dir)
    remaining_edges = search_tiles(
        components.select(cell, "node", "clique"),
        search,
        _EDGE_SCHEMA,
        stripe_rows,
        scratch_dir,
    )
    return remaining_edges.union(components.dropna())


def _find_edges_within_stripes(
    members: DataFrame,
    skewed_cells: DataFrame,
    search: Search,
    stripe_rows: int,
    scratch_dir: str,
) -> DataFrame:
    """Find a subset of the edges in skewed cells by searching half-full random stripes, assigned per cell."""
    stripe = F.pmod(F.xxhash64("cell", "node"), F.ceil(2 * F.col("size") / stripe_rows))
    striped = skew_join(members, skewed_cells, ["cell"], "inner").select(
        F.xxhash64("cell", stripe).alias("cell"), "node"
    )
    return search_tiles(striped, search, _EDGE_SCHEMA, stripe_rows, scratch_dir)


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> Columns:
    return [
        np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(
            np.int64
        )
    ]


def _find_edges_by_pivots(
    pivots: np.ndarray, max_distance: int, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[Columns]:
    nodes = batch["node"].to_numpy()
    bits = nodes.view(np.uint64)
    pivot_distances = np.bitwise_count(pivots[:, None] ^ bits).view(np.int8)
    for tile in tiles:
        lower_bounds = np.abs(
            pivot_distances[:, tile.left, None] - pivot_distances[:, None, tile.right]
        ).max(axis=0)
        src, dst = tile.pairs(lower_bounds <= max_distance)
        is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
        if is_match.any():
            connected_rows, roots = tile.stars(src[is_match], dst[is_match])
            yield nodes[connected_rows], nodes[roots]
