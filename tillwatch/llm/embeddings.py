"""Near-duplicate vector detection: learned binary codes generate candidate pairs, and exact cosine verifies them."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.binary_codes import CodeIndex, fit_index, normalize_rows
from tillwatch.llm.frames import bounded_sample, stage_and_clean_shuffle, uniform_draw
from tillwatch.llm.tasks import Columns, map_batches
from tillwatch.llm.tiles import Tile, search_tiles, with_component_id
from tillwatch.scaling.joins import salted_join
from tillwatch.scaling.small import create_local_df
from tillwatch.workspace import scratch_folder

_EDGE_SCHEMA = "node bigint, other bigint, links bigint"

# A cell id packs, from low to high bits, the hash key, the hash table index and the vector dimension.
_MAX_KEY_BITS, _TABLE_BITS = 32, 8

# A dense cluster needs this many sampled near-duplicates. The margin stops rounding errors from adding clique members.
_DENSE_CLUSTER_SAMPLES = 16
_CLIQUE_MARGIN = 1e-9


def embedding_groups(
    vectors_df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    sample_rows: int = 4096,
    cell_rows: int = 128,
    stripe_rows: int = 512,
    seed: int = 0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``, and find connected components.

    Returns one row per input row: its id, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether the two ids match). Pairs below the threshold never link. Pairs
    at it are found with probability about ``recall``, closer pairs with higher probability, and equal vectors always.

    The codes are trained on at most ``sample_rows`` vectors, and every vector is indexed. Key length grows with the
    input so that about ``cell_rows`` vectors share a cell; oversized cells are searched in stripes of ``stripe_rows``.
    By the triangle inequality, vectors within half the threshold angle of a dense cluster's centroid form a clique, so
    their links are counted without pairwise comparison.

    Vectors that are null, empty or zero, or have a null or non-finite element, never link, nor do vectors of different
    dimensions. Duplicate rows link to each other. ``component_id`` is null only if every id in the component is null.
    """
    is_float32 = vectors_df.select(embedding).dtypes[0][1] == "array<float>"
    vector = F.col(embedding).cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    content_hash = F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("first"),
            F.xxhash64(F.lit(1), vector).alias("second"),
        ),
    )
    hashed_df = vectors_df.select(
        F.col(vec_id).alias("id"), content_hash.alias("content"), vector.alias("vector")
    )

    with scratch_folder(vectors_df.sparkSession) as scratch_dir:
        # Deduplicate identical vectors into one node, weighted by row count.
        aggregations = [
            F.min("id").alias("id"),
            F.count("*").alias("weight"),
            F.first("vector").alias("vector"),
        ]
        nodes_df = (
            hashed_df.filter("content IS NOT NULL")
            .groupBy("content")
            .agg(*aggregations)
        )
        nodes_df = stage_and_clean_shuffle(
            nodes_df.withColumn("node", F.monotonically_increasing_id()),
            "vectors",
            scratch_dir,
        )
        if num_nodes := nodes_df.count():
            key_bits = min((num_nodes // cell_rows).bit_length(), _MAX_KEY_BITS)
            sample = _sample(nodes_df, sample_rows, seed)
            index = fit_index(sample, key_bits, min_cosine, recall, seed)
            centres = _find_dense_centroids(sample, min_cosine)
            edges_df = stage_and_clean_shuffle(
                _find_similarity_edges(
                    nodes_df, index, centres, min_cosine, stripe_rows, scratch_dir
                ),
                "links",
                scratch_dir,
            )
        else:
            edges_df = create_local_df(vectors_df.sparkSession, [], _EDGE_SCHEMA)
        groups_df = (
            with_component_id(
                nodes_df.drop("vector"), edges_df.select("node", "other"), scratch_dir
            )
            .join(
                edges_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .selectExpr(
                "content", "component_id", "coalesce(links, 0) + weight - 1 AS n_links"
            )
        )
        groups_df = stage_and_clean_shuffle(groups_df, "vector-groups")

    component_id = F.coalesce("component_id", "id")
    return salted_join(hashed_df.drop("vector"), groups_df, ["content"]).select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _sample(nodes_df: DataFrame, sample_rows: int, seed: int) -> np.ndarray:
    """Sample vectors, resize them to the sample's median dimension and L2-normalize them."""
    sampled_df = bounded_sample(
        nodes_df.select("content", "vector"), sample_rows, uniform_draw(seed, "content")
    )
    rows = sampled_df.collect() or nodes_df.take(1)
    vectors = pa.array([row.vector for row in rows], pa.list_(pa.float64()))
    return _to_unit_vectors(vectors, int(np.median(vectors.value_lengths())))


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalized rows. Shorter ones are zero-padded to ``dim``; longer ones wrap and are summed."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    if (lengths != dim).any():
        rows = np.repeat(np.arange(len(vectors)), lengths)
        columns = (np.arange(len(values)) - (np.cumsum(lengths) - lengths)[rows]) % dim
        values = np.bincount(rows * dim + columns, values, len(vectors) * dim)
    return normalize_rows(values.reshape(-1, dim))


def _find_dense_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroids of near-duplicate clusters large enough to be detected in the sample."""
    adjacency = np.vstack(
        [block @ sample.T >= min_cosine for block in np.array_split(sample, 16)]
    )
    centres = []
    is_unassigned = np.ones(len(sample), bool)
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        in_cluster = adjacency[row] & is_unassigned
        if in_cluster.sum() >= _DENSE_CLUSTER_SAMPLES:
            centres.append(sample[in_cluster].mean(axis=0))
            is_unassigned &= ~in_cluster
    return normalize_rows(np.reshape(centres, (-1, sample.shape[1])))


def _find_similarity_edges(
    nodes_df: DataFrame,
    index: CodeIndex,
    centres: np.ndarray,
    min_cosine: float,
    stripe_rows: int,
    scratch_dir: str,
) -> DataFrame:
    """Return ``(node, other)`` edges connecting each component. A node's ``links`` sum to its number of linked rows."""
    input_df = nodes_df.select("node", "weight", "vector")
    schema = f"{input_df.schema.toDDL()}, clique int, code array<bigint>, cells array<bigint>"
    clique_cosine = np.sqrt((1 + min_cosine) / 2) + _CLIQUE_MARGIN
    encoded_df = stage_and_clean_shuffle(
        map_batches(input_df, partial(_encode, index, centres, clique_cosine), schema),
        "codes",
        scratch_dir,
    )

    # Replicate only the compact codes to every hash table. Join a full vector back only in cells where it has a candidate.
    entries_df = encoded_df.select(
        F.explode("cells").alias("cell"), "node", "clique", "code"
    )
    retrieved_df = search_tiles(
        entries_df,
        partial(_retrieve, index),
        "cell bigint, node bigint",
        stripe_rows,
        scratch_dir,
    )
    candidates_df = stage_and_clean_shuffle(
        retrieved_df.distinct().join(encoded_df.drop("cells"), "node"),
        "candidates",
        scratch_dir,
    )
    edges_df = search_tiles(
        candidates_df,
        partial(_rerank, index, min_cosine),
        _EDGE_SCHEMA,
        stripe_rows,
        scratch_dir,
    )
    # Safe to broadcast: there are fewer cliques than sampled rows.
    cliques_df = F.broadcast(
        encoded_df.groupBy("clique").agg(
            F.min("node").alias("other"), F.sum("weight").alias("total")
        )
    )
    return edges_df.union(
        encoded_df.join(cliques_df, "clique").selectExpr(
            "node", "other", "total - weight"
        )
    )


def _encode(
    index: CodeIndex,
    centres: np.ndarray,
    clique_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        unit_vectors = _to_unit_vectors(batch["vector"], len(index.centre))
        codes = index.encode(unit_vectors)
        lengths = batch["vector"].value_lengths().to_numpy().astype(np.int64)
        cells = (
            lengths[:, None] << _TABLE_BITS | np.arange(index.tables)
        ) << _MAX_KEY_BITS | index.keys(codes)
        in_clique = (unit_vectors @ centres.T >= clique_cosine) & (
            lengths[:, None] == len(index.centre)
        )
        cliques = (in_clique * np.arange(1, len(centres) + 1)).max(axis=1, initial=0)
        yield *batch.columns, np.ma.masked_equal(cliques, 0), list(
            codes.view(np.int64)
        ), list(cells)


def _find_candidate_pairs(
    index: CodeIndex, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[tuple[Tile, np.ndarray, np.ndarray]]:
    """Yield each tile that has pairs within the index's Hamming radius, with the row indices of those pairs."""
    codes = batch["code"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
    keys = index.keys(codes)
    cliques = batch["clique"].to_numpy(zero_copy_only=False)
    tables = (batch["cell"].to_numpy() >> _MAX_KEY_BITS) % (1 << _TABLE_BITS)
    for tile in tiles:
        partial_distances = (
            np.bitwise_count(word[tile.left, None] ^ word[tile.right])
            for word in codes.T
        )
        left_idx, right_idx = tile.pairs(
            sum(partial_distances, np.uint16(0)) <= index.radius
        )
        # Avoid double counting by skipping pairs that share a clique or collide in an earlier hash table.
        for group_ids in (cliques, *keys.T[: tables[tile.left.start]]):
            if len(left_idx):
                is_new = group_ids[left_idx] != group_ids[right_idx]
                left_idx = left_idx[is_new]
                right_idx = right_idx[is_new]
        if len(left_idx):
            yield tile, left_idx, right_idx


def _retrieve(
    index: CodeIndex, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[Columns]:
    cells = batch["cell"].to_numpy()
    nodes = batch["node"].to_numpy()
    for _, left_idx, right_idx in _find_candidate_pairs(index, batch, tiles):
        candidate_idx = np.union1d(left_idx, right_idx)
        yield cells[candidate_idx], nodes[candidate_idx]


def _rerank(
    index: CodeIndex, min_cosine: float, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[Columns]:
    nodes = batch["node"].to_numpy()
    weights = batch["weight"].to_numpy()
    vectors = batch["vector"]
    for tile, left_idx, right_idx in _find_candidate_pairs(index, batch, tiles):
        left, right = (
            _to_unit_vectors(vectors[side], len(vectors[side.start])) for side in tile
        )
        is_match = (left @ right.T)[
            left_idx - tile.left.start, right_idx - tile.right.start
        ] >= min_cosine
        left_idx = left_idx[is_match]
        right_idx = right_idx[is_match]
        linked_idx, root_idx = tile.stars(left_idx, right_idx)
        link_counts = np.bincount(
            np.concatenate([left_idx, right_idx]),
            weights[np.concatenate([right_idx, left_idx])],
        )
        yield nodes[linked_idx], nodes[root_idx], link_counts[linked_idx].astype(
            np.int64
        )
