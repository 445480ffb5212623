"""Pairwise search within the cells (buckets) of an index, in bounded-size tasks and without emitting candidate pairs.

An oversized cell is hash-partitioned into stripes, and each pair of stripes forms a tile that any task can process.
Each pair of members in a cell is then compared in exactly one tile.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import stage_and_clean_shuffle
from tillwatch.llm.tasks import Columns, map_batches
from tillwatch.scaling.components import with_component
from tillwatch.scaling.joins import salted_join, skew_join

_TILE_KEY = ("cell", "low_stripe", "high_stripe")


class Tile(NamedTuple):
    """Two row ranges of a batch to compare. They are identical when a stripe is compared with itself."""

    left: slice
    right: slice

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs selected by a left-by-right boolean matrix."""
        src, dst = np.divmod(np.flatnonzero(mask), mask.shape[1])
        src = src + self.left.start
        dst = dst + self.right.start
        is_ordered = src < dst
        return src[is_ordered], dst[is_ordered]

    def stars(self, src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reduce edges to star graphs, with one edge from each connected row to the first row of its component."""
        src = src - self.left.start
        dst = dst - self.left.start
        root = np.arange(self.right.stop - self.left.start)
        connected_rows = np.flatnonzero(np.bincount(np.concatenate([src, dst])))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
            roots_differ = root[src] != root[dst]
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
        return connected_rows + self.left.start, root[connected_rows] + self.left.start


Search = Callable[[pa.RecordBatch, Iterable[Tile]], Iterable[Columns]]


def search_tiles(
    members: DataFrame, search: Search, schema: str, stripe_rows: int, scratch_dir: str
) -> DataFrame:
    """Run ``search`` over the tiles of ``members``. Every row must have a ``cell`` and a ``node`` (both bigint).

    Members with the same value in the optional ``clique`` column need not be compared. The largest clique in an
    oversized cell (its core) gets separate stripes that are only compared with non-core stripes, so its cost stays
    linear in its size.
    """
    clique = F.col("clique") if "clique" in members.columns else F.lit(None).cast("int")
    oversized_cells = (
        members.groupBy("cell", clique.alias("clique"))
        .agg(F.count("*").alias("size"))
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            F.expr(
                "max(struct(size, clique)) FILTER (WHERE clique IS NOT NULL) AS core"
            ),
        )
        .filter(F.col("size") > stripe_rows)
        .selectExpr(
            "cell",
            "core.clique AS core",
            f"ceil(core.size / {stripe_rows}) AS core_stripes",
            f"ceil((size - coalesce(core.size, 0)) / {stripe_rows}) AS stripes",
        )
    )
    stripe_expr = "if(in_core, stripes + pmod(xxhash64(node), core_stripes), pmod(xxhash64(node), stripes))"
    tile_exprs = [
        "least(own, other) AS low_stripe",
        "greatest(own, other) AS high_stripe",
        "own > other AS on_right",
    ]
    tiled = (
        skew_join(
            members,
            stage_and_clean_shuffle(oversized_cells, "crowded-cells", scratch_dir),
            ["cell"],
        )
        .fillna({"stripes": 1, "core_stripes": 0})
        .filter("stripes > 0")
        .withColumn("in_core", clique == F.col("core"))
        .withColumn("own", F.expr(stripe_expr))
        .withColumn(
            "other",
            F.expr("explode(sequence(0, stripes + if(in_core, 0, core_stripes) - 1))"),
        )
        .selectExpr(*members.columns, *tile_exprs)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "on_right")
    )
    return map_batches(tiled, partial(_search_partition, search), schema)


def with_component_id(
    nodes: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add each connected component's smallest id as ``component_id``, given each ``node`` and its smallest ``id``."""
    nodes_with_root = stage_and_clean_shuffle(
        with_component(nodes, "node", edges, "root"), "roots", scratch_dir
    )
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("id").alias("component_id")
    )
    return salted_join(nodes_with_root, component_ids, ["root"]).drop("id")


def _search_partition(
    search: Search, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, bounds in _rebatch_by_tile(batches):
        right_cumsum = np.append(
            0, np.cumsum(batch["on_right"].to_numpy(zero_copy_only=False))
        )
        is_cross_stripe = (
            batch["low_stripe"].to_numpy() != batch["high_stripe"].to_numpy()
        )
        tiles = []
        for start, stop in pairwise(bounds):
            right_start = stop - int(right_cumsum[stop] - right_cumsum[start])
            if not is_cross_stripe[start] and stop - start > 1:
                tiles.append(Tile(slice(start, stop), slice(start, stop)))
            elif start < right_start < stop:
                tiles.append(Tile(slice(start, right_start), slice(right_start, stop)))
        if results := list(search(batch, tiles)):
            yield [np.concatenate(column) for column in zip(*results, strict=True)]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Regroup sorted batches so that no tile spans two batches, and yield each with its tile boundary offsets."""
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        keys = np.array([batch[name].to_numpy() for name in _TILE_KEY])
        bounds = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        pending = [batch.slice(bounds[-1])]
        if bounds[-1]:
            yield batch.slice(0, bounds[-1]), bounds
    for batch in pending:
        yield batch, [0, len(batch)]
