"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.scaling.joins import skew_join
from tillwatch.workspace import materialize, stage_as_parquet

# Checkpointing is faster, but only staging to Parquet resets the size estimate, which compounds every iteration.
_STAGING_INTERVAL = 3


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest node id in each node's connected component.

    ``nodes`` has one row per node, and ``edges`` is an undirected edge list with two node id columns.
    """
    roots = _build_star_forest(edges).select(
        F.col("high").alias(node_col), F.col("low").alias(output_col)
    )
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _build_star_forest(edges: DataFrame) -> DataFrame:
    """Rewire the edges until every non-root node points directly to its component's smallest node (``low``)."""
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = stage_as_parquet(edges.distinct(), "links")
    edge_count = changed_count = edges.count()
    iteration = 0
    while changed_count:
        rewired = _small_star(_large_star(edges, edge_count), edge_count)
        iteration = iteration + 1
        rewired = (
            materialize(rewired)
            if iteration % _STAGING_INTERVAL
            else stage_as_parquet(rewired, "links")
        )
        edge_count, changed_count = rewired.selectExpr(
            "count(*)", "count_if(moved)"
        ).first()
        edges = rewired.drop("moved")
    return edges


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour."""
    joined = skew_join(
        edges, _smallest_neighbours(edges, "low"), ["low"], max_rows=edge_count
    )
    return joined.selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    joined = skew_join(
        edges,
        _smallest_neighbours(edges, "high"),
        ["high"],
        "inner",
        max_rows=edge_count,
    )
    rewired = joined.selectExpr(
        "if(low = smallest, high, low)", "smallest", "moved OR low != smallest"
    )
    return (
        rewired.toDF("high", "low", "moved")
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
