"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows and the number of iterations is polylogarithmic in component size, so the algorithm
scales to both long chains and very large components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.operators.joins import join_dimension
from barsignals.sources.scratch import materialize


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return one row per connected ``node`` with its ``root``, the minimum id in its component.

    Root nodes have no row of their own. ``edges`` is read several times.
    """
    star_edges = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    ).filter("node != root")
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    return star_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.expr("min(root) AS lowest"))
        .withColumnRenamed("node", "root")
    )
    joined_df = join_dimension(edges, min_neighbours, "root", "left", spread_by="node")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS lowest"))
    joined_df = join_dimension(edges, min_neighbours, "node", spread_by="root")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root with no parent or a leaf with exactly one parent."""
    roles_by_id = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, is_child)"
    ).groupBy("id")
    unconverged_nodes = roles_by_id.agg(
        F.expr("count_if(is_child) + sign(count_if(NOT is_child)) AS roles")
    ).filter("roles > 1")
    return unconverged_nodes.isEmpty()
