"""Connected components and the maximum spanning forest of the undirected location graph.

Both algorithms iteratively assign each node a neighbour as its parent and contract the resulting trees.
The graph shrinks with each iteration, and even a long chain needs only a logarithmic number of steps.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, desc, expr

from freightflow.functions.balance import lane_total
from freightflow.graph.network import (
    EDGE_COLUMNS,
    Graph,
    add_reverse_edges,
    add_ordered_ids,
)
from freightflow.operators.joins import join_on_endpoints, join_lookup
from freightflow.operators.lanes import LOCATION_LANE, aggregate_location_lanes
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.scratch import Saved, save, save_as_table
from freightflow.sources.tables import literal_table, read_table


def find_component_roots(input_edges: DataFrame) -> Saved:
    """Map each ``node`` to its ``root``, the smallest id in its component. ``src`` and ``dst`` must be integers."""
    edges, root_mappings = save(input_edges), []
    while edges.n_rows:
        parents = (
            add_reverse_edges(edges.frame)
            .groupBy("src")
            .agg(expr("least(src, min(dst))"))
            .toDF("node", "parent")
        )
        root_mappings.append(_find_roots(save(parents)))
        edges = save(_contract_edges(edges.frame, root_mappings[-1]).distinct())
    if not root_mappings:
        return Saved(
            literal_table(input_edges.sparkSession, "node bigint, root bigint"), 0, 0
        )
    return reduce(_compose_root_mappings, reversed(root_mappings)).renamed(
        parent="root"
    )


def find_connected_components(shipments: DataFrame) -> DataFrame:
    """Assign each location a ``network``: the smallest code in its weakly connected component."""
    graph = Graph.of(save(shipments.select(*ENDPOINTS).distinct()))
    return graph.name_groups(
        find_component_roots(graph.edges).frame.toDF("node", "group"), "network"
    )


def find_maximum_spanning_forest(shipments: DataFrame) -> DataFrame:
    """Return the maximum spanning forest of the location lanes, breaking ties by the smaller codes.

    Uses Boruvka's algorithm: every component selects its heaviest lane, and the components it links are merged.
    """
    totals = aggregate_location_lanes(shipments).select(
        *LOCATION_LANE, lane_total().alias("total")
    )
    lanes = add_ordered_ids(totals, [desc("total"), *LOCATION_LANE], "lane")
    edges = save(
        Graph.of(
            lanes.select("location_a AS origin", "location_b AS destination", "lane")
        ).edges
    )
    forest_lanes = literal_table(shipments.sparkSession, "lane bigint")
    while edges.n_rows:
        best_lanes = save(_select_best_lanes(edges.frame))
        forest_lanes = forest_lanes.unionByName(
            best_lanes.frame.where("node <> parent").select("lane")
        )
        contracted_edges = _contract_edges(
            edges.frame, _find_roots(best_lanes.select("node", "parent"))
        )
        edges = save(
            contracted_edges.groupBy(*EDGE_COLUMNS).agg(expr("min(lane) AS lane"))
        )
    return lanes.frame.join(save(forest_lanes).for_join, "lane", "left_semi").drop(
        "lane"
    )


def _select_best_lanes(edges: DataFrame) -> DataFrame:
    """Select the lowest ``lane`` id for each ``node`` and make the lane's other endpoint its ``parent``.

    If two nodes select the same lane, the smaller one becomes a root instead.
    """
    best = (
        add_reverse_edges(edges)
        .groupBy("src")
        .agg(expr("min(lane) AS lane"), expr("min_by(dst, lane) AS dst"))
    )
    with_counts = best.withColumn(
        "n_takers", count("*").over(Window.partitionBy("lane"))
    )
    return with_counts.selectExpr(
        "src AS node", "if(n_takers = 2, least(src, dst), dst) AS parent", "lane"
    )


def _find_roots(parents: Saved) -> Saved:
    """Find each node's root by pointer jumping, skipping two levels per iteration. A root is its own ``parent``."""
    while True:
        ancestors = parents.frame
        for join_key, ancestor in (("parent", "second"), ("second", "third")):
            ancestors = join_lookup(
                ancestors,
                parents.renamed(node=join_key, parent=ancestor),
                [join_key],
                spread_by=["node"],
            )
        checkpoint = save_as_table(
            ancestors.select("node", "second", "third"),
            n_open=expr("count_if(second <> third)"),
        )
        parents = checkpoint.select("node", "third AS parent")
        if not checkpoint.measures["n_open"]:
            return parents


def _contract_edges(edges: DataFrame, roots: Saved) -> DataFrame:
    """Replace each edge's endpoints with their roots, smaller first, and drop edges within a single tree."""
    cross_tree_edges = join_on_endpoints(edges, roots, "node", EDGE_COLUMNS).where(
        "src_parent <> dst_parent"
    )
    return cross_tree_edges.selectExpr(
        "least(src_parent, dst_parent) AS src",
        "greatest(src_parent, dst_parent) AS dst",
        *edges.drop(*EDGE_COLUMNS).columns
    )


def _compose_root_mappings(later: Saved, earlier: Saved) -> Saved:
    """Remap the roots of an earlier iteration through a later mapping, leaving unmatched roots unchanged."""
    root_lookup = later.select("node AS parent", "parent AS root")
    joined = join_lookup(
        earlier.frame, root_lookup, ["parent"], how="left", spread_by=["node"]
    )
    return save(joined.selectExpr("node", "coalesce(root, parent) AS parent"))


def location_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the locations into networks that exchange no freight with each other."""
    return find_connected_components(read_table(spark, data_dir, "shipments"))


def network_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heaviest set of location lanes that keeps every network connected without a cycle."""
    return find_maximum_spanning_forest(read_table(spark, data_dir, "shipments"))
