"""Strongly connected components: groups of locations between which vehicles can make round trips.

Each iteration assigns new node priorities and propagates the minimum both forward and backward. Nodes
with the same label in both directions form a complete component. All members of a component share both
labels, so an edge whose endpoints' labels differ is not on a cycle and is dropped for the next iteration.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from freightflow.functions.reshape import explode_to_two_rows
from freightflow.graph.network import EDGE_COLUMNS, Graph, add_ordered_ids
from freightflow.graph.propagation import OutEdges, propagate_min_labels
from freightflow.operators.joins import join_on_endpoints
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.scratch import Saved, save, save_as_table
from freightflow.sources.tables import literal_table, read_table


def find_strongly_connected_components(shipments: DataFrame) -> DataFrame:
    """Assign each location a ``group_code``: the smallest code in its strongly connected component."""
    graph = Graph.of(save(shipments.select(*ENDPOINTS).distinct()))
    components = literal_table(
        shipments.sparkSession, "node bigint, group array<bigint>"
    )
    edges = save(graph.edges)
    for iteration in count():
        if not edges.n_rows:
            break
        labels = _propagate_bidirectional_labels(
            edges.frame, _assign_node_priorities(edges.frame, iteration)
        )
        resolved = labels.frame.where("forward = backward")
        components = components.unionByName(
            resolved.selectExpr("node", f"array({iteration}, forward) AS group")
        )
        labelled = join_on_endpoints(
            edges.frame, labels.where("forward <> backward"), "node", EDGE_COLUMNS
        )
        edges = save_as_table(
            labelled.where(
                "src_forward = dst_forward AND src_backward = dst_backward"
            ).select(*EDGE_COLUMNS)
        )
    return graph.name_groups(components, "group_code")


def _assign_node_priorities(edges: DataFrame, iteration: int) -> Saved:
    """Assign a priority ``number`` to each node with both in- and out-edges; other nodes cannot be on a cycle.

    High-degree nodes come first, which resolves the largest component immediately. Ties are broken by
    hash, which splits a chain of small components into several pieces per iteration.
    """
    degrees = (
        edges.select(
            explode_to_two_rows(node=EDGE_COLUMNS, leaves=("1", "0"), enters=("0", "1"))
        )
        .groupBy("node")
        .agg(expr("least(sum(leaves), sum(enters)) AS degree"))
    )
    order = [desc("degree"), xxhash64(lit(iteration), "node")]
    return add_ordered_ids(degrees.where("degree > 0"), order, "number").select(
        "node", "number"
    )


def _propagate_bidirectional_labels(edges: DataFrame, priorities: Saved) -> Saved:
    """Return the minimum priority that reaches each node in ``priorities``, both ``forward`` and ``backward``.

    Both searches run in a single propagation, over two copies of the graph with even and odd ids.
    """
    doubled_edges = join_on_endpoints(edges, priorities, "node", EDGE_COLUMNS).select(
        explode_to_two_rows(
            src=("2 * src_number", "2 * dst_number + 1"),
            dst=("2 * dst_number", "2 * src_number + 1"),
        )
    )
    start_nodes = priorities.frame.selectExpr(
        "explode(array(2 * number, 2 * number + 1)) AS node"
    )
    labels = propagate_min_labels(
        OutEdges(doubled_edges),
        start_nodes.withColumn("label", col("node")),
        col("label"),
        labels_are_nodes=True,
    )
    label_pairs = labels.groupBy(expr("node DIV 2 AS number")).agg(
        expr("min_by(label, node) DIV 2 AS forward"),
        expr("max_by(label, node) DIV 2 AS backward"),
    )
    return save(label_pairs.join(priorities.for_join, "number").drop("number"))


def round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the locations that are mutually reachable; a location alone in its group is on no round trip."""
    return find_strongly_connected_components(read_table(spark, data_dir, "shipments"))
