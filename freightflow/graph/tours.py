"""Directed triangle enumeration: three-stop round trips on which every leg carries freight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    map_filter,
    map_from_entries,
    size,
)

from freightflow.graph.network import add_ordered_ids
from freightflow.operators.joins import join_on_endpoints, join_lookup
from freightflow.operators.lanes import aggregate_loaded_legs
from freightflow.operators.routing import ENDPOINTS
from freightflow.session import get_shuffle_partitions
from freightflow.sources.scratch import Saved, save
from freightflow.sources.tables import read_table

LEGS_PER_TASK = 100_000


def find_triangles(shipments: DataFrame) -> DataFrame:
    """Find every directed cycle of three locations, rotated to start at its smallest code.

    Each location's adjacency lists hold only its higher-degree neighbours. No list is longer than the
    square root of twice the number of legs, and a hub's lists are nearly empty. Each cycle is then found
    exactly once, by intersecting two lists at the leg opposite its highest-degree node. The lists hold ids,
    which are cheaper to shuffle than codes and also encode the degree order.
    """
    legs = save(aggregate_loaded_legs(shipments))
    nodes = _assign_ids_by_degree(legs.frame)
    adjacency = _build_adjacency_lists(legs, nodes)
    upward = _close_triangles(adjacency, "onward", "back").withColumnsRenamed(
        {"quieter": "origin", "busier": "destination"}
    )
    downward = _close_triangles(adjacency, "back", "onward").withColumnsRenamed(
        {"busier": "origin", "quieter": "destination"}
    )
    neighbours = adjacency.frame.selectExpr("inline(concat(onward, back))")
    code_lookup = nodes.renamed(code="third")
    cycles = join_lookup(
        upward.unionByName(downward),
        code_lookup,
        ["node"],
        spread_by=ENDPOINTS,
        keys_like=neighbours,
    )
    min_rotation = least(
        array(*ENDPOINTS, "third"),
        array("third", *ENDPOINTS),
        array("destination", "third", "origin"),
    )
    return cycles.withColumn("stops", min_rotation).selectExpr(
        *(f"stops[{index}] AS stop_{index + 1}" for index in range(3)),
        "min_weight",
        "total_weight",
    )


def _assign_ids_by_degree(legs: DataFrame) -> Saved:
    """Assign each location ``code`` a ``node`` id that increases with its degree, breaking ties by code."""
    degrees = save(
        legs.select(explode(array(*ENDPOINTS)).alias("code")).groupBy("code").count()
    )
    return add_ordered_ids(degrees.frame, ["count", "code"], "node").select(
        "code", "node"
    )


def _orient_edges_by_degree(legs: DataFrame, nodes: Saved) -> DataFrame:
    """Orient each leg from lower-degree ``node`` to higher-degree ``partner``; ``is_upward`` if freight moves that way."""
    return join_on_endpoints(legs, nodes, "code", ENDPOINTS).selectExpr(
        "least(origin_node, destination_node) AS node",
        "greatest(origin_node, destination_node) AS partner",
        "origin_node < destination_node AS is_upward",
        "weight",
    )


def _build_adjacency_lists(legs: Saved, nodes: Saved) -> Saved:
    """Return each ``node`` and ``code`` with its higher-degree out-neighbours (``onward``) and in-neighbours (``back``)."""
    rows = _orient_edges_by_degree(legs.frame, nodes).unionByName(
        nodes.frame, allowMissingColumns=True
    )
    # Raw rows are cheaper to shuffle than partially aggregated lists but large in memory, so the partition count
    # scales with the row count, capped at the session's shuffle partitions for each of the two lists.
    n_partitions = min(
        legs.n_rows // LEGS_PER_TASK + 1, 2 * get_shuffle_partitions(rows.sparkSession)
    )
    collect_expr = "collect_list(struct(partner AS node, weight))"
    return save(
        rows.repartition(n_partitions, "node")
        .groupBy("node")
        .agg(
            F.max("code").alias("code"),
            expr(f"{collect_expr} FILTER (WHERE is_upward) AS onward"),
            expr(f"{collect_expr} FILTER (WHERE NOT is_upward) AS back"),
        )
    )


def _close_triangles(
    adjacency: Saved, leg_column: str, reverse_column: str
) -> DataFrame:
    """For each leg in ``leg_column``, find every ``node`` that closes a cycle and outranks both endpoints by degree.

    The ``reverse_column`` list of the lower-degree endpoint (``quieter``) is pruned to the nodes that outrank
    the higher-degree endpoint (``busier``) before it is joined to that endpoint.
    """
    lower_nodes = adjacency.frame.where(size(reverse_column) > 0).withColumn(
        "own", map_from_entries(reverse_column)
    )
    legs = (
        lower_nodes.selectExpr("code AS quieter", "own", f"inline({leg_column})")
        .where("array_max(map_keys(own)) > node")
        .withColumn(
            "own", map_filter("own", lambda neighbour, _: neighbour > col("node"))
        )
    )
    upper_nodes = adjacency.where(f"size({leg_column}) > 0").select(
        "node", "code AS busier", f"map_from_entries({leg_column}) AS other"
    )
    joined = join_lookup(legs, upper_nodes, ["node"], spread_by=["quieter"])
    return joined.selectExpr(
        "*", "explode(array_intersect(map_keys(own), map_keys(other))) AS third"
    ).selectExpr(
        "quieter",
        "busier",
        "third AS node",
        "least(weight, own[third], other[third]) AS min_weight",
        "weight + own[third] + other[third] AS total_weight",
    )


def triangular_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find round trips through three locations that a vehicle could drive without an empty leg."""
    return find_triangles(read_table(spark, data_dir, "shipments"))
