"""Fastest routes with transfers, from the busiest location and between all regions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from freightflow.graph.network import Graph
from freightflow.graph.propagation import OutEdges, propagate_min_labels
from freightflow.operators.routing import ENDPOINTS, FLOW, read_lookup, with_regions
from freightflow.session import repartition_across_cores
from freightflow.sources.scratch import Saved, save
from freightflow.sources.tables import read_table


def find_shortest_routes_from_hub(shipments: DataFrame) -> DataFrame:
    """Find the shortest path in ``days`` from the origin with the most shipments to every reachable location.

    Each leg is weighted by its minimum agreed duration. Ties between routes are broken by the
    fewest legs, then by the smallest ``previous_stop``.
    """
    min_days = expr("min(if(duration >= 0, duration, NULL)) AS days")
    pairs = save(shipments.groupBy(*ENDPOINTS).agg(min_days, expr("count(*) AS n")))
    origin_counts = (
        pairs.frame.where("origin IS NOT NULL")
        .groupBy("origin")
        .agg(expr("sum(n) AS n"))
    )
    hub = origin_counts.orderBy(desc("n"), "origin").limit(1).select("origin").scalar()
    graph = Graph.of(pairs.select(*ENDPOINTS, "days"))
    initial_labels = graph.nodes.frame.where(col("location_code") == hub).selectExpr(
        "node", "struct(0L AS days, 0L AS n_legs, bigint(NULL) AS previous) AS label"
    )
    next_label = _extend_route_label("days", "src AS previous")
    routes = propagate_min_labels(
        OutEdges(graph.edges.where("days IS NOT NULL")), initial_labels, next_label
    )
    routes_with_codes = graph.with_codes(
        routes.select("node", "label.*"), node="location_code", previous="previous_stop"
    )
    return routes_with_codes.select("location_code", "days", "n_legs", "previous_stop")


def get_modal_transit_days(shipments: DataFrame, lookup: Saved) -> DataFrame:
    """Return ``direct_days`` for each flow between regions: the most frequent duration, or the smallest on ties."""
    inter_region = with_regions(shipments.where("duration >= 0"), lookup).where(
        "origin_region <> destination_region"
    )
    duration_counts = inter_region.groupBy(*FLOW, "duration").agg(expr("count(*) AS n"))
    return duration_counts.groupBy(*FLOW).agg(
        expr("min_by(duration, struct(-n, duration)) AS direct_days")
    )


def find_shortest_region_routes(legs: DataFrame) -> DataFrame:
    """Find the shortest path and its ``stops`` for all connected region pairs, minimizing ``days``, then leg count."""
    repartitioned = repartition_across_cores(legs, "destination_region")
    edges = OutEdges(
        repartitioned.selectExpr(
            "origin_region AS src", "destination_region AS dst", "direct_days"
        )
    )
    initial_labels = (
        edges.edges.select("src")
        .distinct()
        .selectExpr(
            "src AS origin_region",
            "src AS node",
            "struct(0L AS days, 0L AS n_legs, array(src) AS stops) AS label",
        )
    )
    next_label = _extend_route_label(
        "direct_days", "concat(label.stops, array(dst)) AS stops"
    )
    routes = propagate_min_labels(
        edges, initial_labels, next_label, within=["origin_region"]
    )
    return routes.where("node <> origin_region").selectExpr(
        "origin_region", "node AS destination_region", "label.*"
    )


def _extend_route_label(days_column: str, path_expr: str) -> Column:
    """Extend a route's label by one leg. Return null, discarding the route, if its days overflow 64 bits."""
    days = f"try_add(label.days, {days_column})"
    return expr(
        f"if({days} IS NULL, NULL, struct({days} AS days, label.n_legs + 1 AS n_legs, {path_expr}))"
    )


def fastest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest route from the busiest origin to every reachable location."""
    return find_shortest_routes_from_hub(read_table(spark, data_dir, "shipments"))


def region_fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region pair's fastest route with its modal direct transit time to show where transfers are faster."""
    legs = save(
        get_modal_transit_days(
            read_table(spark, data_dir, "shipments"), read_lookup(spark, data_dir)
        )
    )
    return (
        find_shortest_region_routes(legs.frame)
        .drop("stops")
        .join(legs.for_join, list(FLOW), "left")
    )
