"""Plan loaded trips and empty repositioning moves for inter-region freight.

Cost is measured in vehicle days. The number of loaded trips is fixed, so savings come from taking the
fastest route and from repositioning surplus vehicles to nearby regions with a deficit instead of
returning them to their origin.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, xxhash64

from freightflow.dispatch.loads import VEHICLE_CAPACITY
from freightflow.errors import BadInputError
from freightflow.functions.reshape import explode_to_two_rows
from freightflow.graph.routes import find_shortest_region_routes, get_modal_transit_days
from freightflow.operators.lanes import aggregate_flows
from freightflow.operators.routing import FLOW, read_lookup, route_shipments
from freightflow.sources.scratch import Saved, save, save_as_table
from freightflow.sources.tables import literal_table, read_table

# Fallback for lanes with no valid shipment duration in either direction.
DEFAULT_TRANSIT_DAYS = 5


def plan_vehicles(
    shipments_df: DataFrame, lookup: Saved, capacity: int = VEHICLE_CAPACITY
) -> DataFrame:
    """Return one row per move ``kind`` (``loaded`` or ``empty``), origin region and destination region.

    Loaded moves carry all inter-region freight, and empty moves balance each region's inbound and
    outbound vehicle counts. ``stops`` lists the regions along the route.
    """
    flows_df = aggregate_flows(route_shipments(shipments_df, lookup)).where(
        "origin_region <> destination_region AND weight > 0"
    )
    loaded_moves_df = save(
        flows_df.selectExpr(
            *FLOW, f"(weight - 1) DIV {capacity} + 1 AS n_vehicles", "weight"
        )
    ).frame
    routes_df = find_shortest_region_routes(
        _build_bidirectional_lanes(
            loaded_moves_df, get_modal_transit_days(shipments_df, lookup)
        )
    )
    empty_moves_df = reposition_vehicles(
        _get_vehicle_deltas(loaded_moves_df), routes_df.select(*FLOW, "days")
    )
    moves_df = loaded_moves_df.selectExpr("'loaded' AS kind", "*").unionByName(
        empty_moves_df.selectExpr("'empty' AS kind", "*", "0L AS weight")
    )
    return moves_df.join(routes_df, list(FLOW)).selectExpr(
        "kind",
        *FLOW,
        "array_join(stops, ' > ') AS stops",
        "days",
        "n_vehicles",
        "weight",
        "double(n_vehicles) * days AS vehicle_days",
    )


def reposition_vehicles(balances_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Move ``n_vehicles`` from surplus regions (positive ``spare``) to deficit regions (negative), nearest first.

    In each iteration, surplus regions offer vehicles to the nearest deficit regions, which accept the
    nearest offers. This greedy matching is not guaranteed to minimize cost.
    """
    moves_df = literal_table(
        routes_df.sparkSession,
        "origin_region string, destination_region string, n_vehicles bigint",
    )
    while (imbalances := save_as_table(_aggregate_net_balances(balances_df))).n_rows:
        supply = imbalances.where("spare > 0").select(
            "region AS origin_region", "spare"
        )
        demand = imbalances.where("spare < 0").select(
            "region AS destination_region", "-spare AS needed"
        )
        accepted = save(
            routes_df.join(supply.for_join, "origin_region")
            .join(demand.for_join, "destination_region")
            .withColumn(
                "offered",
                _allocate_nearest_first("needed", out_of="spare", by="origin_region"),
            )
            .where("offered > 0")
            .select(
                *FLOW,
                _allocate_nearest_first(
                    "offered", out_of="needed", by="destination_region"
                ).alias("n_vehicles"),
            )
            .where("n_vehicles > 0")
        )
        if not accepted.n_rows:
            raise BadInputError(
                "some regions with spare vehicles have no route to a region that lacks them"
            )
        moves_df = moves_df.unionByName(accepted.frame)
        balances_df = imbalances.frame.unionByName(_get_vehicle_deltas(accepted.frame))
    return moves_df.groupBy(*FLOW).agg(expr("sum(n_vehicles) AS n_vehicles"))


def _allocate_nearest_first(requested_col: str, out_of: str, by: str) -> Column:
    """Allocate each region's ``out_of`` quantity across its requests, nearest first.

    Ties are broken by a hash so that equidistant regions do not all select the same partner.
    """
    window = Window.partitionBy(by).orderBy("days", xxhash64(*FLOW), *FLOW)
    preceding_total = F.sum(requested_col).over(window) - col(requested_col)
    return least(col(requested_col), col(out_of) - preceding_total)


def _get_vehicle_deltas(moves_df: DataFrame) -> DataFrame:
    return moves_df.select(
        explode_to_two_rows(region=FLOW, spare=("-n_vehicles", "n_vehicles"))
    )


def _aggregate_net_balances(balances_df: DataFrame) -> DataFrame:
    return (
        balances_df.groupBy("region")
        .agg(expr("sum(spare) AS spare"))
        .where("spare <> 0")
    )


def _build_bidirectional_lanes(
    loaded_moves_df: DataFrame, legs_df: DataFrame
) -> DataFrame:
    """Return both directions of every active lane. A missing modal duration falls back to the reverse direction's."""
    observed_df = legs_df.selectExpr("*", "0 AS doubt")
    defaults_df = loaded_moves_df.selectExpr(
        *FLOW, f"{DEFAULT_TRANSIT_DAYS}L AS direct_days", "2 AS doubt"
    )
    bidirectional_df = observed_df.unionByName(defaults_df).select(
        explode_to_two_rows(
            origin_region=FLOW,
            destination_region=FLOW[::-1],
            doubt=("doubt", "doubt + 1"),
        ),
        "direct_days",
    )
    return bidirectional_df.groupBy(*FLOW).agg(
        expr("min_by(direct_days, doubt) AS direct_days")
    )


def route_planning_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend low-cost vehicle routes and empty repositioning moves for inter-region freight."""
    return plan_vehicles(
        read_table(spark, data_dir, "shipments"), read_lookup(spark, data_dir)
    )
