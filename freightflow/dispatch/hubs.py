"""Select sorting hub regions to minimize freight-weighted road travel time.

This is the k-median problem. A beam search adds one hub at a time, then swaps individual hubs until
the beam converges. Only the top hub sets are collected to the driver. Each iteration scores all their
extensions in one aggregation over region-to-region travel times, which do not grow with shipment count.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, try_add

from freightflow.graph.network import add_reverse_edges
from freightflow.graph.propagation import OutEdges, propagate_min_labels
from freightflow.operators.lanes import aggregate_flows
from freightflow.operators.routing import FLOW, read_routed
from freightflow.sources.scratch import save
from freightflow.sources.tables import literal_table, read_table

N_HUBS = 5
BEAM_WIDTH = 12

Hubs = tuple[str, ...]


def assign_hubs(
    routed_df: DataFrame, roads_df: DataFrame, n_hubs: int = N_HUBS
) -> DataFrame:
    """Return each region's ``weight`` (sent plus received), assigned ``hub_region`` and travel ``hours``.

    Hubs are selected from the road network's connected component with the most freight weight. Regions
    outside that component get a null hub. Ties are broken by the smaller region code.
    """
    if n_hubs < 1:
        raise ValueError("there must be at least one hub")
    endpoints_df = aggregate_flows(routed_df).select(
        explode(array(*FLOW)).alias("region_code"), "weight"
    )
    weights_df = save(
        endpoints_df.groupBy("region_code").agg(expr("sum(weight) AS weight"))
    ).frame
    travel_times_df = save(
        _filter_to_heaviest_component(_get_shortest_travel_times(weights_df, roads_df))
    ).frame
    hub_times_df = travel_times_df.where(
        col("hub_region").isin(*_select_best_hubs(travel_times_df, n_hubs))
    )
    nearest_df = hub_times_df.groupBy("region_code").agg(
        expr("min(struct(hours, hub_region)) AS hub")
    )
    return weights_df.join(nearest_df, "region_code", "left").select(
        "region_code", "weight", "hub.hub_region", "hub.hours"
    )


def _get_shortest_travel_times(weights_df: DataFrame, roads_df: DataFrame) -> DataFrame:
    """Return each freight region's weight and minimum ``hours`` to every reachable ``hub_region`` with freight."""
    edges_df = (
        roads_df.where("hours > 0")
        .selectExpr("region_a AS src", "region_b AS dst", "hours")
        .dropna()
    )
    sources_df = weights_df.selectExpr(
        "region_code AS hub_region", "region_code AS node", "0L AS label"
    )
    distances_df = propagate_min_labels(
        OutEdges(add_reverse_edges(edges_df)),
        sources_df,
        try_add("label", "hours"),
        within=["hub_region"],
    )
    return distances_df.selectExpr(
        "hub_region", "node AS region_code", "label AS hours"
    ).join(weights_df, "region_code")


def _filter_to_heaviest_component(travel_times_df: DataFrame) -> DataFrame:
    component_weights_df = travel_times_df.groupBy("hub_region").agg(
        F.sum("weight").alias("weight")
    )
    representative = component_weights_df.selectExpr(
        "min_by(hub_region, struct(-weight, hub_region))"
    ).scalar()
    return travel_times_df.join(
        travel_times_df.where(col("hub_region") == representative).select(
            "region_code"
        ),
        "region_code",
        "semi",
    )


def _select_best_hubs(travel_times_df: DataFrame, n_hubs: int) -> Hubs:
    beam: list[Hubs] = [()]
    for _ in range(n_hubs):
        if not (expanded_beam := _expand_beam(travel_times_df, beam)):
            return beam[0]
        beam = expanded_beam
    seen_beams = []
    while beam not in seen_beams:
        seen_beams.append(beam)
        beam = _expand_beam(
            travel_times_df,
            sorted(
                {subset for hubs in beam for subset in combinations(hubs, n_hubs - 1)}
            ),
        )
    return beam[0]


def _expand_beam(travel_times_df: DataFrame, hub_sets: list[Hubs]) -> list[Hubs]:
    """Extend each of ``hub_sets`` by one hub and return the ``BEAM_WIDTH`` cheapest sets by weight times hours."""
    members = [(set_id, hub) for set_id, hubs in enumerate(hub_sets) for hub in hubs]
    members_df = broadcast(
        literal_table(
            travel_times_df.sparkSession, "number int, hub_region string", members
        )
    )
    if members:
        min_hours_df = (
            travel_times_df.join(members_df, "hub_region")
            .groupBy("number", "region_code")
            .agg(F.min("hours").alias("so_far"))
        )
        candidates_df = travel_times_df.join(min_hours_df, "region_code")
    else:
        candidates_df = travel_times_df.selectExpr(
            "*", "0 AS number", "hours AS so_far"
        )
    costs_df = candidates_df.groupBy("number", "hub_region").agg(
        expr("sum(double(weight) * least(hours, so_far)) AS cost")
    )
    ranked_df = costs_df.join(members_df, ["number", "hub_region"], "anti").orderBy(
        "cost", "number", "hub_region"
    )
    # Fetch extra rows to allow for duplicates: each set appears at most once per hub it contains.
    top_rows = ranked_df.take(BEAM_WIDTH * (len(hub_sets[0]) + 1))
    return list(
        dict.fromkeys(
            tuple(sorted((*hub_sets[row.number], row.hub_region))) for row in top_rows
        )
    )[:BEAM_WIDTH]


def choose_sorting_hubs(
    spark: SparkSession, data_dir: str, n_hubs: int = N_HUBS
) -> DataFrame:
    """Select sorting hubs by freight-weighted travel time and assign each region to its nearest hub."""
    return assign_hubs(
        read_routed(spark, data_dir), read_table(spark, data_dir, "roads"), n_hubs
    )
