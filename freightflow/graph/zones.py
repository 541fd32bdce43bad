"""Community detection that redraws regions as zones of locations that exchange freight."""

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from freightflow.functions.draws import SeededRandom
from freightflow.graph.network import Graph, add_reverse_edges
from freightflow.graph.propagation import OutEdges
from freightflow.operators.joins import join_lookup
from freightflow.operators.routing import build_region_lookup
from freightflow.sources.scratch import Saved, save, save_as_table
from freightflow.sources.tables import read_tables

MOVE_FRACTION = 0.8
MAX_STALLED_STEPS = 2
HUB_DEGREE = 10_000


def detect_zones(
    shipments: DataFrame, locations: DataFrame, min_gain: float = 0.002
) -> DataFrame:
    """Return each linked location's current region and proposed ``zone_code``, the smallest code in the zone.

    Zones start as the current regions. In each iteration, locations move to the neighbouring zone with the
    highest modularity gain, as in the Louvain method; a seeded random sample is skipped so that neighbours
    do not swap zones indefinitely. The best assignment seen is returned once gains stay below ``min_gain``.
    """
    pairs = shipments.where("origin <> destination").selectExpr(
        "least(origin, destination) AS origin",
        "greatest(origin, destination) AS destination",
    )
    graph = Graph.of(save(pairs.distinct()))
    lookup = build_region_lookup(locations)
    neighbours = add_reverse_edges(graph.edges)
    degrees = save(
        neighbours.groupBy("dst").agg(expr("count(*) AS degree")), total=F.sum("degree")
    )
    # Self-loops keep each node's current zone as a candidate, even if none of its neighbours is in it.
    self_loops = degrees.frame.withColumn("src", col("dst"))
    edges = OutEdges(
        join_lookup(neighbours, degrees, ["dst"], spread_by=["src"]).unionByName(
            self_loops
        )
    )

    zones = best_zones = _initialize_zones(graph, degrees.renamed(dst="node"), lookup)
    best_modularity, n_stalled_steps = Fraction(-1), 0
    for iteration in count():
        if n_stalled_steps == MAX_STALLED_STEPS or not zones.n_rows:
            break
        next_zones, modularity = _apply_zone_moves(
            _evaluate_zone_moves(edges, zones, degrees.measures["total"]), iteration
        )
        n_stalled_steps = (
            0 if modularity >= best_modularity + min_gain else n_stalled_steps + 1
        )
        if modularity > best_modularity:
            best_zones, best_modularity = zones, modularity
        zones = next_zones
    zone_codes = graph.name_groups(
        best_zones.frame.selectExpr("node", "zone AS group"), "zone_code"
    )
    return zone_codes.join(lookup.for_join, "location_code", "left").select(
        "location_code", "region_code", "zone_code"
    )


def _initialize_zones(graph: Graph, degrees: Saved, lookup: Saved) -> Saved:
    """Return each ``node`` with its ``degree`` and its region's ``zone``, or a singleton zone if it has no region."""
    nodes = save(
        graph.nodes.frame.join(degrees.for_join, "node").join(
            lookup.for_join, "location_code", "left"
        )
    ).frame
    region_zones = save(nodes.groupBy("region_code").agg(expr("min(node) AS zone")))
    node_zones = join_lookup(
        nodes, region_zones, ["region_code"], how="left", spread_by=["node"]
    )
    return save(node_zones.selectExpr("node", "degree", "coalesce(zone, node) AS zone"))


def _evaluate_zone_moves(edges: OutEdges, zones: Saved, total_degree: int) -> DataFrame:
    """Return each node's ``best`` zone and current ``zone``, with the ``n_links`` into and ``volume`` of the current one."""
    volumes = save(zones.frame.groupBy("zone").agg(expr("sum(degree) AS volume")))
    with_volumes = join_lookup(
        zones.frame.drop("degree"), volumes, ["zone"], spread_by=["node"]
    )
    neighbour_zones = edges.join(Saved(with_volumes, zones.n_rows))
    is_hub = col("degree") > HUB_DEGREE
    # One shuffle by node serves both aggregations. Hubs are handled separately, as they have too many edges for one task.
    non_hub_choices = _select_best_zones(
        neighbour_zones.where(~is_hub).repartition("dst"), total_degree
    )
    return non_hub_choices.unionByName(
        _select_best_zones(neighbour_zones.where(is_hub), total_degree)
    )


def _select_best_zones(neighbour_zones: DataFrame, total_degree: int) -> DataFrame:
    """Count each node's edges into every candidate zone and select the zone with the highest modularity gain."""
    expected_links = (
        f"double(degree) * (volume - if(is_own, degree, 0)) / {total_degree}"
    )
    return (
        neighbour_zones.groupBy(expr("dst AS node"), "degree", "zone", "volume")
        .agg(expr("count_if(src <> dst) AS n_links"), expr("any(src = dst) AS is_own"))
        .groupBy("node", "degree")
        .agg(
            expr(
                f"max_by(zone, struct(n_links - {expected_links}, is_own, -zone)) AS best"
            ),
            *(
                max_by(name, "is_own").alias(name)
                for name in ("zone", "n_links", "volume")
            ),
        )
    )


def _apply_zone_moves(choices: DataFrame, iteration: int) -> tuple[Saved, Fraction]:
    """Return the updated zones and the modularity before the moves, computed exactly so that runs are deterministic."""
    may_move = SeededRandom(iteration, "node").uniform("move") < MOVE_FRACTION
    next_zones = save_as_table(
        choices.withColumn("zone", when(may_move, col("best")).otherwise(col("zone"))),
        total=F.sum("degree"),
        inside=F.sum("n_links"),
        squares=expr("sum(CAST(degree AS decimal(19, 0)) * volume)"),
    )
    total, n_internal, sum_squares = (
        int(next_zones.measures[name]) for name in ("total", "inside", "squares")
    )
    return next_zones.select("node", "degree", "zone"), Fraction(
        n_internal, total
    ) - Fraction(sum_squares, total**2)


def propose_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose zones whose locations are more densely connected than those of the current regions."""
    return detect_zones(*read_tables(spark, data_dir, "shipments", "locations"))
