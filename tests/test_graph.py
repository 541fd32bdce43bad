"""Test the graph algorithms against simple single-machine reference implementations."""

import heapq
from collections import Counter, defaultdict

import numpy as np
import pytest

from freightflow.graph import centrality, circulation, connectivity, routes, zones
from tests.helpers import (
    sort_nulls_last,
    rows,
    parametrize_query,
    select,
    make_shipments,
    write_tables,
)

LEG_WEIGHTS_SQL = "SELECT origin, destination, sum(weight) FROM weighed_shipments WHERE origin <> destination GROUP BY ALL"


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    legs = [(f"{i:04}", f"{i + 1:04}") for i in range(2000)]
    return write_tables(
        tmp_path_factory.mktemp("chain"), shipments=make_shipments(*legs)
    )


@pytest.fixture(scope="module")
def ring_dir(tmp_path_factory):
    """Write a cycle long enough to trigger search shortcuts, with a dead-end path attached."""
    legs = [(f"{i:02}", f"{i + 1:02}") for i in range(42)] + [("39", "00")]
    return write_tables(
        tmp_path_factory.mktemp("ring"), shipments=make_shipments(*legs)
    )


def dijkstra(edges, start):
    """Return the minimum ``(days, n_legs, predecessor)`` per node reachable over ``(source, target, days)`` edges."""
    adjacency = defaultdict(list)
    for source, target, days in edges:
        adjacency[source].append((target, days))
    shortest, heap = {}, [(0, 0, None, start)]
    while heap:
        days, n_legs, predecessor, node = heapq.heappop(heap)
        if node not in shortest:
            shortest[node] = days, n_legs, predecessor
            for target, edge_days in adjacency[node]:
                heapq.heappush(heap, (days + edge_days, n_legs + 1, node, target))
    return shortest


def reference_components(data_dir, directed):
    pairs = select(data_dir, "SELECT DISTINCT origin, destination FROM shipments")
    edges = [
        (source, target, 0) for source, target in pairs if None not in (source, target)
    ]
    if not directed:
        edges += [(target, source, 0) for source, target, _ in edges]
    reachable = {
        code: dijkstra(edges, code)
        for code in {code for pair in pairs for code in pair} - {None}
    }
    components = {
        code: [other for other in targets if code in reachable[other]]
        for code, targets in reachable.items()
    }
    return sort_nulls_last(
        (code, min(component), len(component)) for code, component in components.items()
    )


@parametrize_query(connectivity.location_components, "small_dir", "sparse_dir")
def test_connected_components_match_reference(result, data_dir):
    assert result.rows == reference_components(data_dir, directed=False)


@parametrize_query(connectivity.location_components, "chain_dir")
def test_long_chain_forms_single_component(result):
    assert Counter(row[1:] for row in result.rows) == {("0000", 2001): 2001}


@parametrize_query(circulation.round_trip_groups, "small_dir", "sparse_dir", "ring_dir")
def test_round_trip_groups_match_strongly_connected_components(result, data_dir):
    assert result.rows == reference_components(data_dir, directed=True)


@parametrize_query(connectivity.network_backbone, "small_dir", "sparse_dir")
def test_backbone_is_maximum_spanning_forest(result, data_dir):
    lane_weights = Counter()
    for source, target, weight in select(data_dir, LEG_WEIGHTS_SQL):
        lane_weights[min(source, target), max(source, target)] += weight
    components = {code: {code} for lane in lane_weights for code in lane}
    expected = []
    for a, b in sorted(lane_weights, key=lambda lane: (-lane_weights[lane], lane)):
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
            expected.append((a, b, lane_weights[a, b]))
    assert result.rows == sorted(expected)


@parametrize_query(centrality.location_pagerank, "small_dir", "sparse_dir")
def test_pagerank_is_within_one_percent(result, data_dir):
    edges = [edge for edge in select(data_dir, LEG_WEIGHTS_SQL) if edge[2] > 0]
    codes = sorted({code for edge in edges for code in edge[:2]})
    weights = np.zeros((len(codes), len(codes)))
    for source, target, weight in edges:
        weights[codes.index(target), codes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(codes)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(system, np.full(len(codes), 0.15 / len(codes)))
    scores = dict(result.rows)
    assert scores == pytest.approx(dict(zip(codes, exact)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


@parametrize_query(routes.fastest_routes_from_hub, "small_dir", "sparse_dir")
def test_hub_routes_match_dijkstra(result, data_dir):
    ((hub,),) = select(data_dir, "SELECT mode(origin) FROM shipments")
    edges = select(
        data_dir,
        "SELECT origin, destination, duration FROM shipments WHERE origin <> destination AND duration >= 0",
    )
    expected = [(code, *route) for code, route in dijkstra(edges, hub).items()]
    assert result.rows == sort_nulls_last(expected)


def test_isolated_hub_reaches_only_itself(spark, tables):
    data_dir = tables(
        shipments=make_shipments(("b", "a"), ("", None), (None, "b"), (None, "b"))
    )
    assert rows(routes.fastest_routes_from_hub(spark, data_dir)) == [("", 0, 0, None)]


@parametrize_query(routes.region_fastest_routes, "small_dir", "sparse_dir")
def test_region_routes_match_dijkstra(result, data_dir):
    edges = select(
        data_dir,
        """SELECT o.region_code AS source, d.region_code AS target, duration
           FROM shipments
           JOIN current_regions o ON o.location_code = origin JOIN current_regions d ON d.location_code = destination
           WHERE duration >= 0 AND source <> target
           GROUP BY source, target, duration
           QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY count(*) DESC, duration) = 1""",
    )
    direct_days = {(source, target): days for source, target, days in edges}
    expected = [
        (source, target, days, n_legs, direct_days.get((source, target)))
        for source in {edge[0] for edge in edges}
        for target, (days, n_legs, _) in dijkstra(edges, source).items()
        if target != source
    ]
    assert result.rows == sort_nulls_last(expected)


def modularity(edges, community_by_node):
    volumes = Counter(community_by_node[code] for edge in edges for code in edge)
    n_internal_edges = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    )
    return n_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


@parametrize_query(zones.propose_regions, "small_dir", "sparse_dir")
def test_proposed_zones_have_higher_modularity_than_current_regions(result, data_dir):
    edges = select(
        data_dir,
        """SELECT DISTINCT least(origin, destination), greatest(origin, destination)
           FROM shipments WHERE origin <> destination""",
    )
    regions = dict(select(data_dir, "SELECT * FROM current_regions"))
    proposal = result.rows
    zone_by_location = {code: zone for code, _, zone in proposal}

    assert [row[:2] for row in proposal] == [
        (code, regions.get(code))
        for code in sorted({code for edge in edges for code in edge})
    ]
    assert all(
        zone <= code and zone_by_location[zone] == zone
        for code, zone in zone_by_location.items()
    )
    assert (
        modularity(edges, zone_by_location)
        >= modularity(
            edges, {code: regions.get(code, (code,)) for code in zone_by_location}
        )
        + 0.02
    )


@parametrize_query(zones.propose_regions, "sparse_dir")
def test_zones_are_independent_of_partitioning(spark, result, data_dir):
    assert rows(zones.propose_regions(spark, data_dir)) == result.rows
