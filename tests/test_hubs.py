"""Test sorting hub selection against a brute-force search on synthetic road networks."""

from itertools import combinations
from random import Random

import numpy as np

from freightflow.dispatch.hubs import choose_sorting_hubs
from tests.helpers import make_locations, rows, make_shipments


def test_hub_cost_is_within_five_percent_of_optimum(spark, tables):
    rng = Random(5)
    codes = [f"r{i:02}" for i in range(22)]
    roads = [
        (src, rng.randrange(src), rng.randint(1, 9))
        for src in [*range(1, 22), *range(5, 22, 2)]
    ]
    weights = [rng.choice([0, 1, 5, 20, 60]) for _ in codes]
    hours = np.where(np.eye(len(codes)), 0, np.inf)
    for src, dst, length in roads:
        hours[src, dst] = hours[dst, src] = min(hours[src, dst], length)
    for via in range(len(codes)):
        hours = np.minimum(hours, hours[:, [via]] + hours[via])

    data_dir = tables(
        locations=make_locations(**{code: code for code in codes}),
        shipments=make_shipments(*zip(codes, codes, weights)),
        roads=[
            (road_id, codes[src], codes[dst], None, length)
            for road_id, (src, dst, length) in enumerate(roads)
        ],
    )
    result = rows(choose_sorting_hubs(spark, data_dir))
    hubs = sorted({codes.index(hub) for _, _, hub, _ in result})
    assert len(hubs) == 5 and result == [
        (
            code,
            2 * weight,
            codes[hubs[region_hours[hubs].argmin()]],
            region_hours[hubs].min(),
        )
        for code, weight, region_hours in zip(codes, weights, hours)
    ]
    costs = {
        choice: hours[list(choice)].min(axis=0) @ weights
        for choice in combinations(range(len(codes)), 5)
    }
    assert costs[tuple(hubs)] <= 1.05 * min(costs.values())


def test_selects_hubs_from_heaviest_component_connected_via_regions_without_freight(
    spark, tables
):
    roads = [
        ("a", "idle", 2),
        ("b", "idle", 3),
        ("b", "c", 0),
        ("b", "c", None),
        ("c", None, 1),
        ("a", None, 1),
    ]
    data_dir = tables(
        locations=make_locations(a="a", b="b", c="c"),
        shipments=make_shipments(("a", "b", 2), ("b", "b", 1), ("c", "c", 3)),
        roads=[
            (road_id, src, dst, 1, hours)
            for road_id, (src, dst, hours) in enumerate(roads)
        ],
    )
    assert rows(choose_sorting_hubs(spark, data_dir, 1)) == [
        ("a", 2, "b", 5),
        ("b", 4, "b", 0),
        ("c", 6, None, None),
    ]
    assert rows(choose_sorting_hubs(spark, data_dir)) == [
        ("a", 2, "a", 0),
        ("b", 4, "b", 0),
        ("c", 6, None, None),
    ]
