"""Tests for the constraints and cost of load consolidation and vehicle route plans."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightflow.dispatch.loads import load_consolidation, pack_histogram
from freightflow.dispatch.vehicles import route_planning_advice
from freightflow.operators.joins import join_lookup
from tests.helpers import NOON, make_locations, rows, select, make_shipment


def first_fit_decreasing(weights, capacity):
    loads = []
    for weight in sorted(weights, reverse=True):
        target_load = next(
            (load for load in loads if sum(load) + weight <= capacity), None
        )
        if target_load is None:
            loads.append([weight])
        else:
            target_load.append(weight)
    return loads


@settings(derandomize=True, database=None, max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 13), max_size=60))
def test_pack_histogram_matches_first_fit_decreasing(weights):
    loads = defaultdict(list)
    for size, first_rank, last_rank, per_load, first_load in pack_histogram(
        Counter(weights), capacity=12
    ):
        for rank in range(first_rank, last_rank + 1):
            loads[first_load + (rank - first_rank) // per_load].append(size)
    assert loads == dict(enumerate(first_fit_decreasing(weights, 12), start=1))


def assert_well_packed(spark, data_dir):
    assignments = rows(load_consolidation(spark, data_dir))
    shipments_sql = "SELECT shipment_id, origin_region, booked_at::DATE AS day, weight FROM routed_shipments"
    assert [row[:4] for row in assignments] == select(
        data_dir, f"{shipments_sql} WHERE day IS NOT NULL"
    )
    loads_by_region_day = defaultdict(lambda: defaultdict(list))
    for _, region, day, weight, load_no in assignments:
        loads_by_region_day[region, day][load_no].append(weight)
    for loads in loads_by_region_day.values():
        assert sorted(loads) == list(range(1, len(loads) + 1))
        assert all(sum(load) <= 250 or len(load) == 1 for load in loads.values())
        assert len(loads) == 1 or sum(sorted(map(sum, loads.values()))[:2]) > 250


def test_load_consolidation_on_sample_tables(spark, small_dir):
    assert_well_packed(spark, small_dir)


def test_load_consolidation_with_skewed_day(spark, as_if_large, tables):
    weights = [0, 1, 60, 125, 126, 250, 251, 900, -1, 7, 7]
    peak_shipments = [
        make_shipment(i, "a", "a", weights[i % len(weights)]) for i in range(5000)
    ]
    other_shipments = [
        make_shipment(-1, "a", "a", 0, at=NOON + timedelta(1)),
        make_shipment(-2, "a", "a", 3, at=None),
    ]
    assert_well_packed(
        spark,
        tables(
            locations=make_locations(a=""), shipments=peak_shipments + other_shipments
        ),
    )


def test_plan_join_does_not_fan_out_when_one_size_spans_multiple_loads(
    spark, tables, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        "freightflow.dispatch.loads.join_lookup",
        lambda *args, **kwargs: joined_dfs.append(join_lookup(*args, **kwargs))
        or joined_dfs[-1],
    )
    weights = [*range(230, 250), *[1] * 300]
    shipments = [make_shipment(i, "a", "a", weight) for i, weight in enumerate(weights)]
    assert_well_packed(
        spark, tables(locations=make_locations(a="A"), shipments=shipments)
    )
    assert [df.count() for df in joined_dfs] == [len(weights)]


def test_repositions_surplus_vehicles_to_nearest_deficit_region(spark, tables):
    legs = [("a", "b", 500, 5), ("c", "d", 251, 5), ("b", "c", 0, 1), ("a", "d", 0, 1)]
    data_dir = tables(
        locations=make_locations(a="A", b="B", c="C", d="D"),
        shipments=[
            make_shipment(i, *leg[:3], duration=leg[3]) for i, leg in enumerate(legs)
        ],
    )
    assert rows(
        route_planning_advice(spark, data_dir),
        "kind",
        "stops",
        "n_vehicles",
        "vehicle_days",
    ) == [
        ("empty", "B > C", 2, 2),
        ("empty", "D > A", 2, 2),
        ("loaded", "A > B", 2, 10),
        ("loaded", "C > D", 2, 10),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_route_plan_covers_all_flows_and_balances_vehicles(spark, data_dir):
    plan = route_planning_advice(spark, data_dir).collect()
    loaded = {
        (move.origin_region, move.destination_region): move
        for move in plan
        if move.kind == "loaded"
    }
    flows_sql = "SELECT * EXCLUDE (n_shipments) FROM flow_totals WHERE origin_region <> destination_region"
    assert sorted((*flow, move.weight) for flow, move in loaded.items()) == select(
        data_dir, f"{flows_sql} AND weight > 0"
    )
    assert all(
        0 <= 250 * move.n_vehicles - move.weight < 250 for move in loaded.values()
    )

    balance = Counter()
    for move in plan:
        stops = move.stops.split(" > ")
        assert (stops[0], stops[-1]) == (move.origin_region, move.destination_region)
        for source, target in pairwise(stops):
            balance.update({source: -move.n_vehicles, target: move.n_vehicles})
    assert not any(balance.values())

    n_backhaul = Counter(
        {(target, source): move.n_vehicles for (source, target), move in loaded.items()}
    )
    empty_return_cost = sum(
        max(move.n_vehicles - n_backhaul[flow], 0) * move.days
        for flow, move in loaded.items()
    )
    assert (
        sum(move.vehicle_days for move in plan if move.kind == "empty")
        <= empty_return_cost
    )
