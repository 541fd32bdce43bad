"""Tests for query thresholds and tie-breaking, with hand-calculated expected results. All data is synthetic."""

from datetime import date, timedelta

import pytest

from freightflow.dispatch.transfers import low_lane_reroute_advice
from freightflow.graph.tours import triangular_tours
from freightflow.models.rules import requirement_rules
from freightflow.plans.accounts import account_dashboard, dataset_flow_changes
from freightflow.plans.imbalance import persistent_imbalances
from freightflow.plans.network_quality import (
    dimension_audit,
    late_arrivals,
    suggest_missing_regions,
)
from freightflow.plans.timeline import region_day_anomalies
from tests.helpers import NOON, make_locations, rows, make_shipment, make_shipments

MONDAY = NOON.date()
EARLY, LATE = date(2024, 3, 1), date(2024, 3, 2)
REGIONS = make_locations(**{code: code * 2 for code in "abcde"})


@pytest.fixture
def run(spark, tables):
    return lambda query, **input_tables: rows(query(spark, tables(**input_tables)))


def make_weekly_legs(origin, destination, weights):
    """Build one leg per Monday starting at ``NOON``, skipping weeks whose weight is None."""
    timestamps = (NOON + timedelta(weeks=week) for week in range(len(weights)))
    return [
        (origin, destination, weight, ts)
        for weight, ts in zip(weights, timestamps)
        if weight is not None
    ]


def booked(legs):
    return [
        make_shipment(shipment_id, *leg, at=booked_at)
        for shipment_id, (*leg, booked_at) in enumerate(legs)
    ]


def test_shipment_is_late_only_when_delay_exceeds_600_whole_seconds(run):
    delays = [0, 600, 600.999999, 601, -5, 596]
    shipments = booked(
        [
            *(("a", "b", NOON - timedelta(seconds=seconds)) for seconds in delays),
            ("a", "b", None),
        ]
    )
    assert run(late_arrivals, shipments=shipments) == [(MONDAY, 6, 2, 601)]


def test_imbalance_streak_includes_33_percent_and_ends_on_empty_or_below_threshold_week(
    run,
):
    outbound = make_weekly_legs(
        "a", "b", [100, 100, 100, None, 100, 100, 100, 100, 100]
    )
    inbound = make_weekly_legs("b", "a", [67, None, 10, None, 0, 0, 68, 0, 0])
    assert run(
        persistent_imbalances, locations=REGIONS, shipments=booked(outbound + inbound)
    ) == [("aa", "bb", MONDAY, MONDAY + timedelta(weeks=2), 3, 33 + 100 + 90)]


def test_daily_anomaly_requires_positive_spread_and_deviation_above_five_times_spread(
    run,
):
    legs = make_weekly_legs(
        "a", "a", [98, 100, 100, 100, 102, 110, 89]
    ) + make_weekly_legs("b", "b", [5, 5, 5, 5, 5, 5, 900])
    assert run(region_day_anomalies, locations=REGIONS, shipments=booked(legs)) == [
        ("aa", MONDAY + timedelta(weeks=6), 89, 100.0, 2.0)
    ]


def test_dimension_audit_uses_latest_location_records_and_ignores_nulls(run):
    location_rows = [("moved", "aa"), ("moved", "xx"), ("void", "aa"), ("void", None)]
    location_rows += [("same", "bb"), ("same", "bb"), (None, "aa")]
    assert run(
        dimension_audit,
        locations=[(seq, *row) for seq, row in enumerate(location_rows)],
        regions=[("aa",), ("aa",), ("bb",), (None,), (None,)],
        shipments=make_shipments(("moved", None), ("unlisted", "void")),
    ) == [
        ("conflicting_regions", "moved", 2),
        ("idle_location", "same", 2),
        ("no_region", "void", 2),
        ("repeated_region", "aa", 2),
        ("unlisted_region", "xx", 1),
        ("unused_region", "aa", 2),
    ]


def test_region_suggestion_counts_distinct_partners_and_breaks_ties_by_lowest_region_code(
    run,
):
    shipments = make_shipments(
        ("x", "b"), ("b", "x"), ("x", "b"), ("a", "x"), ("x", "y")
    )
    suggestions = run(suggest_missing_regions, locations=REGIONS, shipments=shipments)
    assert suggestions == [("x", "aa", 1, 2), ("y", None, 0, 0)]


def test_reroute_allows_lane_at_low_threshold_and_breaks_ties_by_lowest_region_code(
    run,
):
    """Totals range from 0 to 1000, so the Low threshold is 16."""
    lanes = [
        ("a", "b", 0),
        ("a", "c", 1000),
        ("c", "b", 16),
        ("d", "a", 16),
        ("b", "d", 20),
        ("a", "e", 15),
    ]
    assert run(
        low_lane_reroute_advice, locations=REGIONS, shipments=make_shipments(*lanes)
    ) == [("aa", "bb", 0, "cc", 16), ("aa", "ee", 15, None, None)]


def test_tour_requires_positive_weight_on_every_leg(run):
    forward = [("b", "c", 2), ("c", "a", 3), ("a", "b", 0), ("a", "b", 4)]
    backward = [("a", "c", 5), ("c", "b", 5), ("b", "a", 0)]
    shipments = make_shipments(*forward, *backward, ("a", "a", 1))
    assert run(triangular_tours, shipments=shipments) == [("a", "b", "c", 2, 9)]


@pytest.mark.parametrize(
    ("n_others", "expected"), [(995, [("cold", "dry", 1, 0.5, 125.0)]), (996, [])]
)
def test_association_rule_confidence_and_support_thresholds_are_inclusive(
    run, n_others, expected
):
    baskets = [
        [" Cold", "dry", "dry"],
        ["cold"],
        *[["dry"]] * 3,
        ["not a word"],
        [],
        *[["other"]] * n_others,
    ]
    shipments = [
        make_shipment(i, "a", "b", requirements=basket)
        for i, basket in enumerate(baskets)
    ]
    assert run(requirement_rules, shipments=shipments) == expected


def test_latest_result_is_selected_by_date_then_id(run):
    results = [
        (9, 1, "older", EARLY),
        (3, 1, "tied3", LATE),
        (4, 2, "tied4", LATE),
        (8, None, "alone", LATE),
    ]
    assert run(
        account_dashboard,
        accounts=[(1, "ann", NOON), (2, "idle", NOON)],
        input_datasets=[
            (1, 1, "first", EARLY, EARLY),
            (2, 1, "empty", EARLY, LATE),
            (3, None, "other", LATE, LATE),
        ],
        result_datasets=[(*result, LATE, "", []) for result in results],
        order_lines=[
            (1, "first", 0, "é"),
            (2, "first", 1, ""),
            (3, "other", 0, "x"),
            (4, "First", 0, "x"),
        ],
    ) == [(1, "ann", 2, 2, 4, 3, "tied4"), (2, "idle", 0, 0, 0, 0, None)]


def uploads(**orders_by_serial):
    """Build same-day uploads for one account, in argument order, from ``(origin, destination, *weights)`` tuples."""
    order_lines = [
        (
            serial,
            0,
            f"{origin}\t{destination}\t1\t\t"
            + ";".join(f"1,1,1,{weight}" for weight in weights),
        )
        for serial, orders in orders_by_serial.items()
        for origin, destination, *weights in orders
    ]
    location_lines = [
        (serial, f"{code}\t{code * 2}") for serial in orders_by_serial for code in "ab"
    ]
    return {
        "input_datasets": [
            (i, 1, serial, EARLY, LATE) for i, serial in enumerate(orders_by_serial)
        ],
        "order_lines": [(i, *line) for i, line in enumerate(order_lines)],
        "location_lines": [(i, *line) for i, line in enumerate(location_lines)],
    }


def test_flow_changes_omit_unchanged_flows_and_treat_empty_upload_as_zero_weight(run):
    first = [("a", "b", 5), ("a", "a", 2)]
    second = [("a", "b", 2, 3), ("b", "a", 0), ("a", "x", 9)]
    input_tables = uploads(first=first, again=second, empty=[])
    assert run(dataset_flow_changes, **input_tables) == [
        (1, "aa", "aa", 0, 2, 0, -2),
        (2, "aa", "bb", 1, 5, 0, -5),
    ]


def test_bigint_overflow_returns_null_without_affecting_other_flows(run):
    max_bigint = 2**63 - 1
    input_tables = uploads(
        first=[("a", "b", max_bigint)],
        again=[("a", "b", max_bigint, 3), *[("b", "a", max_bigint)] * 2, ("a", "a", 1)],
    )
    assert run(dataset_flow_changes, **input_tables) == [
        (1, "aa", "aa", 0, 0, 1, 1),
        (1, "aa", "bb", 0, max_bigint, None, 3),
        (1, "bb", "aa", 0, 0, None, None),
    ]
