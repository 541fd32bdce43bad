"""Test edge cases and invariants of the lane analysis."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from freightflow.functions.balance import LaneThresholds
from freightflow.operators.lanes import rank_unbalanced, aggregate_lanes
from freightflow.operators.routing import read_lookup, read_routed, route_shipments
from freightflow.plans import lanes
from freightflow.sources.tables import read_table
from tests.helpers import make_locations, rows, make_shipments

THREE_REGIONS = make_locations(a="aa", b="bb", c="cc")


def test_equal_totals_are_all_in_high_band(spark, tables):
    data_dir = tables(
        locations=THREE_REGIONS, shipments=make_shipments(("a", "b", 5), ("c", "a", 5))
    )
    assert rows(lanes.lanes_by_volume(spark, data_dir), "band") == [
        ("High",),
        ("High",),
    ]


def test_zero_weight_lane_affects_thresholds_but_is_not_unbalanced(spark, tables):
    data_dir = tables(
        locations=THREE_REGIONS,
        shipments=make_shipments(("a", "b", 0), ("a", "c", 1000)),
    )
    assert rows(lanes.volume_thresholds(spark, data_dir)) == [(0, 1000, 630.0, 16.0)]
    assert rows(lanes.unbalanced_lanes(spark, data_dir)) == [
        ("aa", "cc", 1000, 0, 1000)
    ]


def test_intra_region_freight_appears_only_in_hidden_list(spark, tables):
    data_dir = tables(locations=THREE_REGIONS, shipments=make_shipments(("a", "a", 7)))
    assert rows(lanes.lane_report(spark, data_dir)) == [
        ("Hidden", 1, "aa", "aa", 7, 0, 7)
    ]


def test_top_n_ties_are_broken_by_ascending_region_code(spark, tables):
    destinations = [f"r{i:02}" for i in range(61)]
    data_dir = tables(
        locations=make_locations(hub="hub", **{code: code for code in destinations}),
        shipments=make_shipments(
            *(("hub", code, 9) for code in reversed(destinations))
        ),
    )
    assert rows(
        lanes.top_unbalanced_lanes(spark, data_dir), "rank", "region_b"
    ) == list(enumerate(destinations[:60], start=1))


def test_uses_latest_location_record_even_if_region_is_null(spark, tables):
    locations = [
        (3, "a", "new"),
        (1, "a", "old"),
        (2, "b", "bb"),
        (4, "b", None),
        (5, "c", "cc"),
    ]
    data_dir = tables(
        locations=locations, shipments=make_shipments(("a", "b", 1), ("a", "c", 2))
    )
    assert rows(lanes.directed_flows(spark, data_dir)) == [("new", "cc", 1, 2)]


def test_lane_thresholds_are_configurable(spark, tables):
    legs = [("a", "b", 100), ("b", "a", 80), ("a", "c", 5)]
    routed = read_routed(
        spark, tables(locations=THREE_REGIONS, shipments=make_shipments(*legs))
    )
    ranked_lanes = rank_unbalanced(
        aggregate_lanes(routed), rules=LaneThresholds(min_ratio=0.1, n_unbalanced=1)
    )
    assert rows(ranked_lanes) == [("aa", "bb", 100, 80, 20, 1)]


def test_total_lane_weight_equals_total_shipment_weight(spark, odd_dir):
    total_lane_weight = lanes.lane_flows(spark, odd_dir).agg(
        expr("sum(weight_ab + weight_ba)")
    )
    assert rows(total_lane_weight) == rows(
        read_routed(spark, odd_dir).agg(F.sum("weight"))
    )


def test_reversing_all_shipments_swaps_directional_weights(spark, odd_dir):
    swapped_columns = {"origin": col("destination"), "destination": col("origin")}
    reversed_lanes = aggregate_lanes(
        route_shipments(
            read_table(spark, odd_dir, "shipments").withColumns(swapped_columns),
            read_lookup(spark, odd_dir),
        )
    )
    assert rows(
        reversed_lanes.where("region_a <> region_b"),
        "region_a",
        "region_b",
        "weight_ba",
        "weight_ab",
    ) == rows(lanes.inter_region_lanes(spark, odd_dir))
