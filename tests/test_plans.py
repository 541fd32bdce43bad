"""Test the physical plan properties that the core analyses depend on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from freightflow.graph import zones
from freightflow.operators import joins
from freightflow.operators.ordering import (
    SINGLE_BLOCK_ROWS_KEY,
    sum_preceding,
    with_running_aggregates,
)
from freightflow.plans import lanes
from freightflow.session import setting
from freightflow.sql_statements import load_statement
from tests.helpers import assert_same_result, entry_points, make_shipments


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plans_run(spark, plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame that the test writes or checkpoints."""
    plans = []

    def patch_action(cls, method_name, get_df):
        original_action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(plan_of(get_df(self)))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(type(spark.range(0)), "checkpoint", lambda df: df)
    for file_format in ("parquet", "text"):
        patch_action(DataFrameWriter, file_format, lambda writer: writer._df)
    return plans


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_lane_flows_use_one_pruned_scan_and_one_shuffle_of_partial_sums(
    spark, small_dir, plan_of
):
    plan = plan_of(lanes.lane_flows(spark, small_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<origin:string,destination:string,packages:array<struct<weight:bigint>>>"
    ]
    assert extract_plan_operators(plan).count("Exchange") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    ("max_hashed_bytes", "operator"),
    [(10**6, "ShuffledHashJoin"), (0, "SortMergeJoin")],
)
def test_large_lookup_uses_salted_shuffle_join(
    spark, as_if_large, odd_dir, plan_of, monkeypatch, max_hashed_bytes, operator
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", max_hashed_bytes)
    flows = lanes.lane_flows(spark, odd_dir)
    plan = plan_of(flows)
    assert extract_plan_operators(plan).count(operator) == 2
    assert len(re.findall(r"hashpartitioning\(\w+#\d+, _salt", plan)) == 4
    assert_same_result(flows, odd_dir, load_statement("lane_flows"))


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("top_unbalanced_lanes", "TakeOrderedAndProject"),
        ("sample_shipments", "TakeOrderedAndProject"),
        ("requirement_lanes", "WindowGroupLimit"),
        ("predict_destinations", "WindowGroupLimit"),
    ],
)
def test_top_n_queries_apply_limit_before_shuffle(
    spark, small_dir, plan_of, name, operator
):
    assert operator in extract_plan_operators(
        plan_of(entry_points()[name](spark, small_dir))
    )


def test_lane_report_reads_materialized_lanes_without_nested_loop_joins(
    spark, small_dir, plan_of
):
    plan = plan_of(lanes.lane_report(spark, small_dir))
    assert not re.search("shipments.parquet|NestedLoop|Cartesian|Python", plan)


def test_running_totals_shuffle_rows_once(spark, as_if_large, plans_run, plan_of):
    df = spark.range(1000).selectExpr("id", "id % 3 AS key", "string(id) AS payload")
    result = with_running_aggregates(
        df, order=["id"], within=["key"], total=sum_preceding(col("id"))
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", "".join([*plans_run, plan_of(result)])
    )
    assert sum("payload" in columns for columns in exchange_inputs) == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("ingest_shipments", "order_lines"),
        ("summary_report_job", "order_lines"),
        ("lane_report_job", "order_lines"),
        ("write_shipment_shards", "shipments"),
        ("predict_duration", "locations"),
    ],
)
def test_job_scans_source_table_once(spark, small_dir, plans_run, plan_of, name, table):
    result = entry_points()[name](spark, small_dir)
    assert (
        len(
            re.findall(
                rf"Location: .*/{table}\.parquet",
                "".join([*plans_run, plan_of(result)]),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "late_arrivals",
        "load_consolidation",
        "backhaul_candidates",
        "similar_origins",
        "location_lane_ranking",
    ],
)
def test_block_lookup_is_not_inlined_into_filters(
    spark, small_dir, plans_run, plan_of, name
):
    with setting(spark, SINGLE_BLOCK_ROWS_KEY, "0"):
        result = entry_points()[name](spark, small_dir)
    plans = "".join([*plans_run, plan_of(result)])
    assert "_block" in plans
    assert all(
        condition.count("Subquery") <= 1
        for condition in re.findall("Condition : .*", plans)
    )


def test_location_lane_ranking_uses_columnar_scan_of_materialized_lanes(
    spark, small_dir, plan_of
):
    plan = plan_of(entry_points()["location_lane_ranking"](spark, small_dir))
    assert (
        "ReadSchema: struct<location_a:string,location_b:string,weight_ab:bigint,weight_ba:bigint>"
        in plan
    )
    assert "shipments.parquet" not in plan


def test_routing_shuffles_and_writes_full_shipment_rows_once(
    spark, as_if_large, odd_dir, plans_run
):
    result = entry_points()["attach_regions"](spark, odd_dir)
    (plan,) = (plan for plan in plans_run if "packages#" in plan)
    assert (
        sum(
            "packages#" in columns
            for columns in re.findall(r"\) Exchange\nInput .*", plan)
        )
        == 1
    )
    assert "Sort" not in extract_plan_operators(plan)
    assert_same_result(result, odd_dir, load_statement("attach_regions"))


def test_routing_handles_lookup_too_large_for_grid_join(
    spark, as_if_large, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 1)
    assert_same_result(
        entry_points()["attach_regions"](spark, odd_dir),
        odd_dir,
        load_statement("attach_regions"),
    )


def test_duplicate_detection_prefilters_by_fingerprint_then_compares_exactly(
    spark, tables, plan_of
):
    """Spark's hash functions skip nulls, so the first three shipments have the same fingerprint."""
    data_dir = tables(
        shipments=make_shipments(("a", None), (None, "a"), ("a", None), ("a", "b"))
    )
    result = entry_points()["repeated_shipments"](spark, data_dir)
    assert "LeftSemi" in plan_of(result)
    assert result.collect() == [(0, 2, 2, "a", None)]


def test_single_shuffle_zone_assignment_matches_two_shuffle_hub_path(
    spark, small_dir, plans_run, monkeypatch
):
    proposed = set(zones.propose_regions(spark, small_dir).collect())
    assert re.search(
        r"hashpartitioning\(dst#\w+, \d+\), REPARTITION_BY_COL", "".join(plans_run)
    )
    monkeypatch.setattr(zones, "HUB_DEGREE", 8)
    assert set(zones.propose_regions(spark, small_dir).collect()) == proposed
