"""Tests for triangular tours: parity with the reference SQL and shuffle volume. Edge-case shipments are synthetic."""

import random
from itertools import permutations

import pytest
from pyspark.sql.types import LongType, MapType

from freightflow.graph import tours
from freightflow.sources.scratch import save
from freightflow.sql_statements import load_statement
from tests.helpers import NOON, assert_same_result, rows, make_shipment, make_shipments


def test_leg_pairs_are_shuffled_once_as_integer_ids(spark, tables, monkeypatch):
    join_inputs = []
    original_join_lookup = tours.join_lookup

    def spy_join_lookup(df, *args, **kwargs):
        join_inputs.append(df)
        return original_join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(tours, "join_lookup", spy_join_lookup)
    cycles = rows(
        tours.triangular_tours(
            spark, tables(shipments=make_shipments(*permutations("abcdef", 2)))
        )
    )
    map_fields = [
        (df, field)
        for df in join_inputs
        for field in df.schema
        if isinstance(field.dataType, MapType)
    ]
    assert (
        sum(len(row[field.name]) for df, field in map_fields for row in df.collect())
        == len(cycles)
        == 40
    )
    assert all(field.dataType.keyType == LongType() for _, field in map_fields)


@pytest.mark.parametrize(("n_legs", "n_tasks"), [(5, 1), (45, 5)])
def test_adjacency_list_partitions_scale_with_leg_count(
    spark, monkeypatch, n_legs, n_tasks
):
    monkeypatch.setattr(tours, "LEGS_PER_TASK", 10)
    legs = save(
        spark.range(n_legs).selectExpr(
            "string(id) AS origin", "string(id + 1) AS destination", "1L AS weight"
        )
    )
    assert (
        tours._build_adjacency_lists(
            legs, tours._assign_ids_by_degree(legs.frame)
        ).frame.rdd.getNumPartitions()
        == n_tasks
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_tours_match_sql_with_hubs_ties_and_edge_cases(
    spark, tables, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    codes = ["", " ", "A", "a", "é", "😀", None, *(f"n{i}" for i in range(150))]
    legs = [
        (
            rng.choice(codes[:40]),
            rng.choice(codes[:40]),
            rng.choice([0, 1, 7, -1, None]),
        )
        for _ in range(900)
    ]
    legs += [
        (*endpoints, 2)
        for hub in ("hub", "port")
        for code in [*codes, "hub"]
        for endpoints in permutations((hub, code))
    ]
    shipments = make_shipments(*legs, ("source", "hub"), ("hub", "sink"))
    shipments += [
        *shipments[:200],
        make_shipment(0, "a", "A", 2**40),
        (1, "sink", "source", 2, [], None, NOON),
    ]
    data_dir = tables(shipments=shipments)
    assert_same_result(
        tours.triangular_tours(spark, data_dir),
        data_dir,
        load_statement("triangular_tours"),
    )


@pytest.mark.parametrize(
    "legs",
    [[], [(None, "a"), ("a", "a")], [("a", "b"), ("b", "a")], ["ab", "bc", "ac"]],
)
def test_returns_no_tours_for_graphs_without_three_cycles(spark, tables, legs):
    assert (
        rows(tours.triangular_tours(spark, tables(shipments=make_shipments(*legs))))
        == []
    )
