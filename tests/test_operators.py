"""Test that skew-resistant operators match plain joins and windows and distribute hot keys across partitions."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from freightflow.errors import StorageError
from freightflow.operators import asof, ordering
from freightflow.operators.batches import split_into_batches
from freightflow.operators.joins import join_lookup, join_many_to_many
from freightflow.operators.ordering import (
    descending,
    top_n_per_group,
    max_before,
    sum_preceding,
    with_rank,
    with_running_aggregates,
)
from freightflow.operators.sampling import exact_sample
from freightflow.plans.shipments import sample_shipments
from freightflow.plans.timeline import flows_as_of_booking
from freightflow.session import setting
from freightflow.sources import files
from freightflow.sources.scratch import (
    BROADCAST_BYTES_KEY,
    checkpoint_folder,
    save,
    save_as_table,
)
from freightflow.sources.tables import literal_table, read_table
from freightflow.sql_statements import load_statement
from tests.helpers import assert_same_result, rows, select


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 997 END AS key"
    return spark.range(40_000).selectExpr(
        "id", key_expr, "if(id % 7 = 0, NULL, hash(id) % 100) AS value"
    )


def max_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed, how):
    lookup = spark.range(500).selectExpr("id AS key", "-id AS found")
    assert rows(
        join_lookup(skewed, save(lookup), ["key"], how=how, spread_by=["id"])
    ) == rows(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key(spark, as_if_large, skewed):
    lookup = save(spark.range(997).selectExpr("id AS key", "-id AS found"))
    assert (
        max_partition_fraction(
            join_lookup(skewed, lookup, ["key"], how="left", spread_by=["id"])
        )
        < 0.25
    )


def test_many_to_many_join_distributes_hot_keys_on_either_side(spark, as_if_large):
    left = spark.range(30_000).selectExpr("id AS left_id", "if(id > 2, 0, 1) AS key")
    right = spark.range(30_000).selectExpr("id AS right_id", "if(id > 1, 1, 0) AS key")
    joined = join_many_to_many(
        left, right, ["key"], left_id="left_id", right_id="right_id"
    )
    assert rows(joined) == rows(left.join(right, "key"))
    assert max_partition_fraction(joined) < 0.25


def test_broadcast_eligibility_depends_on_measured_size(spark):
    small, large = (
        save(spark.range(100).selectExpr(f"repeat('x', {length}) AS code"))
        for length in (1, 1000)
    )
    with setting(spark, BROADCAST_BYTES_KEY, "50000"):
        assert small.is_small and not large.is_small


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_aggregates_match_plain_window(as_if_large, skewed, within):
    order = [descending("value"), "id"]
    window = Window.partitionBy(*within).orderBy(desc_nulls_first("value"), "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*", zeroifnull(F.sum("value").over(preceding)), F.max("id").over(preceding)
    )
    actual = with_running_aggregates(
        skewed,
        order=order,
        within=within,
        total=sum_preceding(col("value")),
        top=max_before(col("id")),
    )
    assert rows(actual) == rows(expected)


def test_ranking_distributes_hot_key(as_if_large, skewed):
    assert (
        max_partition_fraction(with_rank(skewed, order=["id"], within=["key"])) < 0.25
    )


def test_ranking_block_count_scales_with_row_count(as_if_large, skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 1000, raising=False)
    ranked = with_rank(skewed, order=["id"], within=["key"])
    assert max_partition_fraction(ranked) < 0.05
    assert rows(ranked) == rows(
        skewed.select("*", row_number().over(Window.partitionBy("key").orderBy("id")))
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group_returns_first_rows_in_sort_order(skewed, n):
    assert rows(top_n_per_group(skewed, n, order=["id"]), "id", "rank") == [
        (i, i + 1) for i in range(n)
    ]


@pytest.mark.parametrize(
    ("direction", "expected"),
    [("backward", [None, 2, 2, 3, None]), ("forward", [1, 1, 3, None, None])],
)
def test_as_of_join_includes_equal_times_and_breaks_ties(
    spark, as_if_large, direction, expected
):
    probes = [(1, "a", 5), (2, "a", 10), (3, "a", 15), (4, "a", 25), (5, "b", 15)]
    matched = asof.join_as_of(
        literal_table(spark, "id int, key string, time int", probes),
        literal_table(
            spark,
            "key string, time int, number int",
            [("a", 10, 1), ("a", 10, 2), ("a", 20, 3), ("c", 15, 4)],
        ),
        on=["key"],
        time="time",
        row_id="id",
        direction=direction,
    )
    assert [number for _, number in rows(matched, "id", "event.number")] == expected


def test_as_of_join_does_not_copy_materialized_inputs(spark, as_if_large):
    saved = save_as_table(spark.range(300).selectExpr("id", "id % 2 AS key"))
    probes = saved.select("id", "key", "id + 1 AS time")
    events = saved.select("key", "id AS time", "id AS number")
    matched = asof.join_as_of(
        probes, events, on=["key"], time="time", row_id="id", direction="forward"
    )
    assert set(matched.inputFiles()) == set(saved.frame.inputFiles())
    assert rows(matched, "id", "event.number") == [
        (i, i + 2 if i < 298 else None) for i in range(300)
    ]


@pytest.mark.parametrize("max_listed", [0, 3])
def test_as_of_flows_are_independent_of_history_length_threshold(
    spark, odd_dir, monkeypatch, max_listed
):
    monkeypatch.setattr(asof, "MAX_LISTED_EVENTS", max_listed)
    assert_same_result(
        flows_as_of_booking(spark, odd_dir),
        odd_dir,
        load_statement("flows_as_of_booking"),
    )


def test_batches_cover_every_row_once_in_ascending_order(spark):
    ids = [-(2**63), -1, 0, 7, 2**63 - 1]
    batches = split_into_batches(
        literal_table(spark, "id bigint", [(row_id,) for row_id in ids]), "id"
    )
    assert len(batches) == 3
    assert [row_id for batch in batches for (row_id,) in rows(batch)] == ids


def test_sample_is_subset_of_routed_shipments(spark, odd_dir):
    routed = select(
        odd_dir,
        "SELECT shipment_id, origin, destination, origin_region, destination_region, weight FROM routed_shipments",
    )
    sample = rows(sample_shipments(spark, odd_dir))
    assert len(set(sample)) == 2 and set(sample) <= set(routed)
    assert rows(sample_shipments(spark, odd_dir, n=5000)) == routed


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(4000)
    sample = rows(exact_sample(df, 800, seed=1, row_id="id"))
    assert sample == rows(exact_sample(df.repartition(5), 800, seed=1, row_id="id"))
    assert [
        sum(row_id // 1000 == bucket for (row_id,) in sample) for bucket in range(4)
    ] == [pytest.approx(200, abs=45)] * 4
    assert len(
        set(sample) & set(rows(exact_sample(df, 800, seed=2, row_id="id")))
    ) == pytest.approx(160, abs=45)


@pytest.mark.parametrize("keep", [save, save_as_table])
def test_saved_rows_are_materialized_in_checkpoint_directory(spark, tmp_path, keep):
    source = tmp_path / "source.txt"
    source.write_text("before\n")
    saved = keep(spark.read.text(str(source)))
    source.write_text("later!\n")
    assert rows(saved.frame) == [("before",)] and saved.n_rows == 1
    assert not saved.frame.is_cached
    saved_paths = saved.frame.inputFiles() or files.matching(
        spark, f"{spark.sparkContext.getCheckpointDir()}/*/part-*"
    )
    assert saved_paths and all(
        checkpoint_folder(spark).removeprefix("file:") in path for path in saved_paths
    )


def test_cluster_requires_explicit_checkpoint_directory():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(StorageError):
        checkpoint_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert checkpoint_folder(mock_spark) == "hdfs:///shared"
