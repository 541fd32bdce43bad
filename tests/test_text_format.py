"""Tests for the order-line grammar and dataset directory reads and writes. All malformed lines are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightflow.errors import StorageError
from freightflow.functions.lines import order_parse_error, order_weight
from freightflow.jobs import export
from freightflow.operators.uploads import dataset_regions, decode_orders
from freightflow.session import setting
from freightflow.sources.datasets import read_relation
from freightflow.sources.files import file_table
from freightflow.sources.tables import literal_table, read_table, read_tables
from tests.helpers import rows, select, write_dataset

EXPECTED_ERRORS = {
    "a|b|2|1,1,1,1": "bad_grammar",
    "a|b|soon||1,1,1,1": "bad_grammar",
    "a|b|2||": "bad_grammar",
    "a|b|2||1,1,1,-4": "bad_grammar",
    "a|b|2||1,1,1,1.5": "bad_grammar",
    "a|b|2||1,1,1,1 ": "bad_grammar",
    "a|b|2||1,1,1,1;": "bad_number",
    "a|b|2||1,,1,1": "bad_number",
    "a|b|2||1,1,1,9223372036854775808": "bad_number",
    "a|b|2||1,1,1": "short_package",
    "a|b|2||1,1,1,9223372036854775807": None,
}


def evaluate(spark, expression, lines):
    df = literal_table(spark, "line string", [(line,) for line in lines])
    return dict(df.select("line", expression).collect())


def reference_parse_error(line):
    if not re.fullmatch(r"\w+\t\w+\t\d+\t[\w,]*\t[\d,;]+", line, re.ASCII):
        return "bad_grammar"
    _, _, duration, _, packages = line.split("\t")
    if not all(
        number and int(number) < 2**63
        for number in [duration, *re.split("[,;]", packages)]
    ):
        return "bad_number"
    return (
        "short_package"
        if any(package.count(",") < 3 for package in packages.split(";"))
        else None
    )


def test_parse_errors_have_expected_reasons(spark):
    expected = {
        line.replace("|", "\t"): reason for line, reason in EXPECTED_ERRORS.items()
    }
    assert evaluate(spark, order_parse_error(), expected) == expected


NUMBERS = st.sampled_from(
    ["1", "7", "20", "007", "0" * 25, str(2**63 - 1), str(2**63), "", "x"]
)
PACKAGES = st.lists(
    st.lists(NUMBERS, min_size=3, max_size=5).map(",".join), max_size=2
).map(";".join)
LINES = st.tuples(
    st.sampled_from(["a\tb", "a_1\t2", "a\t"]),
    NUMBERS,
    st.text("a,", max_size=3),
    PACKAGES,
).map("\t".join)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(LINES, min_size=30, max_size=60))
def test_parse_errors_match_reference_parser(spark, lines):
    assert evaluate(spark, order_parse_error(), lines) == {
        line: reference_parse_error(line) for line in lines
    }


def test_weight_ignores_extra_fields_and_leading_zeros(spark):
    assert set(
        evaluate(
            spark, order_weight(), ["a\tb\t2\t\t1,1,1,7,9", "a\tb\t2\t\t1,1,1,007"]
        ).values()
    ) == {7}


def test_parses_line_with_many_packages(spark):
    line = "a\tb\t2\t\t" + ";".join(["1,1,1,2"] * 200_000)
    assert list(evaluate(spark, order_parse_error(), [line]).values()) == [None]
    assert list(evaluate(spark, order_weight(), [line]).values()) == [400_000]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [f"same\tregion{i}" for i in range(300)]
    write_dataset(tmp_path, "abcde", {"locations": lines})
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines_df = read_relation(spark, f"{tmp_path}/inputs/*", "location_lines")
        assert rows(lines_df, "line_id", "line") == list(enumerate(lines, start=1))
        assert rows(dataset_regions(lines_df)) == [("abcde", "same", "region299", 300)]


def test_reads_all_shards_preserving_duplicates_and_blank_lines(spark, tmp_path):
    write_dataset(
        tmp_path,
        "first",
        {"orders-part-00000": ["x", "", "x"], "orders-part-00011": ["y"]},
    )
    write_dataset(tmp_path, "other", {"orders-part-00002": ["z"], "regions": []})
    lines_df = read_relation(spark, f"{tmp_path}/inputs/*", "order_lines")
    expected = [
        ("first", 0, ""),
        ("first", 0, "x"),
        ("first", 0, "x"),
        ("first", 11, "y"),
        ("other", 2, "z"),
    ]
    assert rows(lines_df, "dataset_serial", "shard", "line") == expected
    assert lines_df.select("line_id").distinct().count() == 5
    assert rows(read_relation(spark, f"{tmp_path}/inputs/*", "region_lines")) == []


def test_small_shards_are_coalesced_and_read_once(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    shards = {f"orders-part-{shard:05}": ["x"] for shard in range(10 * n_cores)}
    write_dataset(tmp_path, "abcde", shards)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        lines_df = read_relation(spark, f"{tmp_path}/inputs/*", "order_lines")
    write_dataset(tmp_path, "abcde", dict.fromkeys(shards, ["y"]))
    assert rows(lines_df, "shard", "line") == [
        (shard, "x") for shard in range(len(shards))
    ]
    assert (
        lines_df.rdd.getNumPartitions() <= 2 * n_cores
        and len(lines_df.inputFiles()) <= 2 * n_cores
    )


def test_file_listing_includes_empty_files_decodes_names_and_skips_hidden_files(
    spark, tmp_path
):
    root = tmp_path / "a b+%41"
    write_dataset(
        root, "x é+%20", {"regions": ["aa"], "locations": [], "_hidden": ["x"]}
    )
    assert rows(file_table(spark, f"{root}/inputs")) == [
        (["x é+%20", "locations"], 0),
        (["x é+%20", "regions"], 3),
    ]


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_ingest_restores_exported_shipments(spark, odd_dir, tmp_path, n_tasks):
    shipments_df = read_table(spark, odd_dir, "shipments")
    rejected_df = export.export_shipments(
        shipments_df.repartition(n_tasks), str(tmp_path), n_shards=4
    )
    exported_df = shipments_df.join(rejected_df, "shipment_id", "left_anti")
    restored_df = decode_orders(read_relation(spark, str(tmp_path), "order_lines"))
    columns = (
        "origin",
        "destination",
        "duration",
        "coalesce(requirements, array())",
        "packages",
    )
    assert rows(restored_df.selectExpr(*columns)) == rows(
        exported_df.selectExpr(*columns)
    )
    assert rows(restored_df.select("shard").distinct()) == [(0,), (1,), (2,), (3,)]
    assert {row.reason for row in rejected_df.collect()} == {
        "bad_end",
        "bad_duration",
        "bad_requirement",
        "bad_packages",
    }


def test_all_writable_shipments_are_distributed_evenly_across_shards(spark, small_dir):
    exported_df = export.write_shipment_shards(spark, small_dir)
    expected = select(small_dir, "SELECT line FROM writable_shipments")
    assert rows(exported_df, "line") == expected
    shard_sizes = dict(rows(exported_df.groupBy("shard").count()))
    assert shard_sizes == {
        shard: pytest.approx(len(expected) / 6, rel=0.2) for shard in range(6)
    }


def test_dimension_files_contain_all_writable_codes(spark, odd_dir):
    expected = select(
        odd_dir,
        "SELECT 'regions', region_code FROM writable_regions "
        "UNION ALL SELECT 'locations', location_code || chr(9) || region_code FROM writable_locations",
    )
    assert rows(export.write_dimensions(spark, odd_dir)) == expected


def test_export_returns_rejected_rows_and_does_not_overwrite(spark, tables, tmp_path):
    data_dir = tables(
        regions=[("aa",), ("b\tb",)], locations=[(1, "x", "aa"), (2, "y", None)]
    )
    dimensions = read_tables(spark, data_dir, "regions", "locations")
    rejected_df = export.export_dimensions(*dimensions, str(tmp_path))
    assert rows(rejected_df) == [("locations", "y", None), ("regions", None, "b\tb")]
    with pytest.raises(StorageError):
        export.export_dimensions(*dimensions, str(tmp_path))
    assert (tmp_path / "locations").read_text() == "x\taa\n"


def test_export_raises_on_write_failure(spark, small_dir, tmp_path):
    (tmp_path / "blocked").write_text("a file where a folder should be")
    with pytest.raises(Exception, match="(?i)directory"):
        export.export_shipments(
            read_table(spark, small_dir, "shipments"), f"{tmp_path}/blocked"
        )
