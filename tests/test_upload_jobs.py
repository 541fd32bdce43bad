"""Tests for the summary, lane report and ingest jobs on dataset directories. Malformed lines are synthetic."""

import shutil
from pathlib import Path

import pytest

from freightflow.errors import BadInputError, NotFoundError, StorageError
from freightflow.jobs import ingest, lane_reports, summaries
from freightflow.jobs.ingest import IngestTables, LoadCounts
from freightflow.session import setting
from freightflow.sources import files, stored
from tests import golden
from tests.helpers import (
    make_locations,
    rows,
    make_shipments,
    stopped_before_publishing,
    write_dataset,
)

DIRTY_UPLOAD = {
    "regions": ["aa", "aa"],
    "locations": ["a\tzz", "a\taa", "b\tbb", "no tab"],
    "orders-part-00000": [
        "a\tb\t2\t\t1,1,1,4",
        "cut\tshort",
        "a\tlost\t2\t\t1,1,1,1;1,1,1,1",
    ],
}


@pytest.fixture
def storage(storage_with, tmp_path):
    write_dataset(tmp_path, "clean", golden.FILES)
    write_dataset(tmp_path, "dirty", DIRTY_UPLOAD)
    return storage_with()


def get_report_path(tmp_path, serial):
    (path,) = tmp_path.glob(f"summaries/_runs/*/serial={serial}/part-*")
    return path


def test_summary_is_single_text_file_and_never_overwritten(storage, tmp_path):
    summaries.store_summaries(storage, "clean")
    original_path = get_report_path(tmp_path, "clean")
    write_dataset(tmp_path, "clean", {"regions": ["changed"]})

    assert {
        row.dataset_serial for row in summaries.store_summaries(storage).collect()
    } == {"dirty"}
    assert get_report_path(tmp_path, "clean") == original_path
    assert original_path.read_text() == "".join(f"{line}\n" for line in golden.SUMMARY)
    assert get_report_path(tmp_path, "dirty").read_text().splitlines()[2:] == [
        "Number of orders: 3",
        "Number of packages: 3",
    ]
    assert rows(
        summaries.short_lines_table(storage).read(), "dataset_serial", "line"
    ) == [("dirty", "cut\tshort")]
    assert rows(summaries.store_summaries(storage)) == []


def test_summary_job_does_not_list_existing_report_files(storage, monkeypatch):
    summaries.store_summaries(storage, "clean")
    listed_paths = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.extend(paths := original_matching(*args)) or paths,
    )
    assert rows(
        summaries.store_summaries(storage).select("dataset_serial").distinct()
    ) == [("dirty",)]
    assert not any(
        "serial=" in path
        for path in listed_paths + storage.summaries.listing().inputFiles()
    )


def test_reading_one_report_does_not_scan_other_reports(storage, tmp_path, monkeypatch):
    summaries.store_summaries(storage)
    shutil.copy(
        get_report_path(tmp_path, "dirty"),
        get_report_path(tmp_path, "dirty").with_name("part-unreadable.gz"),
    )
    monkeypatch.delattr(files, "file_table")
    assert (
        Path(storage.summaries.locate("clean"))
        == get_report_path(tmp_path, "clean").parent
    )
    assert rows(storage.summaries.read("clean"), "line_no", "line") == list(
        enumerate(golden.SUMMARY, start=1)
    )


def test_summary_job_raises_on_write_failure(storage, tmp_path):
    (tmp_path / "summaries").write_text("a file where a folder should be")
    with pytest.raises(Exception, match="(?i)directory"):
        summaries.store_summaries(storage)


@pytest.mark.parametrize(
    "job",
    [summaries.store_summaries, lane_reports.store_lane_reports, ingest.load_orders],
)
def test_rejects_unknown_and_unsafe_serials(storage, job):
    with pytest.raises(NotFoundError):
        job(storage, "nosuch")
    with pytest.raises(StorageError):
        job(storage, "../clean")


def test_dataset_directory_takes_precedence_over_line_tables(storage_with, tmp_path):
    write_dataset(tmp_path, "twice", {"regions": ["from folder"]})
    storage = storage_with(
        region_lines=[(1, "twice", "from table"), (2, "table", "only here")]
    )
    assert rows(storage.lines("region_lines"), "line") == [
        ("from folder",),
        ("only here",),
    ]


def test_lane_report_matches_golden_output_for_boundary_cases(storage):
    report_df = lane_reports.store_lane_reports(storage, "clean", strict=True)
    assert rows(report_df.drop("dataset_serial")) == golden.LANE_REPORT


def test_strict_lane_report_writes_nothing_for_invalid_input(storage, tmp_path):
    with pytest.raises(BadInputError):
        lane_reports.store_lane_reports(storage, strict=True)
    assert not (tmp_path / "tables").exists()


def test_restarted_lane_job_adds_only_missing_reports(storage, tmp_path):
    lane_reports.store_lane_reports(storage, "clean")
    write_dataset(tmp_path, "clean", {"orders-part-00000": ["changed"]})
    with stopped_before_publishing("tables/lane_reports"):
        lane_reports.store_lane_reports(storage)

    reports_df = lane_reports.store_lane_reports(storage)
    assert (
        rows(reports_df.where("dataset_serial = 'clean'").drop("dataset_serial"))
        == golden.LANE_REPORT
    )
    assert rows(reports_df.where("dataset_serial = 'dirty'"), "section", "metric") == [
        ("High", 4),
        ("Unbalanced", 4),
    ]
    assert rows(
        lane_reports.quarantine_table(storage).read(), "relation", "reason", "line"
    ) == [
        ("locations", "too_few_fields", "no tab"),
        ("orders", "bad_grammar", "cut\tshort"),
        ("orders", "unknown_destination", DIRTY_UPLOAD["orders-part-00000"][2]),
    ]


def test_int64_weight_overflow_quarantines_only_affected_line_or_dataset(
    storage, tmp_path
):
    max_package = f"1,1,1,{2**63 - 1}"
    dimension_files = {"locations": ["a\taa", "b\tbb"]}
    shards = {
        "lined": [
            f"a\tb\t1\t\t{max_package};1,1,1,1",
            f"x\ty\t1\t\t{max_package};{max_package}",
            "a\tb\t1\t\t1,1,1,4",
        ],
        "oneway": [f"a\tb\t1\t\t{max_package}"] * 2 + ["a\ta\t1\t\t1,1,1,1"],
        "twoway": [f"a\tb\t1\t\t{max_package}", "b\ta\t1\t\t1,1,1,1"],
    }
    for serial, lines in shards.items():
        write_dataset(tmp_path, serial, {**dimension_files, "orders-part-00000": lines})

    reports_df = lane_reports.store_lane_reports(storage).where(
        "dataset_serial <> 'dirty'"
    )
    assert (
        rows(reports_df.where("dataset_serial = 'clean'").drop("dataset_serial"))
        == golden.LANE_REPORT
    )
    assert (
        rows(reports_df.where("dataset_serial <> 'clean'"), "dataset_serial", "metric")
        == [("lined", 4)] * 2
    )
    quarantine_df = (
        lane_reports.quarantine_table(storage).read().where("dataset_serial <> 'dirty'")
    )
    assert rows(quarantine_df, "dataset_serial", "line_no", "reason") == [
        ("lined", 1, "weight_overflow"),
        ("lined", 2, "unknown_origin"),
        ("oneway", None, "total_overflow"),
        ("twoway", None, "total_overflow"),
    ]


def test_line_ids_are_unique_across_datasets_and_stable_across_reads(spark, storage):
    for serial in ("clean", "dirty"):
        ingest.load_orders(storage, serial)
    initial_rows = rows(ingest.loaded_shipments(storage))
    assert len({row[0] for row in initial_rows}) == len(initial_rows) == 17
    with setting(spark, "spark.sql.files.maxPartitionBytes", "40"):
        ingest.load_orders(storage)
    assert rows(ingest.loaded_shipments(storage)) == initial_rows


@pytest.mark.parametrize("between_rewrites", [1, 16])
def test_reloading_orders_replaces_only_target_dataset(
    storage, tmp_path, monkeypatch, between_rewrites
):
    monkeypatch.setattr(stored, "UPSERTS_BETWEEN_REWRITES", between_rewrites)
    ingest.load_orders(storage, "clean")
    assert ingest.load_orders(storage) == LoadCounts(
        n_read=18, n_stored=17, n_rejected=1
    )
    assert rows(
        ingest.read_quarantined_orders(storage), "line_no", "line", "reason"
    ) == [(2, "cut\tshort", "bad_grammar")]

    write_dataset(
        tmp_path,
        "dirty",
        {"orders-part-00000": ["b\ta\t5\tcold,,dry\t1,2,3,4;5,6,7,8,9"]},
    )
    assert ingest.load_orders(storage, "dirty", strict=True) == LoadCounts(
        n_read=1, n_stored=1, n_rejected=0
    )
    assert ingest.loaded_shipments(storage, "clean").count() == 15
    assert rows(
        ingest.loaded_shipments(storage, "dirty"),
        "origin",
        "duration",
        "requirements",
        "packages",
    ) == [("b", 5, ["cold", "", "dry"], [(1, 2, 3, 4), (5, 6, 7, 8)])]
    assert rows(ingest.read_quarantined_orders(storage)) == []


def test_reloading_empty_dataset_deletes_existing_rows(storage, tmp_path):
    ingest.load_orders(storage, "dirty")
    write_dataset(tmp_path, "dirty", {"orders-part-00000": []})
    assert ingest.load_orders(storage, "dirty") == LoadCounts(
        n_read=0, n_stored=0, n_rejected=0
    )
    assert rows(ingest.loaded_shipments(storage, "dirty")) == []


def test_reloading_dimensions_replaces_only_target_dataset(storage, tmp_path):
    tables = IngestTables(storage)
    ingest.load_dimensions(storage)
    is_dirty = "dataset_serial = 'dirty'"
    assert rows(tables.locations.read().where(is_dirty)) == [
        ("dirty", "a", "aa", 2, True),
        ("dirty", "b", "bb", 1, False),
    ]
    assert rows(tables.regions.read().where(is_dirty), "region_code") == [
        ("aa",),
        ("aa",),
    ]
    assert rows(tables.rejected_locations.read()) == [
        (4, "dirty", "no tab", "too_few_fields")
    ]

    write_dataset(tmp_path, "dirty", {"locations": ["c\tcc"], "regions": []})
    ingest.load_dimensions(storage, "dirty", strict=True)
    assert rows(tables.locations.read().groupBy("dataset_serial").count()) == [
        ("clean", 6),
        ("dirty", 1),
    ]
    assert (
        rows(tables.regions.read().where(is_dirty))
        == rows(tables.rejected_locations.read())
        == []
    )


@pytest.mark.parametrize("job", [ingest.load_orders, ingest.load_dimensions])
def test_strict_load_writes_nothing_for_invalid_input(storage, tmp_path, job):
    with pytest.raises(BadInputError):
        job(storage, strict=True)
    assert not (tmp_path / "tables").exists()


def test_routing_quarantines_unmapped_endpoints_unless_strict(storage_with):
    storage = storage_with(
        locations=make_locations(a="aa"),
        shipments=make_shipments(("a", "a"), ("a", "x"), (None, "a")),
    )
    tables = IngestTables(storage)
    with pytest.raises(BadInputError):
        ingest.store_routed_shipments(storage, strict=True)
    assert tables.routed.versions() == []

    ingest.store_routed_shipments(storage)
    assert rows(tables.routed.read()) == [(*make_shipments(("a", "a"))[0], "aa", "aa")]
    assert rows(tables.unrouted.read(), "shipment_id", "reason") == [
        (1, "unknown_destination"),
        (2, "unknown_origin"),
    ]
