"""End-to-end CLI tests, from uploaded datasets to stored results."""

import shutil
from datetime import date

import pytest

from freightflow import cli
from tests import golden
from tests.helpers import NOON, make_locations, rows, make_shipments, write_dataset


@pytest.fixture
def network_dir(tables):
    return tables(
        regions=[("aa",), ("bb",)],
        locations=make_locations(a="aa", b="bb"),
        shipments=make_shipments(("a", "b", 77)),
        location_updates=[(1, "a", "moved", NOON)],
        input_datasets=[(1, 1, "clean", date(2024, 4, 1), date(2024, 4, 6))],
    )


@pytest.fixture
def run(spark, tmp_path, network_dir, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_dataset(tmp_path, "clean", golden.FILES)

    def run_cli(*args, status=0):
        assert (
            cli.main(
                [
                    "--root",
                    str(tmp_path),
                    "--data-dir",
                    network_dir,
                    "--run-date",
                    "2024-04-01",
                    *args,
                ]
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run_cli


def test_summarize_lanes_and_load_print_upload_reports(run):
    assert golden.SUMMARY[3] in run("summarize", "clean")
    assert "Unbalanced" in run("lanes", "--strict")
    assert "n_stored=15" in run("load", "clean")


def test_analysis_result_lifecycle(run):
    serial = run("analyze", "totals", "clean").splitlines()[0]
    assert golden.SUMMARY[0] in run("show", serial)
    assert serial not in run("audit")
    assert serial in run("status", "results")
    assert "deleted" in run("purge", f"results/{serial}")


def test_deleted_folder_cannot_be_reused(run):
    assert "deleted" in run("delete", "inputs/clean")
    assert "no dataset" in run("summarize", "clean", status=1)
    assert "deleted dataset" in run("export-network", "clean", status=1)


def test_exported_network_is_readable_as_upload(run):
    run("export-network", "netwk", "--shards", "2")
    assert "Number of orders: 1" in run("summarize", "netwk")


def test_applies_incremental_location_and_shipment_batches(run, network_dir):
    assert "moved" in run("move-locations", f"{network_dir}/location_updates.parquet")
    assert "77" in run("refresh-lanes", "1", f"{network_dir}/shipments.parquet")


def test_follow_streams_files_from_landing_folder(run, network_dir, tmp_path):
    landing_dir = tmp_path / "landing" / "shipments"
    landing_dir.mkdir(parents=True)
    for name in ("first", "second"):
        shutil.copy(f"{network_dir}/shipments.parquet", landing_dir / f"{name}.parquet")
    assert "154" in run(
        "follow", "lane_report", "--until-caught-up", "--files-per-batch", "1"
    )


def test_scoring_requires_trained_model(run):
    assert "no model" in run("score", "package_weight", status=1)
    run("train", "package_weight")
    assert "estimated_weight" in run("score", "package_weight")


def test_writes_query_output_to_parquet(spark, run, tmp_path):
    run("--output", f"{tmp_path}/out", "query", "plans.lanes.directed_flows")
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [("aa", "bb", 1, 77)]


@pytest.mark.parametrize(
    "arguments", [("query", "plans.nosuch"), ("purge", "/etc"), ("example", "nobody")]
)
def test_invalid_arguments_print_error_and_exit_nonzero(run, arguments):
    assert run(*arguments, status=1).startswith("error: ")
