"""Tests for jobs that register, read and delete catalogued datasets and results. Accounts and reports are synthetic."""

import re
from datetime import date
from functools import partial

import pytest

from freightflow.errors import NotFoundError, StorageError
from freightflow.jobs import (
    analyses,
    catalog,
    examples,
    housekeeping,
    ingest,
    lane_reports,
    summaries,
)
from freightflow.plans import accounts
from freightflow.sources.storage import Storage
from freightflow.sources.tables import LINE_TABLES, literal_table
from tests import golden
from tests.helpers import (
    NOON,
    killed_before_publishing,
    rows,
    select,
    stopped_before_publishing,
    write_dataset,
)

TODAY = date(2024, 4, 1)
IN_FIVE_DAYS = date(2024, 4, 6)
YESTERDAY = date(2024, 3, 31)

CATALOG = {
    "accounts": [(1, "ann", NOON), (2, "bob", NOON)],
    "input_datasets": [
        (1, 1, "clean", YESTERDAY, TODAY),
        (2, 1, "stale", YESTERDAY, YESTERDAY),
    ],
    "result_datasets": [
        (10, 1, "older", YESTERDAY, YESTERDAY, "count", []),
        (11, 2, "stays", YESTERDAY, TODAY, "top", ["keep"]),
    ],
    "result_files": [("older", "old\n"), ("stays", "kept\n"), ("stray", "")],
    "order_lines": [(1, "stale", 0, "x"), (2, "stray", 0, "y")],
}


@pytest.fixture
def storage(storage_with, tmp_path):
    write_dataset(tmp_path, "clean", golden.FILES)
    return storage_with(**CATALOG)


def longest_duration(regions, locations, shipments):
    return shipments.groupBy().max("duration").toDF("days")


def test_generated_serials_exclude_existing_serials(spark):
    first = rows(
        catalog.generate_unused_serials(50, literal_table(spark, "serial string")),
        "serial",
    )
    second = catalog.generate_unused_serials(
        50, literal_table(spark, "serial string", first[::2])
    )
    assert rows(second, "position") == [(position,) for position in range(1, 51)]
    serials = set(rows(second, "serial"))
    assert len(serials) == 50 and not serials & set(first[::2])
    assert all(re.fullmatch("[a-z]{5}", serial) for (serial,) in serials)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_computes_totals_for_pending_datasets(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT dataset_id, DATE '2024-04-01', DATE '2024-04-06', coalesce(COLUMNS('^n_'), 0)
           FROM input_datasets i LEFT JOIN dataset_totals USING (dataset_serial)
           WHERE exp_date >= DATE '2024-04-01' AND NOT EXISTS (
               FROM result_datasets r
               WHERE r.dataset_id = i.dataset_id AND signature = 'count' AND r.exp_date >= DATE '2024-04-01')""",
    )
    results = summaries.summarize_pending_datasets(spark, data_dir)
    assert rows(results.drop("result_serial")) == expected
    assert len(set(rows(results, "result_serial"))) == len(expected) > 0


def test_retrying_interrupted_summary_run_registers_each_dataset_once(storage):
    with stopped_before_publishing("tables/result_datasets"):
        summaries.summarize_pending(storage, TODAY)
    assert rows(storage.read("result_datasets")) == CATALOG["result_datasets"]

    (result,) = summaries.summarize_pending(storage, TODAY).collect()
    assert rows(summaries.summarize_pending(storage, TODAY)) == []
    entry = (12, 1, result.result_serial, TODAY, IN_FIVE_DAYS, "count", [])
    assert rows(storage.read("result_datasets")) == [*CATALOG["result_datasets"], entry]
    report_df = summaries.load_reports(storage, result.result_serial)
    assert rows(report_df, "line_no", "line") == list(
        enumerate(golden.SUMMARY, start=1)
    )


@pytest.mark.parametrize(
    ("folder", "job"),
    [
        ("summaries", summaries.store_summaries),
        ("results", partial(summaries.summarize_pending, run_date=TODAY)),
    ],
)
def test_uncommitted_files_from_killed_run_do_not_duplicate_reports(
    storage, tmp_path, folder, job
):
    with killed_before_publishing(f"{folder}/_runs"):
        job(storage)
    assert list(tmp_path.glob(f"{folder}/_temporary/0/task_*/serial=*/part-*"))
    assert rows(getattr(storage, folder).listing()) == []

    job(storage)
    job(storage)
    reports = list(tmp_path.glob(f"{folder}/_runs/*/serial=*/part-*"))
    assert len(reports) == len({path.parent.name for path in reports}) > 0
    assert all(len(path.read_text().splitlines()) == 4 for path in reports)
    assert getattr(storage, folder).read().count() == 4 * len(reports)


def test_loads_reports_from_files_and_table(storage, tmp_path):
    (tmp_path / "results" / "plain").mkdir(parents=True)
    (tmp_path / "results" / "plain" / "part-00000").write_bytes(
        'a\r\n\n "é"\t\nunended'.encode()
    )
    file_rows = [
        ("plain", 1, "a\r"),
        ("plain", 2, ""),
        ("plain", 3, ' "é"\t'),
        ("plain", 4, "unended"),
    ]
    assert rows(summaries.load_reports(storage, "plain")) == file_rows
    assert rows(summaries.load_reports(storage)) == [
        ("older", 1, "old"),
        *file_rows,
        ("stays", 1, "kept"),
    ]
    assert rows(summaries.load_reports(storage, "stray")) == []
    with pytest.raises(NotFoundError):
        summaries.load_reports(storage, "nosuch")


def test_analysis_is_stored_before_registration(storage):
    with stopped_before_publishing("results/"):
        analyses.run_analysis(storage, "totals", "clean", TODAY)
    assert rows(storage.read("result_datasets")) == CATALOG["result_datasets"]

    top_result = analyses.run_analysis(storage, "top", "clean", TODAY)
    custom_result = analyses.run_analysis(
        storage, f"{__name__}:longest_duration", "clean", TODAY
    )
    assert top_result.serial != custom_result.serial
    assert rows(top_result.rows) == golden.LANE_REPORT and rows(custom_result.rows) == [
        (5,)
    ]
    assert rows(storage.read("result_datasets"))[2] == (
        12,
        1,
        top_result.serial,
        TODAY,
        IN_FIVE_DAYS,
        "top",
        [],
    )


def test_analysis_reports_skipped_lines_and_result_loads_as_json_lines(storage):
    result = analyses.run_analysis(storage, "totals", "stale", TODAY)
    assert rows(result.skipped, "line", "reason") == [("x", "bad_grammar")]
    lines = rows(summaries.load_reports(storage, result.serial))
    assert len(lines) == 4 and lines[0] == (
        result.serial,
        1,
        '{"line_no":1,"line":"Number of locations: 0"}',
    )
    assert rows(summaries.load_reports(storage), "line") == [("kept",), ("old",)]


def test_dry_run_persists_nothing(storage, tmp_path):
    result = analyses.run_analysis(storage, "totals", "clean", TODAY, trial=True)
    assert result.serial is None and rows(result.rows) == list(
        enumerate(golden.SUMMARY, start=1)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["inputs"]


@pytest.mark.parametrize(
    ("name", "dataset"),
    [("nosuch", "clean"), ("no.such:module", "clean"), ("top", "nosuch")],
)
def test_rejects_unknown_analyses_and_datasets(storage, name, dataset):
    with pytest.raises(NotFoundError):
        analyses.run_analysis(storage, name, dataset, TODAY)


@pytest.mark.parametrize("stop_at", ["result_files", "input_datasets"])
def test_retrying_interrupted_purge_reaches_same_final_state(spark, storage, stop_at):
    with stopped_before_publishing(f"tables/{stop_at}"):
        housekeeping.purge_expired(storage, TODAY)
    assert rows(storage.read("order_lines"), "dataset_serial") == [("stray",)]
    assert rows(storage.read("input_datasets")) == CATALOG["input_datasets"]

    housekeeping.purge_expired(storage, TODAY)
    assert rows(storage.read("input_datasets")) == CATALOG["input_datasets"][:1]
    assert rows(storage.read("result_datasets")) == [
        (11, None, "stays", YESTERDAY, TODAY, "top", ["keep"])
    ]
    assert rows(storage.read("result_files"), "result_serial") == [
        ("stays",),
        ("stray",),
    ]
    assert (
        rows(Storage(spark, storage.data_dir).read("order_lines"))
        == CATALOG["order_lines"]
    )


def test_deletes_single_entry_by_path(storage):
    outcomes = housekeeping.delete_entry(storage, "results/stays")
    assert rows(outcomes.where("outcome <> 'kept'")) == [
        ("result", 11, "deleted", 1, 0)
    ]
    assert all(storage.input_table(name).versions() == [] for name in LINE_TABLES)
    with pytest.raises(NotFoundError):
        housekeeping.delete_entry(storage, "results/stays")


@pytest.mark.parametrize(
    "path",
    [
        "/inputs/clean",
        "inputs",
        "inputs/",
        "inputs/../..",
        "../inputs/clean",
        "tables/x",
    ],
)
def test_delete_rejects_paths_outside_datasets_and_results(storage, path):
    with pytest.raises(StorageError):
        housekeeping.delete_entry(storage, path)
    for paths in (
        ["inputs/clean", path],
        literal_table(storage.spark, "path string", [("inputs/clean",), (path,)]),
    ):
        with pytest.raises(StorageError):
            housekeeping.delete_folders(storage, paths)
    assert storage.deletions.versions() == []


def test_purged_folder_is_invisible_to_all_readers_and_serial_is_not_reused(
    storage_with,
):
    storage = storage_with(accounts=CATALOG["accounts"])
    serial = examples.create_example(storage, "ann", 1, TODAY)
    (summary,) = summaries.summarize_pending(storage, TODAY).collect()
    summaries.store_summaries(storage)
    old_lanes = rows(lane_reports.store_lane_reports(storage).drop("dataset_serial"))
    ingest.load_orders(storage)

    n_lines = summary.n_locations + summary.n_regions + summary.n_orders
    purge_date = date(2024, 5, 1)
    assert rows(housekeeping.purge_expired(storage, purge_date)) == [
        ("input", 1, "deleted", n_lines, 0),
        ("result", 1, "deleted", 1, 0),
    ]
    readers = (
        summaries.store_summaries,
        summaries.load_reports,
        ingest.loaded_shipments,
        housekeeping.audit,
    )
    post_purge_dfs = [
        *(reader(storage) for reader in readers),
        storage.lines("order_lines", serial),
        storage.summaries.read(),
    ]
    assert all(df.isEmpty() for df in post_purge_dfs)
    for job, purged_serial in (
        (lane_reports.store_lane_reports, serial),
        (summaries.load_reports, summary.result_serial),
    ):
        with pytest.raises(NotFoundError):
            job(storage, purged_serial)

    new_serial = examples.create_example(storage, "bob", 2, purge_date)
    reports = lane_reports.store_lane_reports(storage)
    assert (
        rows(reports.select("dataset_serial").distinct())
        == [(new_serial,)]
        != [(serial,)]
    )
    assert rows(reports.drop("dataset_serial")) != old_lanes


def test_subsequent_run_completes_interrupted_deletion(storage):
    with stopped_before_publishing("tables/result_datasets"):
        housekeeping.delete_folders(storage, ["inputs/clean"])
    assert (
        storage.lines("region_lines").isEmpty()
        and storage.read("input_datasets").count() == 2
    )

    assert rows(
        housekeeping.delete_folders(storage, ["inputs/stale"]).where(
            "outcome <> 'kept'"
        )
    ) == [
        ("input", "clean", "deleted", 0, 0, False),
        ("input", "stale", "not_found", 0, 0, True),
        ("result", "older", "detached", 0, 0, True),
    ]


def test_catalog_views_reflect_job_changes(spark, storage):
    (result,) = summaries.summarize_pending(storage, TODAY).collect()
    text = "".join(f"{line}\n" for line in golden.SUMMARY)

    def get_result_sizes():
        return rows(
            accounts.result_listing(spark, storage.data_dir, storage.root),
            "result_id",
            "stored_bytes",
        )

    assert get_result_sizes() == [(10, 4), (11, 5), (12, len(text))]
    dashboard = accounts.accounts_in(storage).where("username = 'ann'")
    assert rows(dashboard, "n_orders", "n_results", "latest_result") == [
        (16, 3, result.result_serial)
    ]
    assert rows(accounts.uploads_in(storage)) == [
        (1, "clean", "ann", 2, 4 + len(text), TODAY, text),
        (2, "stale", "ann", 1, 5, None, None),
    ]
    housekeeping.delete_entry(storage, f"results/{result.result_serial}")
    assert get_result_sizes() == [(10, 4), (11, 5)]


def test_audit_detects_uncatalogued_folders(storage, tmp_path):
    write_dataset(tmp_path, "loose", golden.FILES)
    problems = housekeeping.audit(storage).where("serial IN ('clean', 'loose')")
    assert rows(problems) == [("input", "loose", "not_catalogued")]
