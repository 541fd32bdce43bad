"""Test that incremental lookup, history, flow and lane updates are idempotent and independent of batching."""

import shutil
from datetime import timedelta

import pytest

from freightflow.jobs import daily_lanes, moves
from freightflow.jobs.moves import LocationUpdateTables
from freightflow.operators.batches import split_into_batches
from freightflow.sources.storage import Storage
from freightflow.sql_statements import load_statement
from tests.helpers import (
    NOON,
    assert_same_result,
    make_locations,
    rows,
    select,
    make_shipments,
    stopped_before_publishing,
)


@pytest.fixture
def storage(spark, tmp_path, odd_dir):
    return Storage(spark, str(tmp_path), odd_dir)


def test_merge_updates_is_order_independent_and_idempotent(storage, odd_dir):
    updates = storage.read("location_updates")
    tables = LocationUpdateTables(storage)
    moves.merge_updates(storage, updates.where("update_id >= 60"))
    lookup_before_failure = rows(tables.lookup.read())
    with stopped_before_publishing("tables/location_lookup"):
        moves.merge_updates(storage, updates.where("update_id < 60"))
    assert rows(tables.lookup.read()) == lookup_before_failure

    moves.merge_updates(storage, updates.where("update_id < 60"))
    replay_result = moves.merge_updates(storage, updates)
    expected = select(
        odd_dir,
        "SELECT location_code, new_region, 'unchanged' FROM moved_regions WHERE new_region IS NOT NULL",
    )
    assert rows(replay_result, "location_code", "new_region", "outcome") == expected
    ignored_sql = "SELECT DISTINCT update_id FROM location_updates WHERE location_code IS NULL OR changed_at IS NULL"
    assert rows(tables.ignored.read(), "update_id") == select(odd_dir, ignored_sql)


def test_late_updates_revise_stored_history(storage, odd_dir):
    updates = storage.read("location_updates")
    moves.record_history(storage, updates.where("update_id < 100"))
    history = moves.record_history(storage, updates.where("update_id >= 90"))
    assert_same_result(history, odd_dir, load_statement("location_region_history"))


def test_late_update_can_delete_location_from_history(storage_with):
    storage = storage_with(
        location_updates=[(1, "new", "aa", NOON), (2, "new", None, NOON)]
    )
    updates = storage.read("location_updates")
    assert rows(moves.record_history(storage, updates.where("update_id = 1"))) == [
        ("new", 1, "aa", NOON, None)
    ]
    assert rows(moves.record_history(storage, updates.where("update_id = 2"))) == []


def test_restatement_drops_empty_flows_and_applies_corrections_once(storage_with):
    storage = storage_with(
        locations=make_locations(a="aa", b="bb", c="cc"),
        shipments=make_shipments(
            ("a", "b", 5), ("c", "b", 0), ("b", "b", 1), ("new", "b", 2)
        ),
        location_updates=[
            (1, "a", "cc", NOON),
            (2, "new", "bb", NOON),
            (3, "a", "lost", NOON - timedelta(1)),
        ],
    )
    moves.store_flows(storage)
    with stopped_before_publishing("tables/region_flows"):
        moves.apply_location_updates(storage, storage.read("location_updates"))

    changed = moves.apply_location_updates(storage, storage.read("location_updates"))
    assert rows(changed) == [("aa", "bb", 5, 0), ("bb", "bb", 1, 3), ("cc", "bb", 0, 5)]
    assert rows(moves.restate_flows(storage)) == []
    assert rows(LocationUpdateTables(storage).flows.read()) == [
        ("bb", "bb", 2, 3),
        ("cc", "bb", 2, 5),
    ]


def test_shipment_batches_are_applied_exactly_once(storage, odd_dir):
    batches = list(
        enumerate(split_into_batches(storage.read("shipments"), "shipment_id", 4))
    )
    with stopped_before_publishing("daily_lanes/_step=2"):
        daily_lanes.refresh_daily_lanes(storage, batches)
    assert daily_lanes.daily_lanes_table(storage).batches() == [0, 1]

    committed_placeholders = [(0, None), (1, None)]
    lanes = daily_lanes.refresh_daily_lanes(
        storage, [*committed_placeholders, *batches[2:], *batches[2:]]
    )
    assert_same_result(lanes, odd_dir, load_statement("incremental_lane_refresh"))


def test_replayed_batch_is_skipped_after_superseded_directories_are_removed(
    storage, odd_dir
):
    batches = list(
        enumerate(split_into_batches(storage.read("shipments"), "shipment_id", 4))
    )
    daily_lanes.refresh_daily_lanes(storage, reversed(batches))
    superseded = daily_lanes.daily_lanes_table(storage).superseded()
    assert superseded
    for path in superseded:
        shutil.rmtree(path.removeprefix("file:"))
    lanes = daily_lanes.refresh_daily_lanes(storage, batches)
    assert_same_result(lanes, odd_dir, load_statement("incremental_lane_refresh"))
