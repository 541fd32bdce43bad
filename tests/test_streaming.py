"""Tests for streaming jobs, which recover from mid-batch interruptions and accept arbitrarily late data."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from freightflow.session import get_shuffle_partitions
from freightflow.sources.dated import DatePartitionedTable
from freightflow.sources.tables import SCHEMAS, literal_table
from freightflow.streaming.live_lanes import HourlyWeight, ImbalanceAlerts, LaneReport
from freightflow.streaming.locations import LocationLookup
from freightflow.streaming.orders import OrderIngest
from freightflow.streaming.pickups import DispatchSessions, ReturnPairs
from tests.helpers import NOON, rows, select, make_shipment

# (job class, SQL statement name, last table written in each micro-batch)
JOBS = [
    (OrderIngest, "stream_ingest_order_lines", "streamed_dataset_totals"),
    (LaneReport, "stream_lane_report", "live_lane_totals"),
    (HourlyWeight, "stream_hourly_region_weight", "hourly_region_weight"),
    (ImbalanceAlerts, "stream_imbalance_alerts", "imbalance_lane_totals"),
    (LocationLookup, "stream_location_lookup", "live_location_lookup"),
    (DispatchSessions, "stream_dispatch_sessions", "dispatch_sessions"),
    (ReturnPairs, "stream_return_pairs", "return_pair_shipments"),
]
OLD_TIMESTAMP = 1_000_000_000


def run_until_caught_up(job):
    job.start(until_caught_up=True).awaitTermination()


def test_state_partitions_match_shuffle_partitions_for_small_input(spark, storage_with):
    job = LocationLookup(
        storage_with(location_updates=[(i, "a", "aa", NOON) for i in range(10)])
    )
    job.backfill(n_batches=1)
    partitions = Path(job.storage.checkpoint(job.name)).glob("state/0/[0-9]*")
    assert len(list(partitions)) == get_shuffle_partitions(spark)


@pytest.mark.parametrize("job_class", [DispatchSessions, ReturnPairs])
def test_rows_scanned_per_batch_do_not_grow_with_history(
    spark, storage_with, monkeypatch, job_class
):
    job = job_class(storage_with())
    rows_scanned = []
    original_read = DatePartitionedTable.read

    def spy_read(*args):
        df = original_read(*args)
        rows_scanned[-1] += sum(
            pq.read_metadata(path.removeprefix("file://")).num_rows
            for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(DatePartitionedTable, "read", spy_read)
    for day in range(12):
        rows_scanned.append(0)
        shipments = [
            make_shipment(2 * day + i, *leg, at=NOON + timedelta(day, i))
            for i, leg in enumerate(("ab", "ba"))
        ]
        job.store(
            job.transform(literal_table(spark, SCHEMAS["shipments"], shipments)), day
        )
    assert rows_scanned[-1] == rows_scanned[3] <= 4


def test_int64_weight_overflow_does_not_fail_stream(storage_with):
    max_package = f"1,1,1,{2**63 - 1}"
    lines = [
        ("lined", f"{max_package};1,1,1,1"),
        ("total", max_package),
        ("sound", "1,1,1,7"),
        ("total", max_package),
        ("total", "1,1,1,1"),
    ]
    order_lines = [
        (i, serial, 0, f"a\tb\t1\t\t{packages}")
        for i, (serial, packages) in enumerate(lines)
    ]
    job = OrderIngest(storage_with(order_lines=order_lines))
    assert rows(job.backfill()) == [
        ("lined", 1, 0, 2, None),
        ("sound", 1, 0, 1, 7),
        ("total", 3, 0, 3, None),
    ]
    assert rows(job.overflows()) == [("lined", 2**63), ("total", 2**64 - 1)]
