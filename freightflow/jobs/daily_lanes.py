"""A stored table of daily lanes, updated incrementally from batches of shipments."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from freightflow.functions.dates import booking_date
from freightflow.operators.batches import split_into_batches
from freightflow.operators.lanes import WEIGHTS, aggregate_lanes
from freightflow.operators.routing import build_region_lookup, route_shipments
from freightflow.sources.dated import DatePartitionedTable
from freightflow.sources.storage import Storage

SCHEMA = "booking_date date, region_a string, region_b string, weight_ab bigint, weight_ba bigint, n_shipments bigint"


def daily_lanes_table(storage: Storage) -> DatePartitionedTable:
    """Return the daily lanes table, which is partitioned by booking date and tracks the applied batches."""
    return storage.dated_table("daily_lanes", SCHEMA, "booking_date")


def refresh_daily_lanes(
    storage: Storage, batches: Iterable[tuple[int, DataFrame]]
) -> DataFrame:
    """Merge each batch whose id has not been applied yet, and return the table.

    A batch rewrites only the affected date partitions and never reads earlier shipments. Its rows and
    batch id are committed in one atomic write, so it is applied exactly once even if it is redelivered.
    """
    table = daily_lanes_table(storage)
    lookup = build_region_lookup(storage.read("locations"))
    for batch_id, shipments in batches:
        if batch_id not in table.batches():
            lanes = aggregate_lanes(
                route_shipments(shipments, lookup).select("*", booking_date()),
                by=["booking_date"],
            )
            table.add_up(lanes, [*WEIGHTS, "n_shipments"], batch_id)
    return table.read()


def incremental_lane_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shipments in three batches, merging each into the stored daily lanes."""
    storage = Storage.scratch(spark, data_dir)
    return refresh_daily_lanes(
        storage, enumerate(split_into_batches(storage.read("shipments"), "shipment_id"))
    )
