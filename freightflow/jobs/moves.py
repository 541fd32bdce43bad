"""Track location inserts, moves and withdrawals, and restate the affected flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freightflow.errors import NotFoundError
from freightflow.functions.reshape import explode_to_two_rows
from freightflow.operators.joins import join_lookup
from freightflow.operators.lanes import aggregate_flows
from freightflow.operators.routing import FLOW, current_regions, route_shipments
from freightflow.operators.updates import (
    filter_valid_updates,
    compare_regions,
    apply_updates,
    build_region_history,
    update_rejection_reason,
)
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.tables import SCHEMAS

LOCATION_KEY = ["location_code"]
LOOKUP_SCHEMA = "location_code string, region_code string, changed_at timestamp_ntz, update_id bigint"
HISTORY_SCHEMA = "location_code string, period_no bigint, region_code string, valid_from timestamp_ntz, valid_to timestamp_ntz"
FLOWS_SCHEMA = (
    "origin_region string, destination_region string, n_shipments bigint, weight bigint"
)


class LocationUpdateTables:
    """Output tables of the location update jobs.

    ``lookup`` keeps withdrawn locations as tombstones (null region), so a late-arriving update cannot restore them.
    Each version of ``flows`` has the same number as the ``lookup`` version it was aggregated with.
    """

    def __init__(self, storage: Storage):
        self.lookup = storage.keyed_table(
            "location_lookup", LOOKUP_SCHEMA, LOCATION_KEY
        )
        self.ignored = storage.keyed_table(
            "ignored_updates",
            f"{SCHEMAS['location_updates']}, reason string",
            ["update_id"],
        )
        self.update_log = storage.table(
            "location_update_log", SCHEMAS["location_updates"]
        )
        self.history = storage.keyed_table(
            "location_history", HISTORY_SCHEMA, LOCATION_KEY
        )
        self.flows = storage.table("region_flows", FLOWS_SCHEMA)


def get_or_create_lookup(storage: Storage) -> DataFrame:
    """Return the stored lookup, initializing it from each location's current region if it does not exist."""
    lookup = LocationUpdateTables(storage).lookup
    if not lookup.versions():
        null_update_columns = {"changed_at": lit(None), "update_id": lit(None)}
        lookup.replace(
            current_regions(storage.read("locations")).withColumns(null_update_columns)
        )
    return lookup.read()


def merge_updates(storage: Storage, updates: DataFrame) -> DataFrame:
    """Atomically upsert a batch of updates into the stored lookup, and return each location's outcome."""
    tables = LocationUpdateTables(storage)
    old_lookup = get_or_create_lookup(storage)
    tables.ignored.upsert(
        updates.withColumn("reason", update_rejection_reason())
        .where("reason IS NOT NULL")
        .distinct()
    )
    tables.lookup.upsert(
        apply_updates(tables.lookup.rows_of(filter_valid_updates(updates)), updates)
    )
    return compare_regions(old_lookup, tables.lookup.read())


def record_history(storage: Storage, updates: DataFrame) -> DataFrame:
    """Log a batch of updates, rebuild the validity periods of the affected locations and return the full history."""
    tables = LocationUpdateTables(storage)
    tables.update_log.append(filter_valid_updates(updates))
    initial_regions = current_regions(storage.read("locations"))
    logged_updates = tables.update_log.read()
    if tables.history.versions():
        affected_keys = save(
            filter_valid_updates(updates).select(*LOCATION_KEY).distinct()
        )
        initial_regions = initial_regions.join(
            affected_keys.for_join, LOCATION_KEY, "left_semi"
        )
        logged_updates = join_lookup(
            logged_updates,
            affected_keys,
            LOCATION_KEY,
            how="left_semi",
            spread_by=["update_id"],
        )
        tables.history.upsert(
            build_region_history(initial_regions, logged_updates),
            keys=affected_keys.frame,
        )
    else:
        tables.history.replace(build_region_history(initial_regions, logged_updates))
    return tables.history.read()


def store_flows(storage: Storage) -> None:
    """Aggregate shipments into flows using the stored lookup, unless flows exist for its current version."""
    tables = LocationUpdateTables(storage)
    lookup = save(
        get_or_create_lookup(storage).select("location_code", "region_code").dropna()
    )
    tables.flows.replace(
        aggregate_flows(route_shipments(storage.read("shipments"), lookup)),
        max(tables.lookup.versions()),
    )


def restate_flows(storage: Storage) -> DataFrame:
    """Incrementally update the stored flows to the current lookup version, and return those whose weight changed.

    Only shipments with a moved endpoint are affected: each is subtracted from its old flow and added to its new one.
    """
    tables = LocationUpdateTables(storage)
    if not tables.flows.versions():
        raise NotFoundError("there are no stored flows to restate")
    old_lookup = tables.lookup.read(as_of=max(tables.flows.versions()))
    deltas = _compute_flow_deltas(
        storage.read("shipments"), compare_regions(old_lookup, tables.lookup.read())
    )
    merged = save(
        tables.flows.read()
        .withColumn("old_weight", col("weight"))
        .unionByName(deltas.withColumn("old_weight", lit(0)))
        .groupBy(*FLOW)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_shipments", "old_weight", "weight")
            )
        )
    ).frame
    tables.flows.replace(merged.where("n_shipments > 0"), max(tables.lookup.versions()))
    return merged.where("weight <> old_weight").selectExpr(
        *FLOW, "old_weight", "weight AS new_weight"
    )


def apply_location_updates(storage: Storage, updates: DataFrame) -> DataFrame:
    """Merge a batch of updates and restate the flows, initializing the flows table first if it does not exist."""
    if not LocationUpdateTables(storage).flows.versions():
        store_flows(storage)
    merge_updates(storage, updates)
    return restate_flows(storage)


def _compute_flow_deltas(
    shipments: DataFrame, region_comparison: DataFrame
) -> DataFrame:
    """Return signed deltas to the shipment count and weight of flows, given each location's old and new region."""
    region_pairs = save(
        region_comparison.selectExpr(
            "location_code",
            "struct(old_region AS old, new_region AS new) AS region_code",
        )
    )
    affected_shipments = route_shipments(shipments, region_pairs).where(
        "origin_region.old IS DISTINCT FROM origin_region.new "
        "OR destination_region.old IS DISTINCT FROM destination_region.new"
    )
    delta_rows = explode_to_two_rows(
        origin_region=("origin_region.old", "origin_region.new"),
        destination_region=("destination_region.old", "destination_region.new"),
        n_shipments=("-n_shipments", "n_shipments"),
        weight=("-weight", "weight"),
    )
    return aggregate_flows(affected_shipments).select(delta_rows).dropna()


def merge_location_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge subsequent warehouse uploads into the stored lookup: insert, move and withdraw locations."""
    storage = Storage.scratch(spark, data_dir)
    return merge_updates(storage, storage.read("location_updates"))


def location_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each location's region history with validity periods (SCD Type 2)."""
    storage = Storage.scratch(spark, data_dir)
    return record_history(storage, storage.read("location_updates"))


def restate_flows_after_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the region flows, apply the location updates, restate the flows and return those that changed."""
    storage = Storage.scratch(spark, data_dir)
    return apply_location_updates(storage, storage.read("location_updates"))
