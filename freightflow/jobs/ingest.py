"""Load raw uploads and shipments into typed tables, quarantining invalid rows.

With ``strict``, a row that would be quarantined fails the job before anything is stored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_join, array_size, col, expr, lit, posexplode

from freightflow.operators import uploads
from freightflow.operators.joins import join_lookup
from freightflow.operators.routing import (
    ENDPOINTS,
    FLOW,
    with_regions_single_shuffle,
    build_region_lookup,
    with_regions,
)
from freightflow.operators.uploads import DATASET
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.tables import SCHEMAS, literal_table

REGIONS_SCHEMA = f"line_id bigint, {DATASET} string, region_code string"
LOOKUP_SCHEMA = f"{DATASET} string, location_code string, region_code string, n_lines bigint, region_listed boolean"
ROUTED_SCHEMA = (
    f"{SCHEMAS['shipments']}, origin_region string, destination_region string"
)


class IngestTables:
    """Output tables of the ingest jobs. Reloading a dataset replaces only that dataset's rows.

    ``orders`` holds both the typed shipments and the quarantined lines, so that they are updated atomically.
    """

    def __init__(self, storage: Storage):
        self.orders = storage.keyed_table(
            "dataset_orders", uploads.CLASSIFIED_ORDERS_SCHEMA, [DATASET]
        )
        self.regions = storage.keyed_table("dataset_regions", REGIONS_SCHEMA, [DATASET])
        self.locations = storage.keyed_table(
            "dataset_locations", LOOKUP_SCHEMA, [DATASET]
        )
        self.rejected_locations = storage.keyed_table(
            "rejected_location_lines", uploads.REJECTED_LOCATIONS_SCHEMA, [DATASET]
        )
        self.routed = storage.table("routed_shipments", ROUTED_SCHEMA)
        self.unrouted = storage.table(
            "unrouted_shipments", f"{ROUTED_SCHEMA}, reason string"
        )


@dataclass(frozen=True)
class LoadCounts:
    """Counts of the order lines read, stored and rejected by a load."""

    n_read: int
    n_stored: int
    n_rejected: int


def load_orders(
    storage: Storage, serial: str | None = None, strict: bool = False
) -> LoadCounts:
    """Parse and store the order shards of one or all datasets. Each line becomes a shipment or a rejected row.

    Rows are clustered by dataset within each file, so that reading one dataset skips the rest.
    """
    storage.require_dataset(serial)
    order_lines = storage.lines("order_lines", serial)
    if strict:
        uploads.fail_on_rejected(
            uploads.malformed_orders(order_lines), "malformed order lines"
        )

    counts = Observation()
    classified = uploads.classify_orders(order_lines.sortWithinPartitions(DATASET))
    observed = classified.observe(
        counts, expr("count(*) AS n_read"), expr("count(reason) AS n_rejected")
    )
    IngestTables(storage).orders.upsert(
        observed, keys=_get_dataset_keys(storage, serial)
    )
    return LoadCounts(
        n_stored=counts.get["n_read"] - counts.get["n_rejected"], **counts.get
    )


def loaded_shipments(storage: Storage, serial: str | None = None) -> DataFrame:
    """Read the stored typed shipments of one or all datasets."""
    return uploads.filter_accepted_orders(_read_loaded_orders(storage, serial))


def read_quarantined_orders(storage: Storage, serial: str | None = None) -> DataFrame:
    """Read the malformed lines of one or all loaded datasets, with their source position and rejection reason."""
    return uploads.filter_rejected_orders(_read_loaded_orders(storage, serial))


def _read_loaded_orders(storage: Storage, serial: str | None) -> DataFrame:
    orders = IngestTables(storage).orders
    return orders.read() if serial is None else orders.where(col(DATASET) == serial)


def load_dimensions(
    storage: Storage, serial: str | None = None, strict: bool = False
) -> None:
    """Store the region list, including duplicates, and the location lookup of one or all datasets."""
    storage.require_dataset(serial)
    tables = IngestTables(storage)
    location_lines = storage.lines("location_lines", serial)
    regions = storage.lines("region_lines", serial).withColumnRenamed(
        "line", "region_code"
    )
    rejected = uploads.malformed_locations(location_lines)
    if strict:
        uploads.fail_on_rejected(rejected, "malformed location lines")

    listed_regions = save(
        regions.select(
            DATASET, "region_code", lit(True).alias("region_listed")
        ).distinct()
    )
    locations = uploads.dataset_regions(location_lines)
    lookup = join_lookup(
        locations,
        listed_regions,
        [DATASET, "region_code"],
        how="left",
        spread_by=["location_code"],
    )
    dataset_keys = save(
        uploads.distinct_serials(
            location_lines, regions, _get_dataset_keys(storage, serial)
        )
    ).frame
    tables.rejected_locations.upsert(rejected, keys=dataset_keys)
    tables.regions.upsert(regions, keys=dataset_keys)
    tables.locations.upsert(lookup.fillna({"region_listed": False}), keys=dataset_keys)


def store_routed_shipments(storage: Storage, strict: bool = False) -> None:
    """Store every shipment in the network, with all its columns plus its origin and destination regions."""
    tables = IngestTables(storage)
    shipments = storage.read("shipments")
    lookup = build_region_lookup(storage.read("locations"))
    is_unrouted = col("reason").isNotNull()
    if strict:
        endpoints = with_regions(
            shipments.select("shipment_id", *ENDPOINTS), lookup, how="left"
        )
        unrouted = endpoints.withColumn("reason", uploads.unmapped_reason()).where(
            is_unrouted
        )
        uploads.fail_on_rejected(unrouted, "shipments with an unmapped end")
    enriched = with_regions_single_shuffle(shipments, lookup).withColumn(
        "reason", uploads.unmapped_reason()
    )
    tables.routed.replace_and_divert(enriched, is_unrouted, tables.unrouted)


def _get_dataset_keys(storage: Storage, serial: str | None) -> DataFrame:
    """Return the upsert key for ``serial``, if given, so a load replaces its rows even if it has no lines left."""
    return literal_table(
        storage.spark, f"{DATASET} string", [] if serial is None else [(serial,)]
    )


def ingest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all order shards into the stored shipment table, and return one row per package."""
    storage = Storage.scratch(spark, data_dir)
    load_orders(storage)
    shipments = loaded_shipments(storage).withColumns(
        {
            "n_requirements": array_size("requirements").cast("bigint"),
            "requirements": array_join("requirements", "|"),
        }
    )
    return shipments.select("*", posexplode("packages")).selectExpr(
        "line_id",
        "pos + 1L AS package_no",
        DATASET,
        *ENDPOINTS,
        "duration",
        "n_requirements",
        "requirements",
        "col.*",
    )


def ingest_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dataset's regions and locations, and return the stored lookup."""
    storage = Storage.scratch(spark, data_dir)
    load_dimensions(storage)
    return IngestTables(storage).locations.read()


def attach_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the routed shipments, and return their endpoints and regions."""
    storage = Storage.scratch(spark, data_dir)
    store_routed_shipments(storage)
    return IngestTables(storage).routed.read().select("shipment_id", *ENDPOINTS, *FLOW)
