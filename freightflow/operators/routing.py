"""Map locations to regions and enrich shipments with their origin and destination regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freightflow.functions.packages import has_valid_weight, total_weight
from freightflow.operators.joins import join_on_endpoints, join_on_grid
from freightflow.sources.scratch import Saved, save
from freightflow.sources.tables import read_table

ENDPOINTS = ("origin", "destination")
FLOW = ("origin_region", "destination_region")


def get_latest_listings(locations: DataFrame) -> DataFrame:
    """Deduplicate by location code, keeping the latest record's region even if it is null."""
    return locations.groupBy("location_code").agg(
        expr("max_by(region_code, seq) AS region_code")
    )


def current_regions(locations: DataFrame) -> DataFrame:
    """Return the latest region for each location, dropping rows with a null location or region."""
    return get_latest_listings(locations).where(
        "location_code IS NOT NULL AND region_code IS NOT NULL"
    )


def build_region_lookup(locations: DataFrame) -> Saved:
    """Materialize ``current_regions`` with size statistics for use in joins."""
    return save(current_regions(locations))


def with_regions(
    shipments: DataFrame,
    lookup: Saved,
    *,
    how: str = "inner",
    ends: Sequence[str] = ENDPOINTS,
    within: Sequence[str] = (),
    spread_by: Sequence[str] = ("shipment_id",),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``<endpoint>_region`` for each endpoint. A left join keeps unmapped shipments, with a null region.

    ``within`` lists additional join keys, for lookups that vary by dataset.
    """
    regions = lookup.renamed(region_code="region")
    return join_on_endpoints(
        shipments,
        regions,
        "location_code",
        ends,
        how=how,
        within=within,
        spread_by=spread_by,
        keys_like=keys_like,
    )


def with_regions_single_shuffle(shipments: DataFrame, lookup: Saved) -> DataFrame:
    """Left join regions as in ``with_regions``, for wide shipment rows that are expensive to shuffle twice."""
    regions = lookup.renamed(region_code="region")
    return join_on_grid(
        shipments,
        regions,
        "location_code",
        ENDPOINTS,
        how="left",
        spread_by=["shipment_id"],
    )


def weigh_shipments(shipments: DataFrame) -> DataFrame:
    """Filter to shipments with a valid weight and add their total ``weight``."""
    return shipments.where(has_valid_weight()).withColumn("weight", total_weight())


def route_shipments(
    shipments: DataFrame, lookup: Saved, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return *routed* shipments, the input to most analyses: those with a weight and a region for both endpoints."""
    return with_regions(
        weigh_shipments(shipments),
        lookup,
        keys_like=shipments if keys_like is None else keys_like,
    )


def read_lookup(spark: SparkSession, data_dir: str) -> Saved:
    """Build the region lookup from the locations table in ``data_dir``."""
    return build_region_lookup(read_table(spark, data_dir, "locations"))


def read_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and route the shipments in ``data_dir``."""
    return route_shipments(
        read_table(spark, data_dir, "shipments"), read_lookup(spark, data_dir)
    )
