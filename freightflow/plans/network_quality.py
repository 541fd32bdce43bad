"""Data quality checks on the typed tables for records that the lane analysis skips or may double-count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
)

from freightflow.functions.dates import booking_date, interval_to_seconds
from freightflow.functions.packages import PACKAGE_FIELDS
from freightflow.functions.reshape import explode_to_two_rows
from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import max_before, with_running_aggregates
from freightflow.operators.routing import (
    ENDPOINTS,
    FLOW,
    build_region_lookup,
    with_regions,
)
from freightflow.sources.scratch import save
from freightflow.sources.tables import read_table, read_tables

LATENESS_THRESHOLD_SECONDS = 600


def find_unmapped(shipments: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the shipments affected by each location code without a region, per endpoint role."""
    endpoints = shipments.unpivot(
        "shipment_id", list(ENDPOINTS), "role", "location_code"
    )
    unmapped = join_lookup(
        endpoints,
        build_region_lookup(locations),
        ["location_code"],
        how="left_anti",
        spread_by=["shipment_id"],
    )
    return unmapped.groupBy("role", "location_code").agg(
        expr("count(*) AS n_shipments")
    )


def audit_dimensions(
    locations: DataFrame, regions: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return one row per ``problem`` and location or region ``code``; ``n`` counts the affected rows or locations."""
    location_stats = save(
        locations.where("location_code IS NOT NULL")
        .groupBy(col("location_code").alias("code"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("max_by(region_code, seq) AS region"),
            expr("min(region_code) < max(region_code) AS has_conflict"),
        )
    ).frame
    used_codes = shipments.select(
        explode(array(*ENDPOINTS)).alias("code"), lit(True).alias("is_used")
    ).distinct()
    location_findings = _unpivot_findings(
        location_stats.join(used_codes, "code", "left"),
        conflicting_regions=expr("if(has_conflict, n_rows, NULL)"),
        no_region=expr("if(region IS NULL, n_rows, NULL)"),
        idle_location=expr("if(is_used IS NULL, n_rows, NULL)"),
    )

    region_refs = regions.selectExpr(
        "region_code AS code", "1 AS as_row", "0 AS as_home"
    ).unionByName(
        location_stats.selectExpr("region AS code", "0 AS as_row", "1 AS as_home")
    )
    region_stats = region_refs.groupBy("code").agg(
        expr("sum(as_row) AS n_rows"), expr("sum(as_home) AS n_locations")
    )
    region_findings = _unpivot_findings(
        region_stats.where("code IS NOT NULL"),
        unlisted_region=expr("if(n_rows = 0, n_locations, NULL)"),
        unused_region=expr("if(n_locations = 0, n_rows, NULL)"),
        repeated_region=expr("if(n_rows > 1, n_rows, NULL)"),
    )
    return location_findings.unionByName(region_findings)


def _unpivot_findings(codes: DataFrame, **counts: Column) -> DataFrame:
    """Unpivot ``counts`` into one row per code and problem, dropping null counts."""
    findings = codes.withColumns(counts).unpivot("code", list(counts), "problem", "n")
    return findings.where("n IS NOT NULL").select("problem", "code", "n")


def infer_missing_regions(shipments: DataFrame, locations: DataFrame) -> DataFrame:
    """Infer each unmapped location's region as the most common region among its trading partners."""
    routed = with_regions(
        shipments.select("shipment_id", *ENDPOINTS),
        build_region_lookup(locations),
        how="left",
    )
    endpoints = routed.select(
        explode_to_two_rows(
            location_code=ENDPOINTS,
            own=FLOW,
            partner=ENDPOINTS[::-1],
            region=FLOW[::-1],
        )
    )
    partner_counts = (
        endpoints.where("location_code IS NOT NULL AND own IS NULL")
        .groupBy("location_code", "region")
        .agg(expr("count(DISTINCT if(region IS NULL, NULL, partner)) AS n"))
    )
    return partner_counts.groupBy("location_code").agg(
        expr("min_by(region, struct(-n, region)) AS suggested_region"),
        expr("max(n) AS n_votes"),
        expr("sum(n) AS n_partners"),
    )


def find_duplicates(shipments: DataFrame) -> DataFrame:
    """Find groups of shipments that are identical except for their ID.

    Packages are compared field by field, so a null package equals one whose four fields are all null.
    Only shipments with a duplicate fingerprint are compared, so the rest are never held in memory.
    """
    key_cols = [
        *ENDPOINTS,
        "duration",
        "booked_at",
        "requirements",
        *(f"packages.{name}" for name in PACKAGE_FIELDS),
    ]
    hashed = shipments.withColumn("fingerprint", xxhash64(*key_cols))
    duplicate_hashes = save(
        hashed.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    candidates = join_lookup(
        hashed,
        duplicate_hashes,
        ["fingerprint"],
        how="left_semi",
        spread_by=["shipment_id"],
    )
    groups = candidates.groupBy(*key_cols).agg(
        expr("min(shipment_id) AS first_id"),
        expr("max(shipment_id) AS last_id"),
        expr("count(*) AS n_copies"),
    )
    return groups.where("n_copies > 1").select(
        "first_id", "last_id", "n_copies", *ENDPOINTS
    )


def measure_lateness(
    shipments: DataFrame, threshold_seconds: int = LATENESS_THRESHOLD_SECONDS
) -> DataFrame:
    """Summarize lateness per booking date, measured against the latest booking time seen when each record arrived."""
    bookings = shipments.where("booked_at IS NOT NULL").select(
        "shipment_id", "booked_at"
    )
    with_running_max = with_running_aggregates(
        bookings, order=["shipment_id"], newest=max_before(col("booked_at"))
    )
    lateness = interval_to_seconds(greatest("newest", "booked_at") - col("booked_at"))
    return with_running_max.groupBy(booking_date()).agg(
        expr("count(*) AS n_shipments"),
        count_if(lateness > threshold_seconds).alias("n_late"),
        F.max(lateness).alias("max_lateness"),
    )


def unmapped_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shipment endpoints without a region, so the locations table can be fixed in one pass."""
    return find_unmapped(*read_tables(spark, data_dir, "shipments", "locations"))


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting, unused and orphaned entries in the location and region dimensions."""
    return audit_dimensions(
        *read_tables(spark, data_dir, "locations", "regions", "shipments")
    )


def suggest_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a region for each unmapped location that sends or receives shipments."""
    return infer_missing_regions(
        *read_tables(spark, data_dir, "shipments", "locations")
    )


def repeated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate shipments. Reports count them separately, but they may be double bookings."""
    return find_duplicates(read_table(spark, data_dir, "shipments"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving shipment records, to help determine when a day's metrics are complete."""
    return measure_lateness(read_table(spark, data_dir, "shipments"))
