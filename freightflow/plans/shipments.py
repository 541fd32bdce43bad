"""Row-level views of shipments and locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from freightflow.functions.packages import (
    has_valid_weight,
    package_count,
    total_weight,
    weight_validation_error,
)
from freightflow.operators.routing import ENDPOINTS, FLOW, current_regions, read_routed
from freightflow.operators.sampling import exact_sample
from freightflow.sources.tables import read_table


def with_weight_check(shipments: DataFrame) -> DataFrame:
    """Add ``n_packages``, plus ``weight`` for valid shipments or the validation error in ``problem`` otherwise."""
    return shipments.withColumns(
        {
            "n_packages": package_count(),
            "weight": when(has_valid_weight(), total_weight()),
            "problem": when(
                ~has_valid_weight().eqNullSafe(True), weight_validation_error()
            ),
        }
    )


def shipment_package_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of packages in each shipment."""
    return read_table(spark, data_dir, "shipments").select(
        "shipment_id", package_count().alias("n_packages")
    )


def shipment_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's package count and either its weight or its weight validation error."""
    validated = with_weight_check(read_table(spark, data_dir, "shipments"))
    return validated.select("shipment_id", "n_packages", "weight", "problem")


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current region of each mapped location."""
    return current_regions(read_table(spark, data_dir, "locations"))


def sample_shipments(
    spark: SparkSession, data_dir: str, n: int = 2, seed: int = 1
) -> DataFrame:
    """Return a uniform sample of exactly ``n`` routed shipments, for spot-checking a report's input."""
    routed = read_routed(spark, data_dir).select(
        "shipment_id", *ENDPOINTS, *FLOW, "weight"
    )
    return exact_sample(routed, n, seed, row_id="shipment_id")
