"""Count, validate and parse the raw lines of any number of uploaded datasets at once."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from freightflow.errors import BadInputError
from freightflow.functions import lines
from freightflow.operators.routing import with_regions
from freightflow.sources.datasets import order_line_number
from freightflow.sources.scratch import save
from freightflow.sources.tables import PACKAGES_TYPE, SCHEMAS

DATASET = "dataset_serial"
DECODED_ORDERS_SCHEMA = (
    "line_id bigint, dataset_serial string, shard int, origin string, destination string, "
    f"duration bigint, requirements array<string>, packages {PACKAGES_TYPE}"
)
CLASSIFIED_ORDERS_SCHEMA = f"{DECODED_ORDERS_SCHEMA}, line string, reason string"
REJECTED_LOCATIONS_SCHEMA = f"{SCHEMAS['location_lines']}, reason string"


def distinct_serials(*line_tables: DataFrame) -> DataFrame:
    """Return the distinct dataset serials across all the given tables."""
    return reduce(
        DataFrame.unionByName, (table.select(DATASET) for table in line_tables)
    ).distinct()


def malformed_orders(order_lines: DataFrame) -> DataFrame:
    """Return the malformed order lines with their rejection ``reason``."""
    return order_lines.withColumn("reason", lines.order_parse_error()).where(
        "reason IS NOT NULL"
    )


def decode_orders(order_lines: DataFrame) -> DataFrame:
    """Parse each well-formed order line into a typed shipment, keeping its lineage columns."""
    return (
        order_lines.where(lines.order_parse_error().isNull())
        .select("*", *lines.decode_order())
        .drop("line")
    )


def classify_orders(order_lines: DataFrame) -> DataFrame:
    """Validate and parse order lines in one pass. Malformed rows keep the raw ``line`` and get a ``reason``."""
    validated = order_lines.withColumn("reason", lines.order_parse_error())
    is_valid = col("reason").isNull()
    decoded = when(is_valid, struct(*lines.decode_order()))
    classified = validated.withColumns(
        {"decoded": decoded, "line": when(~is_valid, col("line"))}
    )
    return classified.select("line_id", DATASET, "shard", "decoded.*", "line", "reason")


def filter_accepted_orders(classified: DataFrame) -> DataFrame:
    """Return the valid classified order lines as typed shipments."""
    return classified.where("reason IS NULL").drop("line", "reason")


def filter_rejected_orders(classified: DataFrame) -> DataFrame:
    """Return the malformed classified order lines, with ``line_no`` for those read from a shard file."""
    lineage_cols = "line_id", DATASET, "shard", order_line_number().alias("line_no")
    return classified.where("reason IS NOT NULL").select(
        *lineage_cols, "line", "reason"
    )


def malformed_locations(location_lines: DataFrame) -> DataFrame:
    """Return the location lines that do not have exactly two fields, with their rejection ``reason``."""
    return location_lines.where(~lines.is_location_line()).select(
        "*", lines.location_parse_error()
    )


def decode_locations(location_lines: DataFrame) -> DataFrame:
    """Parse the valid location lines, keeping duplicates."""
    return (
        location_lines.where(lines.is_location_line())
        .select("*", *lines.decode_location())
        .drop("line")
    )


def classify_locations(location_lines: DataFrame) -> DataFrame:
    """Validate and parse location lines in one pass, adding the location and region codes or a rejection ``reason``."""
    codes = when(lines.is_location_line(), struct(*lines.decode_location()))
    return location_lines.withColumn("codes", codes).select(
        *location_lines.columns, "codes.*", lines.location_parse_error()
    )


def dataset_regions(location_lines: DataFrame) -> DataFrame:
    """Return the region from the last valid line per dataset and location, with the valid line count as ``n_lines``."""
    return (
        decode_locations(location_lines)
        .groupBy(DATASET, "location_code")
        .agg(
            expr("max_by(region_code, line_id) AS region_code"),
            expr("count(*) AS n_lines"),
        )
    )


def enrich_orders(order_lines: DataFrame, location_lines: DataFrame) -> DataFrame:
    """Enrich every order line with its endpoints, their regions and its ``weight``, or a rejection ``reason``.

    The reason is a parse error, ``unknown_origin``, ``unknown_destination`` or ``weight_overflow``
    (the weight does not fit in 64 bits). It is null for valid lines.
    """
    validated = order_lines.select(
        "*", lines.order_parse_error().alias("fault"), *lines.parse_order_endpoints()
    )
    with_weight = validated.withColumn(
        "weight", when(col("fault").isNull(), lines.order_weight())
    )
    enriched = _with_dataset_regions(with_weight, location_lines, how="left")
    overflow_reason = when(col("weight").isNull(), "weight_overflow")
    return enriched.withColumn(
        "reason", coalesce("fault", unmapped_reason(), overflow_reason)
    )


def route_orders(order_lines: DataFrame, location_lines: DataFrame) -> DataFrame:
    """Convert well-formed order lines with mapped endpoints to routed shipments with an exact decimal ``weight``."""
    well_formed = order_lines.where(lines.order_parse_error().isNull())
    with_weight = well_formed.select(
        "*", *lines.parse_order_endpoints(), lines.exact_order_weight().alias("weight")
    )
    return _with_dataset_regions(with_weight, location_lines, how="inner")


def _with_dataset_regions(
    orders: DataFrame, location_lines: DataFrame, how: str
) -> DataFrame:
    lookup = save(dataset_regions(location_lines).drop("n_lines"))
    return with_regions(
        orders, lookup, how=how, within=[DATASET], spread_by=["line_id"]
    )


def unmapped_reason() -> Column:
    """Return the rejection reason for an endpoint with no region, checking the origin first; null if both are mapped."""
    return expr(
        "CASE WHEN origin_region IS NULL THEN 'unknown_origin' "
        "WHEN destination_region IS NULL THEN 'unknown_destination' END"
    )


def fail_on_rejected(rejected: DataFrame, description: str) -> None:
    """Enforce strict mode by raising ``BadInputError`` with the first rejected row found, if any."""
    if (example := rejected.first()) is not None:
        raise BadInputError(f"there are {description}, for example {example.asDict()}")
