"""Export typed tables as the text files of a dataset folder. Existing files are never overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from freightflow.functions.lines import (
    encode_order,
    order_encoding_error,
    is_serializable_code,
)
from freightflow.operators.routing import get_latest_listings
from freightflow.sources.datasets import (
    LOCATIONS_FILE,
    N_SHARDS,
    REGIONS_FILE,
    read_relation,
    scan_files,
    shard_name,
    shard_names,
)
from freightflow.sources.scratch import save, create_scratch_folder
from freightflow.sources.tables import read_table, read_tables
from freightflow.sources.text import write_files

REJECTED_DIMENSIONS = "rejected/dimensions"
REJECTED_SHIPMENTS = "rejected-shipments.json"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_dimensions(
    regions: DataFrame, locations: DataFrame, folder: str
) -> DataFrame:
    """Write the region list and each location's current region.

    Rows with a code that is null or contains a tab or line break are written to ``rejected/`` in the
    folder instead, and returned.
    """
    region_lines = regions.select(
        lit(REGIONS_FILE).alias("file_name"),
        "region_code",
        when(is_serializable_code("region_code"), col("region_code")).alias("line"),
    )
    has_serializable_codes = is_serializable_code(
        "location_code"
    ) & is_serializable_code("region_code")
    location_lines = save(get_latest_listings(locations)).frame.select(
        lit(LOCATIONS_FILE).alias("file_name"),
        "*",
        when(
            has_serializable_codes, concat_ws("\t", "location_code", "region_code")
        ).alias("line"),
    )
    lines = location_lines.unionByName(region_lines, allowMissingColumns=True)
    write_files(lines.where("line IS NOT NULL"), folder, [REGIONS_FILE, LOCATIONS_FILE])
    return _write_rejected_rows(
        lines.where("line IS NULL").drop("line"), f"{folder}/{REJECTED_DIMENSIONS}"
    )


def export_shipments(
    shipments: DataFrame, folder: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Write shipments as order shards of roughly equal size that round-trip through ingest.

    Shipments that cannot be serialized are written in the same pass to a JSON Lines file, each with a
    rejection reason, and are returned.
    """
    validated = shipments.withColumn("reason", order_encoding_error())
    is_serializable = col("reason").isNull()
    shard = shard_name(pmod(xxhash64("shipment_id"), lit(n_shards)), n_shards)
    lines = validated.select(
        when(is_serializable, shard).otherwise(REJECTED_SHIPMENTS).alias("file_name"),
        when(is_serializable, encode_order())
        .otherwise(to_json(struct("*"), _JSON_OPTIONS))
        .alias("line"),
    )
    write_files(lines, folder, [*shard_names(n_shards), REJECTED_SHIPMENTS])
    return lines.sparkSession.read.options(**_JSON_OPTIONS).json(
        f"{folder}/{REJECTED_SHIPMENTS}", validated.schema
    )


def _write_rejected_rows(rejected: DataFrame, path: str) -> DataFrame:
    rejected.write.parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def write_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the region and location tables as text, then read back and return the lines."""
    folder = create_scratch_folder(spark)
    export_dimensions(*read_tables(spark, data_dir, "regions", "locations"), folder)
    return scan_files(spark, folder, f"{{{REGIONS_FILE},{LOCATIONS_FILE}}}").selectExpr(
        "file_name AS relation", "line"
    )


def write_shipment_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shipments as six text shards, then read back and return the lines."""
    folder = create_scratch_folder(spark)
    export_shipments(read_table(spark, data_dir, "shipments"), folder)
    return read_relation(spark, folder, "order_lines", in_order=False).selectExpr(
        "bigint(shard) AS shard", "line"
    )
