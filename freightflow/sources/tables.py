"""Input table schemas and readers. Each table is stored as ``<name>.parquet``, either a file or a folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PACKAGES_TYPE = "array<struct<x: bigint, y: bigint, z: bigint, weight: bigint>>"

SCHEMAS = {
    "shipments": (
        "shipment_id bigint, origin string, destination string, duration bigint, "
        f"requirements array<string>, packages {PACKAGES_TYPE}, booked_at timestamp_ntz"
    ),
    "locations": "seq bigint, location_code string, region_code string",
    "regions": "region_code string",
    "location_updates": (
        "update_id bigint, location_code string, region_code string, changed_at timestamp_ntz"
    ),
    "order_lines": "line_id bigint, dataset_serial string, shard int, line string",
    "location_lines": "line_id bigint, dataset_serial string, line string",
    "region_lines": "line_id bigint, dataset_serial string, line string",
    "accounts": "account_id bigint, username string, date_joined timestamp_ntz",
    "input_datasets": (
        "dataset_id bigint, account_id bigint, dataset_serial string, publish_date date, exp_date date"
    ),
    "result_datasets": (
        "result_id bigint, dataset_id bigint, result_serial string, publish_date date, exp_date date, "
        "signature string, tags array<string>"
    ),
    "result_files": "result_serial string, body string",
    "roads": "road_id bigint, region_a string, region_b string, km bigint, hours bigint",
}

LINE_TABLES = ("region_lines", "location_lines", "order_lines")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from local rows. Uses Arrow, so no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
