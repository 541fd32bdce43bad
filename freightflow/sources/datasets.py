"""Dataset folders: ``<serial>/regions``, ``<serial>/locations`` and ``<serial>/orders-part-NNNNN``."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    sha2,
    shiftrightunsigned,
    substring,
    substring_index,
    try_subtract,
    when,
    xxhash64,
)

from freightflow.errors import StorageError
from freightflow.sources.text import read_lines, with_line_numbers

# The file layout of a dataset.
REGIONS_FILE = "regions"
LOCATIONS_FILE = "locations"
SHARD_FILE = "orders-part-%05d"
N_SHARDS = 6
MAX_SHARD_LINES = 2**40

FILE_PATTERNS = {
    "region_lines": REGIONS_FILE,
    "location_lines": LOCATIONS_FILE,
    "order_lines": "orders-part-*",
}
SAFE_SERIAL_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_-]{0,62}"


def validate_serial(serial: str) -> str:
    """Return the serial if it is a safe folder name; otherwise raise ``StorageError`` to prevent path traversal."""
    if not re.fullmatch(SAFE_SERIAL_PATTERN, serial):
        raise StorageError(f"{serial!r} is not a serial")
    return serial


def folder_name(serial: Column) -> Column:
    """Return the serial if it is a safe folder name, otherwise its truncated SHA-256 digest."""
    return when(serial.rlike(rf"\A{SAFE_SERIAL_PATTERN}\z"), serial).otherwise(
        substring(sha2(serial, 256), 1, 40)
    )


def shard_names(n_shards: int = N_SHARDS) -> list[str]:
    """Return the file names of a dataset's order shards."""
    return [SHARD_FILE % shard for shard in range(n_shards)]


def shard_name(shard: Column, n_shards: int = N_SHARDS) -> Column:
    """Return the file name for a shard index."""
    return get(lit(shard_names(n_shards)), shard.cast("int"))


def scan_files(spark: SparkSession, folder_glob: str, file_pattern: str) -> DataFrame:
    """Read matching files in dataset folders with ``read_lines``, adding ``dataset_serial`` and ``file_name``."""

    def segment_from_end(position: int) -> Column:
        return substring_index(substring_index("path", "/", -position), "/", 1)

    is_part_file = segment_from_end(1).startswith("part-")
    return read_lines(spark, f"{folder_glob}/{file_pattern}").select(
        "*",
        when(is_part_file, segment_from_end(3))
        .otherwise(segment_from_end(2))
        .alias("dataset_serial"),
        when(is_part_file, segment_from_end(2))
        .otherwise(segment_from_end(1))
        .alias("file_name"),
    )


def read_relation(
    spark: SparkSession, folder_glob: str, table: str, in_order: bool = True
) -> DataFrame:
    """Read one relation from a dataset folder, or a glob of folders, using its line table's schema.

    All order shards are read in a single scan. For regions and locations, ``line_id`` is the line number.
    For orders, it is the line number within the shard plus a negative hash of the dataset and shard,
    which makes it deterministic and unique. With ``in_order=False`` the IDs are arbitrary, which
    saves a pass over the files.
    """
    lines = scan_files(spark, folder_glob, FILE_PATTERNS[table])
    if in_order:
        lines = with_line_numbers(lines, ["dataset_serial", "file_name"]).withColumn(
            "line_id", col("line_no")
        )
    if table != "order_lines":
        return lines.select("line_id", "dataset_serial", "line")
    shards = lines.withColumn(
        "shard", substring_index("file_name", "part-", -1).try_cast("int")
    )
    return shards.select(
        (_shard_base_id() + col("line_id")).alias("line_id"),
        "dataset_serial",
        "shard",
        "line",
    )


def order_line_number() -> Column:
    """Return an order's 1-based line number within its shard file, or null if it came from the line table."""
    line_number = try_subtract("line_id", _shard_base_id())
    return when(line_number.between(1, MAX_SHARD_LINES), line_number)


def _shard_base_id() -> Column:
    return shiftrightunsigned(xxhash64("dataset_serial", "shard"), 2) + lit(-(2**63))
