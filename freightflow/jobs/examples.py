"""Example data: a standard-size cataloged dataset for trying out jobs, and synthetic tables of any size."""

from datetime import date
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, min_by

from freightflow.functions.lines import encode_order, encode_packages
from freightflow.jobs.catalog import (
    DEFAULT_RUN_DATE,
    get_account_id,
    new_dataset_serial,
    register_datasets,
)
from freightflow.operators import generate
from freightflow.operators.generate import DEFAULT_SEED
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.datasets import (
    LOCATIONS_FILE,
    N_SHARDS,
    REGIONS_FILE,
    scan_files,
    shard_name,
    shard_names,
)
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.tables import PACKAGES_TYPE, literal_table, read_table
from freightflow.sources.text import with_line_numbers, write_files

# Minimum and maximum number of orders per shard in an example dataset.
ORDERS_PER_SHARD = (2000, 2400)

GENERATED_SCHEMA = (
    "shipment_no bigint, origin string, destination string, duration bigint, "
    f"requirements array<string>, packages {PACKAGES_TYPE}"
)


def generate_example_lines(spark: SparkSession, seed: int) -> DataFrame:
    """Generate ``file_name``, ``position`` and ``line`` rows for the eight files of an example dataset."""
    regions = generate.generate_codes(
        spark, generate.REGION_DRAWS, generate.REGION_CODE_LENGTH, seed
    ).toDF("region_code")
    locations = save(generate.draw_locations(regions, seed=seed)).frame
    rng = Random(seed)
    shard_ends = list(
        accumulate(rng.randint(*ORDERS_PER_SHARD) for _ in range(N_SHARDS))
    )
    shard = sum((col("shipment_no") > end).cast("int") for end in shard_ends)
    orders = generate.draw_shipments(locations, shard_ends[-1], seed)
    return (
        orders.select(shard_name(shard), "shipment_no", encode_order())
        .union(regions.select(lit(REGIONS_FILE), lit(0), "region_code"))
        .union(
            locations.select(
                lit(LOCATIONS_FILE),
                lit(0),
                concat_ws("\t", "location_code", "region_code"),
            )
        )
        .toDF("file_name", "position", "line")
    )


def create_example(storage: Storage, username: str, seed: int, run_date: date) -> str:
    """Write an example dataset for a user and return its serial. It is cataloged only after all files are written."""
    account_id = get_account_id(storage, username)
    serial = new_dataset_serial(storage)
    sorted_lines = (
        generate_example_lines(storage.spark, seed)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "position", "line")
    )
    write_files(
        sorted_lines,
        storage.dataset_folder(serial),
        [REGIONS_FILE, LOCATIONS_FILE, *shard_names()],
    )
    entry = literal_table(
        storage.spark,
        "position bigint, account_id bigint, dataset_serial string",
        [(1, account_id, serial)],
    )
    register_datasets(storage, entry, run_date)
    return serial


def store_generated_shipments(
    storage: Storage, n_shipments: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a typed shipment table from the network's locations, store it and return it."""
    table = storage.table("generated_shipments", GENERATED_SCHEMA)
    table.replace(generate.draw_shipments(storage.read("locations"), n_shipments, seed))
    return table.read()


def example_dataset_job(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create an example dataset for the first account, and return the numbered lines of its files."""
    storage = Storage.scratch(spark, data_dir)
    username = storage.read("accounts").agg(min_by("username", "account_id")).first()[0]
    serial = create_example(storage, username, seed, DEFAULT_RUN_DATE)
    lines = scan_files(spark, storage.dataset_folder(serial), "*")
    return with_line_numbers(lines, ["file_name"]).select(
        "file_name", "line_no", "line"
    )


def generate_locations(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic locations in the real regions, using the larger of the real and standard table sizes."""
    n_draws = max(
        read_table(spark, data_dir, "locations").count(), generate.LOCATION_DRAWS
    )
    return generate.draw_locations(
        read_table(spark, data_dir, "regions"), n_draws, seed=seed
    )


def generate_shipments(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many synthetic shipments as real ones, using the real locations, with packages encoded as text."""
    storage = Storage.scratch(spark, data_dir)
    shipments = store_generated_shipments(
        storage, storage.read("shipments").count(), seed
    )
    return shipments.select(
        "shipment_no", *ENDPOINTS, "duration", encode_packages().alias("packages")
    )
