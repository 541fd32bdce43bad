"""Generate synthetic data of any size. Output is deterministic for a given seed, regardless of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, lit, struct

from freightflow.functions.draws import SeededRandom
from freightflow.functions.packages import PACKAGE_FIELDS, STANDARD_PACKAGES
from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import index_distinct_values
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.tables import PACKAGES_TYPE

DEFAULT_SEED = 1
ROWS_PER_TASK = 2_000_000

# Synthetic data parameters: code lengths, the Beta distribution that skews region sizes, the
# duration values (sampled uniformly), and the maximum number of packages per shipment.
LOCATION_CODE_LENGTH = 6
REGION_CODE_LENGTH = 2
REGION_SIZE_BETA = (2, 5)
DURATIONS = (1, 2, 2, 2, 5, 5)
MAX_PACKAGES = 4

# Number of codes generated for a standard-size dataset, before deduplication.
LOCATION_DRAWS = 8000
REGION_DRAWS = 120


def generate_codes(
    spark: SparkSession, n_draws: int, length: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_draws`` random lowercase strings and return the distinct values as ``code``."""
    code = SeededRandom(seed, "id").code(length, f"code of {length}")
    return _generate_ids(spark, n_draws).select(code.alias("code")).distinct()


def draw_locations(
    regions: DataFrame,
    n_draws: int = LOCATION_DRAWS,
    length: int = LOCATION_CODE_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate distinct location codes and assign each a region, skewed toward alphabetically earlier ``regions``."""
    indexed_regions = index_distinct_values(regions, "region_code", "position")
    codes = generate_codes(regions.sparkSession, n_draws, length, seed)
    position = (
        floor(
            SeededRandom(seed, "code").beta(*REGION_SIZE_BETA, "region")
            * indexed_regions.n_rows
        )
        + 1
    )
    locations = join_lookup(
        codes.withColumn("position", position),
        indexed_regions,
        ["position"],
        how="left",
        spread_by=["code"],
    )
    return locations.selectExpr("code AS location_code", "region_code")


def draw_shipments(
    locations: DataFrame, n_shipments: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate typed shipments, numbered from 1, with uniformly sampled endpoints. Empty if there are no locations."""
    indexed_locations = index_distinct_values(locations, "location_code", "position")
    rng = SeededRandom(seed, "shipment_no")
    shipments = _generate_ids(
        locations.sparkSession, n_shipments if indexed_locations.n_rows else 0
    ).toDF("shipment_no")
    for endpoint in ENDPOINTS:
        with_position = shipments.withColumn(
            "position", rng.below(max(indexed_locations.n_rows, 1), endpoint) + 1
        )
        shipments = with_position.join(
            indexed_locations.renamed(location_code=endpoint).for_join, "position"
        ).drop("position")

    package_structs = [
        struct(
            *(lit(value).alias(name) for name, value in zip(PACKAGE_FIELDS, package))
        )
        for package in STANDARD_PACKAGES
    ]
    candidates = array(
        *(rng.choice(package_structs, f"package:{i}") for i in range(MAX_PACKAGES))
    )
    n_packages = rng.below(MAX_PACKAGES, "package count").cast("int") + 1
    return shipments.select(
        "shipment_no",
        *ENDPOINTS,
        rng.choice([lit(days) for days in DURATIONS], "duration")
        .cast("bigint")
        .alias("duration"),
        array().cast("array<string>").alias("requirements"),
        F.slice(candidates, 1, n_packages).cast(PACKAGES_TYPE).alias("packages"),
    )


def _generate_ids(spark: SparkSession, n: int) -> DataFrame:
    """Generate ``id`` values from 1 to ``n``, with enough partitions to keep tasks short."""
    n_partitions = max(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK)
    return spark.range(1, n + 1, numPartitions=n_partitions)
