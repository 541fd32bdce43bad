"""Sketch- and sample-based alternatives to exact queries that would shuffle every shipment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from freightflow.functions.dates import booking_date, week_start
from freightflow.operators.lanes import aggregate_flows
from freightflow.operators.routing import (
    ENDPOINTS,
    FLOW,
    read_lookup,
    read_routed,
    build_region_lookup,
    route_shipments,
    with_regions,
)
from freightflow.operators.sampling import fraction_sample
from freightflow.sources.scratch import Saved, save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import StoredTable
from freightflow.sources.tables import read_table

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of a quantile is at most 0.1% of a flow's shipments.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
BUCKETS_PER_HEAVY_PAIR = 8


def reach_table(storage: Storage) -> StoredTable:
    """Return the table holding one HyperLogLog sketch of destinations per region and week."""
    return storage.table(
        "region_reach",
        "origin_region string, week_start date, n_shipments bigint, sketch binary",
    )


def build_reach_sketches(shipments: DataFrame, lookup: Saved) -> DataFrame:
    """Build the rows for ``reach_table``. Codes are hashed first because sketches ignore empty strings."""
    with_origin_region = with_regions(
        shipments.dropna(subset=["destination", "booked_at"]), lookup, ends=["origin"]
    )
    return with_origin_region.groupBy(
        "origin_region", week_start(booking_date()).alias("week_start")
    ).agg(
        expr("count(*) AS n_shipments"),
        hll_sketch_agg(xxhash64("destination"), SKETCH_BITS).alias("sketch"),
    )


def store_reach_sketches(storage: Storage) -> DataFrame:
    """Overwrite ``reach_table`` with sketches of the network's shipments and return its rows."""
    table = reach_table(storage)
    table.replace(
        build_reach_sketches(
            storage.read("shipments"), build_region_lookup(storage.read("locations"))
        )
    )
    return table.read()


def estimate_reach(
    sketches: DataFrame, first_week: date = date.min, last_week: date = date.max
) -> DataFrame:
    """Merge a range of weekly sketches into shipment counts and approximate distinct destinations per region."""
    in_range = sketches.where(
        col("week_start").between(first_week.isoformat(), last_week.isoformat())
    )
    return in_range.groupBy("origin_region").agg(
        expr("sum(n_shipments) AS n_shipments"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_destinations"),
    )


def weight_quantiles(routed: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of shipment weight for each flow."""
    estimates = percentile_approx("weight", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return routed.groupBy(*FLOW).agg(
        expr("count(*) AS n_shipments"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_pairs(
    shipments: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Return the origin-destination pairs with at least ``min_share`` of all shipments, with exact counts.

    The first pass counts rows in a fixed number of hash buckets. A frequent pair is always in a frequent
    bucket, so the second pass only counts pairs in those buckets, of which there are at most ``1 / min_share``.
    """
    n_buckets = round(BUCKETS_PER_HEAVY_PAIR / min_share)
    pairs = (
        shipments.select(*ENDPOINTS)
        .dropna()
        .withColumn("bucket", pmod(xxhash64(*ENDPOINTS), lit(n_buckets)))
    )
    bucket_counts = save(
        pairs.groupBy("bucket").agg(expr("count(*) AS n_shipments")),
        total=F.sum("n_shipments"),
    )
    is_frequent = (
        f"n_shipments / {bucket_counts.measures['total'] or 1} >= {min_share!r}D"
    )
    candidates = pairs.join(
        bucket_counts.where(is_frequent).for_join, "bucket", "left_semi"
    )
    return (
        candidates.groupBy(*ENDPOINTS)
        .agg(expr("count(*) AS n_shipments"))
        .where(is_frequent)
    )


def flows_from_sample(
    shipments: DataFrame, lookup: Saved, downsample_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Estimate flow weights by scaling up a sample, which is drawn before any weight calculation or join."""
    sample = fraction_sample(
        shipments, 1 / downsample_factor, seed, row_id="shipment_id"
    )
    return aggregate_flows(route_shipments(sample, lookup)).selectExpr(
        *FLOW,
        "n_shipments AS n_sampled",
        f"{downsample_factor} * weight AS estimated_weight",
    )


def approx_region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct destinations per week and overall. Overall rows have a null week."""
    sketches = store_reach_sketches(Storage.scratch(spark, data_dir))
    weekly = sketches.withColumn("n_destinations", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )
    return weekly.unionByName(estimate_reach(sketches), allowMissingColumns=True)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail shipment weights for each flow, to support vehicle selection."""
    return weight_quantiles(read_routed(spark, data_dir))


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location pairs that account for a significant share of all shipments."""
    return find_heavy_hitter_pairs(read_table(spark, data_dir, "shipments"))


def estimate_flows_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the freight between regions from a 10% sample of shipments."""
    return flows_from_sample(
        read_table(spark, data_dir, "shipments"), read_lookup(spark, data_dir)
    )
