"""Freight traffic aggregated by region, warehouse, warehouse pair, duration and package size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    grouping,
    grouping_id,
    lit,
    sort_array,
    try_divide,
    when,
)

from freightflow.functions.balance import (
    DEFAULT_LANE_THRESHOLDS,
    LaneThresholds,
    is_unbalanced,
    lane_total,
)
from freightflow.functions.packages import STANDARD_PACKAGES
from freightflow.functions.reshape import explode_to_two_rows
from freightflow.operators.lanes import (
    LOCATION_LANE,
    WEIGHTS,
    aggregate_location_lanes,
    aggregate_flows,
)
from freightflow.operators.ordering import (
    descending,
    sum_preceding,
    with_rank,
    with_running_aggregates,
)
from freightflow.operators.routing import (
    ENDPOINTS,
    FLOW,
    read_lookup,
    read_routed,
    with_regions,
)
from freightflow.sources.scratch import Saved, save, save_as_table
from freightflow.sources.tables import read_table


def summarize_region_traffic(routed: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum outbound, inbound and intra-region weight per region. ``shade`` is traffic relative to the busiest region."""
    flows = aggregate_flows(routed).withColumn(
        "moved", expr("if(origin_region = destination_region, 0, weight)")
    )
    endpoints = flows.select(
        explode_to_two_rows(
            region_code=FLOW,
            outbound=("moved", "0L"),
            inbound=("0L", "moved"),
            inside=("weight - moved", "0L"),
        )
    )
    all_regions = endpoints.unionByName(
        regions.dropna(), allowMissingColumns=True
    ).fillna(0)
    sum_exprs = [F.sum(name).alias(name) for name in ("outbound", "inbound", "inside")]
    traffic = expr("outbound + inbound + inside")
    totals = save(
        all_regions.groupBy("region_code").agg(*sum_exprs), busiest=F.max(traffic)
    )
    return totals.frame.withColumns(
        {
            "net_outbound": expr("outbound - inbound"),
            "shade": traffic / (totals.measures["busiest"] or 1),
        }
    )


def rank_warehouses(routed: DataFrame) -> DataFrame:
    """Return each location's sent and received weight, partner count and rank within its region.

    Pre-aggregating by location and partner reduces skew by spreading a hub's shipments across its partners.
    """
    endpoints = routed.select(
        explode_to_two_rows(
            location_code=ENDPOINTS,
            region_code=FLOW,
            partner=("destination", "origin"),
            sent=("weight", "0L"),
            received=("0L", "weight"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("sent", "received")]
    totals = (
        endpoints.groupBy("location_code", "region_code", "partner")
        .agg(*sum_exprs)
        .groupBy("location_code", "region_code")
        .agg(*sum_exprs, expr("count_if(partner <> location_code) AS n_partners"))
    )
    sort_keys = [descending(expr("sent + received")), "location_code"]
    return with_rank(totals, order=sort_keys, within=["region_code"])


def rank_location_lanes(
    shipments: DataFrame, thresholds: LaneThresholds = DEFAULT_LANE_THRESHOLDS
) -> DataFrame:
    """Rank location-level lanes by descending weight and add their cumulative share of the total weight."""
    lanes = save_as_table(
        aggregate_location_lanes(shipments).drop("n_shipments"),
        total=F.sum(lane_total()),
    )
    running_totals = with_running_aggregates(
        lanes,
        order=[descending(lane_total()), *LOCATION_LANE],
        n_before=sum_preceding(lit(1)),
        weight_before=sum_preceding(lane_total()),
    )
    return running_totals.select(
        *LOCATION_LANE,
        *WEIGHTS,
        is_unbalanced(thresholds).alias("is_unbalanced"),
        expr("n_before + 1 AS rank"),
        try_divide(
            col("weight_before") + lane_total(), lit(lanes.measures["total"] or 0)
        ).alias("running_share"),
    )


def cube_flows(routed: DataFrame) -> DataFrame:
    """Compute a cube of totals over origin region, destination region and duration.

    ``rolled_up`` is a bitmask of the rolled-up columns (4, 2 and 1 respectively). Each origin belongs to one region,
    so distinct origin counts are additive across origin regions and that dimension is rolled up last, on few rows.
    """
    n_shipments, weight, n_origins = (
        F.sum(name).alias(name) for name in ("n_shipments", "weight", "n_origins")
    )
    origin_cols = ["origin", "origin_region"]
    service_cols = ["destination_region", "duration"]
    grouping_sets = [
        origin_cols + subset
        for subset in (service_cols, ["destination_region"], ["duration"], [])
    ]
    group_cols = ["service_bits", *service_cols]
    return (
        routed.groupBy(*origin_cols, *service_cols)
        .agg(expr("count(*) AS n_shipments"), weight)
        .groupingSets(grouping_sets, *origin_cols, *service_cols)
        .agg(grouping_id().alias("service_bits"), n_shipments, weight)
        .groupBy("origin_region", *group_cols)
        .agg(expr("count(*) AS n_origins"), n_shipments, weight)
        .groupingSets(
            [["origin_region", *group_cols], group_cols], "origin_region", *group_cols
        )
        .agg(
            grouping("origin_region").alias("origin_bit"),
            n_origins,
            n_shipments,
            weight,
        )
        .selectExpr(
            "4 * origin_bit + service_bits AS rolled_up",
            *FLOW,
            "duration",
            "n_shipments",
            "n_origins",
            "weight",
        )
    )


def size_class() -> Column:
    """Classify a package's size from its ``x``, ``y``, ``z`` and ``weight`` columns, ignoring orientation."""
    dims = sort_array(array("x", "y", "z"))
    label = when(
        expr("(x > 0 AND y > 0 AND z > 0 AND weight >= 0) IS NOT TRUE"), "invalid"
    )
    for *standard_dims, _ in STANDARD_PACKAGES:
        sorted_dims = sorted(standard_dims)
        label = label.when(
            dims == lit(sorted_dims).cast("array<bigint>"),
            "x".join(map(str, sorted_dims)),
        )
    return label.otherwise("custom")


def summarize_package_sizes(shipments: DataFrame, region_lookup: Saved) -> DataFrame:
    """Compute the package count, weight, volume and share of each size class per origin region."""
    routed = with_regions(shipments, region_lookup, ends=["origin"])
    packages = routed.withColumn("package", explode("packages")).select(
        "origin_region", "package.*"
    )
    totals = (
        packages.withColumn("size_class", size_class())
        .groupBy("origin_region", "size_class")
        .agg(
            expr("count(*) AS n_packages"),
            expr("sum(if(size_class = 'invalid', NULL, weight)) AS weight"),
            expr("sum(if(size_class = 'invalid', NULL, double(x) * y * z)) AS volume"),
        )
    )
    region_total = F.sum("n_packages").over(Window.partitionBy("origin_region"))
    return totals.withColumn("share", col("n_packages") / region_total)


def region_traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-region traffic metrics for a choropleth map."""
    return summarize_region_traffic(
        read_routed(spark, data_dir), read_table(spark, data_dir, "regions")
    )


def location_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's sent and received weight and its rank within its region."""
    return rank_warehouses(read_routed(spark, data_dir))


def location_lane_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank location-level lanes to show how concentrated freight is among the top pairs."""
    return rank_location_lanes(read_table(spark, data_dir, "shipments"))


def flow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight by origin region, destination region and duration, including all subtotals."""
    return cube_flows(read_routed(spark, data_dir))


def package_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin region's package size distribution, with weight and volume."""
    return summarize_package_sizes(
        read_table(spark, data_dir, "shipments"), read_lookup(spark, data_dir)
    )
