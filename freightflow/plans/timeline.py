"""Freight time series. Daily series are pre-aggregated by region and day to keep window partitions small."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    median,
    sequence,
    weekday,
)

from freightflow.functions.dates import booking_date
from freightflow.functions.reshape import explode_to_two_rows
from freightflow.operators.asof import AsOfLookup
from freightflow.operators.daily import daily_weights, fill_missing_dates
from freightflow.operators.lanes import aggregate_flows
from freightflow.operators.routing import (
    ENDPOINTS,
    current_regions,
    read_routed,
    weigh_shipments,
)
from freightflow.operators.updates import filter_valid_updates
from freightflow.sources.scratch import save
from freightflow.sources.tables import read_tables

DAYS_PER_WEEK = 7


def daily_trend(routed: DataFrame) -> DataFrame:
    """Compute each region's daily outbound weight, seven-day moving average and week-over-week change."""
    region_window = Window.partitionBy("origin_region").orderBy("booking_date")
    return fill_missing_dates(daily_weights(routed)).withColumns(
        {
            "mean_7d": avg("weight").over(
                region_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
            ),
            "week_change": col("weight")
            - lag("weight", DAYS_PER_WEEK).over(region_window),
        }
    )


def find_outlier_days(routed: DataFrame, n_mads: float = 5) -> DataFrame:
    """Find days whose weight is over ``n_mads`` median absolute deviations from the region's same-weekday median."""
    weekday_window = Window.partitionBy("origin_region", weekday("booking_date"))
    deviation = expr("abs(weight - usual)")
    return (
        fill_missing_dates(daily_weights(routed))
        .withColumn("usual", median("weight").over(weekday_window))
        .withColumn("spread", median(deviation).over(weekday_window))
        .where((col("spread") > 0) & (deviation > n_mads * col("spread")))
    )


def daily_in_transit(routed: DataFrame) -> DataFrame:
    """Compute the daily shipment count and weight in transit to each region, up to the last booking date.

    Each shipment is added to a running total on departure and subtracted on arrival, so its
    processing cost does not depend on its duration.
    """
    departures = save(
        routed.where("booked_at IS NOT NULL AND duration >= 1")
        .groupBy("destination_region", booking_date(), "duration")
        .agg(expr("count(*) AS n"), expr("sum(weight) AS weight")),
        last=F.max("booking_date"),
    )
    days_left = (
        datediff(lit(departures.measures["last"]).cast("date"), "booking_date") + 1
    )
    signed_deltas = explode_to_two_rows(
        day=("booking_date", "arrival"), n=("n", "-n"), weight=("weight", "-weight")
    )
    daily_deltas = (
        departures.frame.withColumn(
            "arrival",
            date_add("booking_date", least("duration", days_left).cast("int")),
        )
        .select("destination_region", signed_deltas)
        .groupBy("destination_region", "day")
        .agg(expr("sum(n) AS n"), expr("sum(weight) AS weight"))
    )
    region_window = Window.partitionBy("destination_region").orderBy("day")
    intervals = daily_deltas.select(
        "destination_region",
        sequence("day", date_sub(lead("day").over(region_window), 1)).alias("days"),
        F.sum("n").over(region_window).alias("n_shipments"),
        F.sum("weight").over(region_window).alias("weight"),
    )
    in_transit = intervals.where("n_shipments > 0")
    return in_transit.selectExpr(
        "destination_region", "explode(days) AS transit_date", "n_shipments", "weight"
    )


def route_as_of_booking(
    shipments: DataFrame, locations: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return shipments with their weight and each endpoint's region as of the booking time."""
    changes = (
        filter_valid_updates(updates)
        .distinct()
        .unionByName(current_regions(locations), allowMissingColumns=True)
    )
    events = changes.selectExpr(
        "location_code", "changed_at AS booked_at", "update_id", "region_code"
    )
    history = AsOfLookup(events, key="location_code", time="booked_at")
    routed = (
        weigh_shipments(shipments)
        .where("booked_at IS NOT NULL")
        .select("shipment_id", *ENDPOINTS, "booked_at", "weight")
    )
    for endpoint in ENDPOINTS:
        matched = history.join(routed, key=endpoint, row_id="shipment_id").where(
            "event.region_code IS NOT NULL"
        )
        routed = matched.withColumn(
            f"{endpoint}_region", col("event.region_code")
        ).drop("event")
    return routed


def flows_as_of_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows using the region mapping in effect at each shipment's booking time."""
    return aggregate_flows(
        route_as_of_booking(
            *read_tables(spark, data_dir, "shipments", "locations", "location_updates")
        )
    )


def region_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's gap-filled daily outbound weight, seven-day moving average and week-over-week change."""
    return daily_trend(read_routed(spark, data_dir))


def region_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a region's outbound weight is an outlier for that weekday."""
    return find_outlier_days(read_routed(spark, data_dir))


def freight_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freight in transit to each region per day."""
    return daily_in_transit(read_routed(spark, data_dir))
