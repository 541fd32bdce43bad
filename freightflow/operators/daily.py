"""Daily time series per region. Their length is bounded by the date range, regardless of shipment volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from freightflow.functions.dates import booking_date
from freightflow.sources.scratch import save

REGION_DAY = ("origin_region", "booking_date")


def daily_weights(routed: DataFrame) -> DataFrame:
    """Sum ``weight`` by origin region and booking date. Dates without bookings are omitted."""
    dated = routed.where("booked_at IS NOT NULL")
    return dated.groupBy("origin_region", booking_date()).agg(
        expr("sum(weight) AS weight")
    )


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Zero-fill each region's missing dates between the earliest and latest date across all regions."""
    saved = save(daily, first=F.min("booking_date"), last=F.max("booking_date"))
    first_date, last_date = (
        lit(saved.measures[name]).cast("date") for name in ("first", "last")
    )
    regions = saved.frame.select("origin_region").distinct()
    date_spine = regions.select(
        "*",
        explode(sequence(first_date, last_date)).alias("booking_date"),
        lit(0).alias("weight"),
    )
    by_region = saved.frame.unionByName(date_spine).repartition("origin_region")
    return by_region.groupBy(*REGION_DAY).agg(expr("sum(weight) AS weight"))
