"""Match shipments to backhauls (return loads)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from freightflow.operators.asof import join_as_of
from freightflow.operators.routing import FLOW, read_routed
from freightflow.sources.scratch import save_as_table

MAX_BACKHAUL_WAIT = timedelta(hours=48)
MAX_DURATION_DAYS = 365


def find_first_backhauls(
    routed_df: DataFrame, max_wait: timedelta = MAX_BACKHAUL_WAIT
) -> DataFrame:
    """Match each inter-region shipment to the first reverse shipment booked within ``max_wait`` after arrival.

    Uses an as-of join, so the cost is independent of the number of candidates per shipment.
    """
    inter_region_df = routed_df.where(
        "origin_region <> destination_region AND booked_at IS NOT NULL"
    )
    due_at = when(
        col("duration").between(0, MAX_DURATION_DAYS),
        expr("booked_at + duration::INTERVAL DAY"),
    )
    shipments = save_as_table(
        inter_region_df.select(
            "shipment_id", *FLOW, "booked_at", due_at.alias("due_at"), "weight"
        )
    )
    arrivals = shipments.where("due_at IS NOT NULL").select(
        "shipment_id", *FLOW, "due_at"
    )
    return_loads = shipments.select(
        "destination_region AS origin_region",
        "origin_region AS destination_region",
        "booked_at AS due_at",
        "shipment_id AS return_id",
        "weight AS return_weight",
    )
    matched_df = join_as_of(
        arrivals,
        return_loads,
        on=FLOW,
        time="due_at",
        row_id="shipment_id",
        direction="forward",
    )
    event_within_max_wait = when(
        col("event.due_at") <= col("due_at") + max_wait, col("event")
    )
    return matched_df.withColumn("event", event_within_max_wait).select(
        "shipment_id", "due_at", "event.return_id", "event.return_weight"
    )


def backhaul_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest backhaul candidate for each inter-region shipment."""
    return find_first_backhauls(read_routed(spark, data_dir))
