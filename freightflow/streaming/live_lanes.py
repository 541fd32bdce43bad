"""Streaming lane metrics computed from the shipment feed. The region lookup is read once per job run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, trunc, window

from freightflow.functions.balance import (
    DEFAULT_LANE_THRESHOLDS,
    LaneThresholds,
    is_unbalanced,
)
from freightflow.operators.lanes import (
    LANE,
    REPORT_SCHEMA,
    WEIGHTS,
    filter_inter_region,
    orient_to_lanes,
    build_lane_report,
)
from freightflow.operators.ordering import sum_preceding, with_running_aggregates
from freightflow.operators.routing import build_region_lookup, route_shipments
from freightflow.sources.scratch import Saved, save
from freightflow.sources.storage import Storage
from freightflow.streaming.job import StreamJob

LANE_SCHEMA = "region_a string, region_b string, weight_ab bigint, weight_ba bigint"


class RoutingJob(StreamJob):
    """A job over routed shipments. Routing runs per batch, so skew from a hub is handled whenever it appears."""

    feed = "shipments"

    def routed(self, batch: DataFrame) -> DataFrame:
        """Route a batch of shipments using the region lookup."""
        return route_shipments(batch, self._lookup)

    @cached_property
    def _lookup(self) -> Saved:
        return build_region_lookup(self.storage.read("locations"))


def _sum_lane_weights(lane_weights: DataFrame) -> DataFrame:
    return lane_weights.groupBy(*LANE).agg(
        *(F.sum(name).alias(name) for name in WEIGHTS)
    )


class LaneReport(RoutingJob):
    """Overwrite the stored lane report after each batch. The job's state is one stored row per lane."""

    name = "lane_report"

    def __init__(
        self, storage: Storage, rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS
    ):
        super().__init__(storage)
        self.rules = rules
        self.report = storage.table("live_lane_report", REPORT_SCHEMA)
        self.totals = storage.table("live_lane_totals", LANE_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_weights = orient_to_lanes(self.routed(batch)).select(*LANE, *WEIGHTS)
        lane_totals = save(
            _sum_lane_weights(batch_weights.unionByName(self.totals.read()))
        ).frame
        self.report.replace(build_lane_report(lane_totals, rules=self.rules), batch_id)
        self.totals.replace(lane_totals, batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class HourlyWeight(RoutingJob):
    """Upsert outbound freight totals per region and booking hour, rewriting only the affected month partitions."""

    name = "hourly_weight"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        schema = "origin_region string, hour_start timestamp_ntz, n_shipments bigint, weight bigint"
        self.hours = storage.dated_table(
            "hourly_region_weight", schema, trunc(to_date("hour_start"), "month")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        hourly_totals = (
            self.routed(batch)
            .groupBy("origin_region", window("booked_at", "1 hour"))
            .agg(expr("count(*) AS n_shipments"), expr("sum(weight) AS weight"))
        )
        self.hours.add_up(
            hourly_totals.withColumn("hour_start", col("window.start")),
            ["n_shipments", "weight"],
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class ImbalanceAlerts(RoutingJob):
    """Log each shipment that makes its lane unbalanced or balanced again. Batches must arrive in shipment id order."""

    name = "imbalance_alerts"

    def __init__(
        self, storage: Storage, rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS
    ):
        super().__init__(storage)
        self.rules = rules
        self.alerts = storage.table(
            "imbalance_alerts",
            f"shipment_id bigint, {LANE_SCHEMA}, is_unbalanced boolean",
        )
        self.totals = storage.table("imbalance_lane_totals", LANE_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        inter_region = filter_inter_region(orient_to_lanes(self.routed(batch))).select(
            "shipment_id", *LANE, *WEIGHTS
        )
        # The stored totals have a null shipment id, so they sort first within their lane.
        lane_weights = save(
            inter_region.unionByName(self.totals.read(), allowMissingColumns=True)
        )
        running_totals = with_running_aggregates(
            lane_weights,
            order=["shipment_id"],
            within=LANE,
            ab_before=sum_preceding(col("weight_ab")),
            ba_before=sum_preceding(col("weight_ba")),
        ).withColumns(
            {
                "weight_ab": expr("ab_before + weight_ab"),
                "weight_ba": expr("ba_before + weight_ba"),
            }
        )
        status_changed = is_unbalanced(self.rules) != is_unbalanced(
            self.rules, "ab_before", "ba_before"
        )
        alerts = running_totals.where(col("shipment_id").isNotNull() & status_changed)
        self.alerts.append(
            alerts.withColumn("is_unbalanced", is_unbalanced(self.rules)), batch_id
        )
        self.totals.replace(_sum_lane_weights(lane_weights.frame), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the Unbalanced, High, Low and Hidden lists from the shipment stream, and return the final report."""
    return LaneReport(Storage.scratch(spark, data_dir)).backfill()


def stream_hourly_region_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outbound freight per region and hour, updating past hours for late-arriving shipments."""
    return HourlyWeight(Storage.scratch(spark, data_dir)).backfill()


def stream_imbalance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shipments in arrival order, and return the log of raised and cleared alerts."""
    return ImbalanceAlerts(Storage.scratch(spark, data_dir)).backfill()
