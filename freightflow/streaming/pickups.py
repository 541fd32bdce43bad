"""Streaming jobs that detect shipments that can share a vehicle.

Both jobs must retain their full history, since a late shipment may match any earlier one. The history is kept
in date-partitioned tables rather than in Spark's state store, and a batch reads only partitions near its own dates.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from freightflow.functions.dates import time_bucket, interval_to_seconds
from freightflow.functions.packages import package_count
from freightflow.operators.joins import join_lookup, join_many_to_many
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.dated import day_number
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)
RETURN_WINDOW = timedelta(hours=48)

SESSION_TOTALS = (
    "min(first_at) AS first_at",
    "max(last_at) AS last_at",
    "sum(n_shipments) AS n_shipments",
    "sum(n_packages) AS n_packages",
)


def aggregate_bursts(shipments: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each origin's bookings into time buckets of length ``gap``.

    Bookings in a bucket always share a session, so even a hub is reduced to one row per bucket.
    """
    bookings = shipments.dropna(subset=["origin", "booked_at"]).withColumns(
        {
            "first_at": col("booked_at"),
            "last_at": col("booked_at"),
            "n_shipments": lit(1),
            "n_packages": package_count(),
        }
    )
    return (
        bookings.groupBy("origin", time_bucket(col("booked_at"), gap).alias("slot"))
        .agg(*map(expr, SESSION_TOTALS))
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each origin's bursts or sessions that overlap or are at most ``gap`` apart."""
    origin_window = Window.partitionBy("origin").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        origin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "starts_anew", col("first_at") - prev_max_end > lit(gap)
    )
    sessionized = flagged.withColumn(
        "session", count_if("starts_anew").over(origin_window)
    )
    return (
        sessionized.groupBy("origin", "session")
        .agg(*map(expr, SESSION_TOTALS))
        .drop("session")
    )


class DispatchSessions(StreamJob):
    """Maintain a table of sessions per origin. A late shipment can extend a session or merge two."""

    name = "dispatch_sessions"
    feed = "shipments"

    def __init__(self, storage: Storage, gap: timedelta = SESSION_GAP):
        super().__init__(storage)
        self.gap = gap
        schema = "origin string, first_at timestamp_ntz, last_at timestamp_ntz, n_shipments bigint, n_packages bigint"
        self.sessions = storage.dated_table("dispatch_sessions", schema, "last_at")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        since = F.min("first_at") - self.gap
        until = F.max("last_at") + self.gap
        bursts = save(
            aggregate_bursts(batch, self.gap),
            first_day=day_number(since),
            days=collect_set(self.sessions.day),
        )
        # Sessions are partitioned by end date, so those in partitions before first_day cannot be reopened.
        recent_sessions = self.sessions.read(
            lambda day: lit(bursts.n_rows > 0) & (day >= bursts.measures["first_day"])
        )
        origin_bounds = save(
            bursts.frame.groupBy("origin").agg(
                since.alias("since"), until.alias("until")
            )
        )
        is_reopened = expr("coalesce(last_at >= since AND first_at <= until, false)")
        candidates = save(
            join_lookup(
                recent_sessions,
                origin_bounds,
                ["origin"],
                how="left",
                spread_by=["first_at"],
            ),
            days=collect_set(when(is_reopened, self.sessions.day)),
        )
        affected_days = {*bursts.measures["days"], *candidates.measures["days"]}
        reopened = candidates.frame.where(is_reopened).select(*recent_sessions.columns)
        merged = merge_sessions(bursts.frame.unionByName(reopened), self.gap)
        unchanged = candidates.frame.where(
            ~is_reopened & self.sessions.day.isin(*affected_days)
        ).select(*recent_sessions.columns)
        self.sessions.replace_days(
            affected_days, merged.unionByName(unchanged), batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def pair_returns(
    new_shipments: DataFrame, history: DataFrame, within: timedelta
) -> DataFrame:
    """Find pairs of outward and return shipments where at least one is in ``new_shipments``.

    Shipments are joined only on reversed endpoints and the same or an adjacent time bucket.
    """
    bucket = time_bucket(col("booked_at"), within)
    all_shipments = new_shipments.withColumn("is_new", lit(True)).unionByName(
        history.withColumn("is_new", lit(False))
    )
    probes = new_shipments.select(
        expr("destination AS origin"),
        expr("origin AS destination"),
        explode(sequence(bucket - 1, bucket + 1)).alias("slot"),
        expr("shipment_id AS seeker_id"),
        expr("booked_at AS seeker_at"),
    )
    wait_time = expr("abs(booked_at - seeker_at)")
    candidate_pairs = join_many_to_many(
        probes,
        all_shipments.withColumn("slot", bucket),
        [*ENDPOINTS, "slot"],
        left_id="seeker_id",
        right_id="shipment_id",
    ).where(wait_time <= lit(within))
    # Two new shipments match in both directions, so keep only the match where the probe is the outward shipment.
    unique_pairs = candidate_pairs.where(
        "seeker_at < booked_at OR (seeker_at > booked_at AND NOT is_new)"
    )
    ordered_pair = expr(
        "if(seeker_at < booked_at, "
        "struct(seeker_id AS outward_id, shipment_id AS return_id, destination AS origin, origin AS destination), "
        "struct(shipment_id AS outward_id, seeker_id AS return_id, origin, destination))"
    )
    return unique_pairs.withColumn("roles", ordered_pair).select(
        "roles.*", interval_to_seconds(wait_time).alias("wait_seconds")
    )


class ReturnPairs(StreamJob):
    """Append each pair of shipments that forms a round trip between two locations, regardless of arrival order."""

    name = "return_pairs"
    feed = "shipments"

    def __init__(self, storage: Storage, within: timedelta = RETURN_WINDOW):
        super().__init__(storage)
        self.within = within
        endpoints_schema = "origin string, destination string"
        self.pairs = storage.table(
            "return_pairs",
            f"outward_id bigint, return_id bigint, {endpoints_schema}, wait_seconds bigint",
        )
        self.seen = storage.dated_table(
            "return_pair_shipments",
            f"shipment_id bigint, {endpoints_schema}, booked_at timestamp_ntz",
            "booked_at",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        eligible = stream.where("booked_at IS NOT NULL AND origin <> destination")
        return eligible.select("shipment_id", *ENDPOINTS, "booked_at")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        saved_batch = save(batch, days=collect_set(self.seen.day))
        batch_days = set(saved_batch.measures["days"])
        max_day_offset = ceil(self.within / timedelta(days=1))
        candidate_days = {
            day + offset
            for day in batch_days
            for offset in range(-max_day_offset, max_day_offset + 1)
        }
        history = self.seen.read(lambda day: day.isin(*candidate_days))
        self.pairs.append(
            pair_returns(saved_batch.frame, history, self.within), batch_id
        )
        self.seen.replace_days(
            batch_days,
            history.where(self.seen.day.isin(*batch_days)).unionByName(
                saved_batch.frame
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_dispatch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each origin's bookings into sessions that a single pickup can serve."""
    return DispatchSessions(Storage.scratch(spark, data_dir)).backfill()


def stream_return_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair outward and return shipments between the same two locations, booked at most two days apart."""
    return ReturnPairs(Storage.scratch(spark, data_dir)).backfill()
