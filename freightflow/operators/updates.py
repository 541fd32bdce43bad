"""Apply location updates to build the current snapshot and the region history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from freightflow.operators.ordering import (
    max_before,
    sum_preceding,
    with_running_aggregates,
)
from freightflow.sources.scratch import save


def update_rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is valid."""
    return expr(
        "CASE WHEN location_code IS NULL THEN 'no_location' WHEN changed_at IS NULL THEN 'no_time' END"
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have no ``update_rejection_reason``."""
    return updates.where("location_code IS NOT NULL AND changed_at IS NOT NULL")


def latest_update() -> Column:
    """Return an aggregate that selects the latest update as a struct, breaking ties by highest update id."""
    return F.max(struct("changed_at", "update_id", "region_code"))


def apply_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``snapshot``, keeping one row per location.

    Each row keeps the timestamp and id of its latest update, and a deleted location remains as a tombstone with
    a null region. Stale, late and replayed updates therefore never overwrite newer state. Rows in ``snapshot``
    without a timestamp and id are overwritten by any valid update.
    """
    candidates = snapshot.unionByName(
        filter_valid_updates(updates), allowMissingColumns=True
    )
    latest = candidates.groupBy("location_code").agg(latest_update().alias("winner"))
    return latest.select("location_code", "winner.*")


def compare_regions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old_region``, ``new_region`` and ``outcome`` for each location that has a region in either table."""
    joined = old.selectExpr("location_code", "region_code AS old_region").join(
        new.selectExpr("location_code", "region_code AS new_region"),
        "location_code",
        "full",
    )
    outcome = expr(
        "CASE WHEN old_region IS NULL THEN 'inserted' WHEN new_region IS NULL THEN 'deleted' "
        "WHEN old_region = new_region THEN 'unchanged' ELSE 'updated' END"
    )
    return joined.where("old_region IS NOT NULL OR new_region IS NOT NULL").withColumn(
        "outcome", outcome
    )


def region_changes(updates: DataFrame) -> DataFrame:
    """Deduplicate valid updates by location and timestamp, keeping the region with the highest update id."""
    grouped = filter_valid_updates(updates).groupBy("location_code", "changed_at")
    return grouped.agg(expr("max_by(region_code, update_id) AS region_code"))


def build_region_history(initial_regions: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each location's continuous periods in one region, numbered chronologically.

    ``initial_regions`` holds the region before any update. ``valid_from`` is inclusive and null for that initial
    period; ``valid_to`` is exclusive and null for the current period. Periods without a region are omitted.
    """
    previous = max_before(struct("changed_at", "region_code"))
    timeline = save(
        region_changes(updates).unionByName(initial_regions, allowMissingColumns=True)
    )
    with_previous = with_running_aggregates(
        timeline, order=["changed_at"], within=["location_code"], previous=previous
    )
    transitions = with_previous.where(
        "region_code IS DISTINCT FROM previous.region_code"
    ).drop("previous")

    # Each transition closes the previous period. A trailing sentinel row per location emits the open period.
    sentinels = (
        timeline.frame.select("location_code")
        .distinct()
        .withColumn("is_marker", lit(True))
    )
    period_ends = with_running_aggregates(
        save(transitions.unionByName(sentinels, allowMissingColumns=True)),
        order=["is_marker", "changed_at"],
        within=["location_code"],
        previous=previous,
        period_no=sum_preceding(col("region_code").isNotNull().cast("int")),
    )
    return period_ends.where("previous.region_code IS NOT NULL").selectExpr(
        "location_code",
        "period_no",
        "previous.region_code",
        "previous.changed_at AS valid_from",
        "changed_at AS valid_to",
    )
