"""Build and store lane reports for uploaded datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, struct, try_sum, when

from freightflow.functions.balance import DEFAULT_LANE_THRESHOLDS, LaneThresholds
from freightflow.operators.joins import join_lookup
from freightflow.operators.lanes import (
    LANE,
    REPORT_SCHEMA,
    WEIGHTS,
    orient_to_lanes,
    build_lane_report,
)
from freightflow.operators.uploads import (
    DATASET,
    malformed_locations,
    enrich_orders,
    fail_on_rejected,
    distinct_serials,
)
from freightflow.sources.datasets import order_line_number
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import KeyedTable, StoredTable


def reports_table(storage: Storage) -> StoredTable:
    """Return the append-only table that holds each dataset's four report lists."""
    return storage.table("lane_reports", f"{DATASET} string, {REPORT_SCHEMA}")


def quarantine_table(storage: Storage) -> KeyedTable:
    """Return the table of rejected rows. Only order lines have a ``shard``, plus a ``line_no`` if read from a file.

    A ``total_overflow`` row has no line and represents a lane whose total weight overflows a 64-bit integer.
    All report lists depend on that lane, so its dataset has no report.
    """
    schema = f"{DATASET} string, relation string, shard int, line_id bigint, line_no bigint, line string, reason string"
    return storage.keyed_table("lane_report_quarantine", schema, [DATASET])


def store_lane_reports(
    storage: Storage,
    serial: str | None = None,
    strict: bool = False,
    rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
) -> DataFrame:
    """Build reports for one or all datasets, skipping those that already have one, and return the stored reports.

    Invalid lines are quarantined. With ``strict`` they fail the job before anything is stored.
    """
    storage.require_dataset(serial)
    reports = reports_table(storage)
    order_lines, location_lines = (
        storage.lines(table, serial) for table in ("order_lines", "location_lines")
    )
    if reports.versions():
        reported_serials = save(distinct_serials(reports.read()))
        order_lines, location_lines = (
            join_lookup(
                lines,
                reported_serials,
                [DATASET],
                how="left_anti",
                spread_by=["line_id"],
            )
            for lines in (order_lines, location_lines)
        )

    # Single pass over the orders: valid orders are aggregated by lane, while each rejected order keeps its own row.
    rejection = when(
        col("reason").isNotNull(), struct("shard", "line_id", "line", "reason")
    )
    lane_orders = orient_to_lanes(
        enrich_orders(order_lines, location_lines).withColumn("rejection", rejection)
    )
    totals = lane_orders.groupBy(DATASET, "rejection", *LANE).agg(
        *(try_sum(name).alias(name) for name in WEIGHTS)
    )
    reason = expr(
        "coalesce(rejection.reason, if(try_add(weight_ab, weight_ba) IS NULL, 'total_overflow', NULL))"
    )
    is_overflow = col("reason") == "total_overflow"
    validated = save(
        totals.select("*", "rejection.*").withColumn("reason", reason),
        n_overflows=count_if(is_overflow),
    )

    source_columns = {"relation": lit("orders"), "line_no": order_line_number()}
    rejected_orders = (
        validated.frame.where("reason IS NOT NULL")
        .drop("rejection", *LANE, *WEIGHTS)
        .withColumns(source_columns)
    )
    rejected_locations = malformed_locations(location_lines).withColumn(
        "relation", lit("locations")
    )
    rejected = rejected_orders.unionByName(rejected_locations, allowMissingColumns=True)
    if strict:
        fail_on_rejected(rejected, "unusable lines")
    quarantine_table(storage).upsert(rejected, keys=distinct_serials(validated.frame))

    lanes = validated.frame.where("reason IS NULL")
    if validated.measures["n_overflows"]:
        overflow_serials = save(distinct_serials(validated.frame.where(is_overflow)))
        lanes = join_lookup(
            lanes, overflow_serials, [DATASET], how="left_anti", spread_by=LANE
        )
    reports.append(build_lane_report(lanes, [DATASET], rules))
    return (
        reports.read()
        if serial is None
        else reports.read().where(col(DATASET) == serial)
    )


def lane_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce and store the Unbalanced, High, Low and Hidden lists of every uploaded dataset."""
    return store_lane_reports(Storage.scratch(spark, data_dir))
