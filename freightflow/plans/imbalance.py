"""Lane imbalance analysis by sender, duration and handling requirement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, explode, expr, row_number

from freightflow.functions.balance import DEFAULT_LANE_THRESHOLDS, LaneThresholds
from freightflow.functions.dates import booking_date, week_start
from freightflow.functions.packages import normalize_requirements
from freightflow.operators.joins import join_lookup
from freightflow.operators.lanes import (
    LANE,
    WEIGHTS,
    rank_unbalanced,
    aggregate_flows,
    aggregate_lanes,
    filter_unbalanced,
)
from freightflow.operators.ordering import descending, top_n_per_group
from freightflow.operators.routing import FLOW, read_routed
from freightflow.sources.scratch import save

HEAVIER_DIRECTION = (
    "if(weight_ab > weight_ba, region_a, region_b) AS origin_region",
    "if(weight_ab > weight_ba, region_b, region_a) AS destination_region",
)


def find_top_senders(
    routed: DataFrame,
    n_senders: int = 3,
    thresholds: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
) -> DataFrame:
    """Return the top origins by weight in the heavier direction of each lane on the Unbalanced list."""
    by_origin = save(aggregate_flows(routed, by=["origin"]).drop("n_shipments")).frame
    unbalanced = rank_unbalanced(aggregate_lanes(by_origin), rules=thresholds)
    heavier_flows = save(
        unbalanced.selectExpr(
            *LANE, *HEAVIER_DIRECTION, "greatest(weight_ab, weight_ba) AS heavier"
        )
    )
    senders = join_lookup(by_origin, heavier_flows, FLOW, spread_by=["origin"])
    ranked = top_n_per_group(
        senders, n_senders, order=[descending("weight"), "origin"], within=LANE
    )
    return ranked.selectExpr(
        *LANE, "rank", "origin", "weight", "weight / heavier AS share"
    )


def find_persistent_imbalances(
    routed: DataFrame,
    min_weeks: int = 3,
    thresholds: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
) -> DataFrame:
    """Find runs of at least ``min_weeks`` consecutive weeks in which a lane is unbalanced in the same direction."""
    weekly = routed.where("booked_at IS NOT NULL").withColumn(
        "week", week_start(booking_date())
    )
    unbalanced = filter_unbalanced(
        aggregate_lanes(weekly, by=["week"]), thresholds
    ).selectExpr(*HEAVIER_DIRECTION, "week", "gap")
    # Gaps and islands: subtracting row_number weeks gives the same date for every week in a consecutive run.
    run_key = date_sub(
        "week", 7 * row_number().over(Window.partitionBy(*FLOW).orderBy("week"))
    )
    runs = (
        unbalanced.withColumn("run", run_key)
        .groupBy(*FLOW, "run")
        .agg(
            expr("min(week) AS first_week"),
            expr("max(week) AS last_week"),
            expr("count(*) AS n_weeks"),
            expr("sum(gap) AS gap"),
        )
    )
    renamed = runs.withColumnsRenamed(
        {"origin_region": "from_region", "destination_region": "to_region"}
    )
    return renamed.where(col("n_weeks") >= min_weeks).drop("run")


def unbalanced_by_requirement(
    routed: DataFrame, thresholds: LaneThresholds = DEFAULT_LANE_THRESHOLDS
) -> DataFrame:
    """Build one Unbalanced list per handling requirement. A shipment counts in full toward each of its requirements."""
    by_requirement = routed.where("array_size(requirements) > 0").withColumn(
        "requirement", explode(normalize_requirements())
    )
    ranked = rank_unbalanced(
        aggregate_lanes(by_requirement, by=["requirement"]), ["requirement"], thresholds
    )
    return ranked.select("requirement", "rank", *LANE, *WEIGHTS, "gap")


def imbalance_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three senders for each of the 60 most unbalanced lanes."""
    return find_top_senders(read_routed(spark, data_dir))


def persistent_imbalances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lanes that stay unbalanced in the same direction for at least three consecutive weeks."""
    return find_persistent_imbalances(read_routed(spark, data_dir))


def requirement_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most unbalanced lanes per handling requirement, since special equipment also needs repositioning."""
    return unbalanced_by_requirement(read_routed(spark, data_dir))
