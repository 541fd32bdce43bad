"""Reroute freight from low-volume lanes onto higher-volume lanes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from freightflow.functions.balance import DEFAULT_LANE_THRESHOLDS, LaneThresholds
from freightflow.functions.reshape import explode_to_two_rows
from freightflow.operators.lanes import (
    LANE,
    filter_inter_region,
    aggregate_lanes,
    with_bands,
)
from freightflow.operators.routing import read_routed
from freightflow.sources.scratch import save


def find_best_transfers(
    lanes_df: DataFrame, thresholds: LaneThresholds = DEFAULT_LANE_THRESHOLDS
) -> DataFrame:
    """For each Low lane, find the highest-strength transfer region linked to both endpoints by non-Low lanes.

    ``strength`` is the smaller of the two leg totals. It and ``via_region`` are null if no transfer exists.
    """
    banded_df = save(
        with_bands(save(filter_inter_region(lanes_df)).frame, rules=thresholds)
    ).frame
    legs_df = banded_df.where("band <> 'Low'").select(
        explode_to_two_rows(region=LANE, via_region=LANE[::-1]), "total"
    )
    candidates_df = (
        banded_df.where("band = 'Low'")
        .join(legs_df.toDF("region_a", "via_region", "first_leg"), "region_a", "left")
        .join(
            legs_df.toDF("region_b", "via_region", "second_leg"),
            ["region_b", "via_region"],
            "left",
        )
    )
    sort_key = expr(
        "if(second_leg IS NULL, NULL, struct(-least(first_leg, second_leg) AS weakness, via_region))"
    )
    best_df = candidates_df.groupBy(*LANE, "total").agg(F.min(sort_key).alias("best"))
    return best_df.selectExpr(
        *LANE, "total", "best.via_region", "-best.weakness AS strength"
    )


def low_lane_reroute_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a transfer region for each Low lane so its direct service can be discontinued."""
    return find_best_transfers(aggregate_lanes(read_routed(spark, data_dir)))
