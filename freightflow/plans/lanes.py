"""Network lane analysis, from directed flows to the full lane report."""

from pyspark.sql import DataFrame, SparkSession

from freightflow.operators import lanes
from freightflow.operators.lanes import LANE, WEIGHTS
from freightflow.operators.routing import FLOW, read_routed


def _read_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipments and locations in ``data_dir`` and aggregate them into lanes."""
    return lanes.aggregate_lanes(read_routed(spark, data_dir)).select(*LANE, *WEIGHTS)


def directed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment count and total weight by origin and destination region."""
    return lanes.aggregate_flows(read_routed(spark, data_dir))


def orient_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flow to its lane, with a weight of 0 for the opposite direction."""
    oriented = lanes.orient_to_lanes(directed_flows(spark, data_dir))
    return oriented.selectExpr(
        *FLOW, *LANE, *WEIGHTS, "region_a = region_b AS is_intra"
    )


def lane_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region pair with the weight in each direction."""
    return _read_lanes(spark, data_dir).selectExpr(
        "*", "region_a = region_b AS is_intra"
    )


def preview_lanes(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return the first ``n`` lanes ordered by region code, as a quick check."""
    return lane_flows(spark, data_dir).orderBy(*LANE).limit(n)


def inter_region_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lanes that connect two different regions."""
    return lanes.filter_inter_region(_read_lanes(spark, data_dir))


def unbalanced_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lanes where one direction carries at least 33% less weight than the other."""
    return lanes.filter_unbalanced(_read_lanes(spark, data_dir))


def top_unbalanced_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60 unbalanced lanes with the largest weight gap, i.e. the most empty backhaul capacity."""
    return lanes.rank_unbalanced(_read_lanes(spark, data_dir))


def volume_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum lane totals and the High and Low thresholds derived from them."""
    return lanes.compute_band_thresholds(_read_lanes(spark, data_dir))


def lanes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all inter-region lanes by weight and classify them as High, Middle or Low."""
    return lanes.rank_by_volume(_read_lanes(spark, data_dir))


def high_volume_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the High list: lanes in the top 37% of the range of totals, heaviest first."""
    return lanes.rank_in_band(_read_lanes(spark, data_dir), "High")


def low_volume_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Low list: lanes in the bottom 1.6% of the range of totals, heaviest first."""
    return lanes.rank_in_band(_read_lanes(spark, data_dir), "Low")


def intra_region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Hidden list: regions ranked by intra-region weight."""
    return lanes.rank_intra_region(_read_lanes(spark, data_dir))


def lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's Unbalanced, High, Low and Hidden lists in one table."""
    return lanes.build_lane_report(_read_lanes(spark, data_dir))
