"""Aggregate routed shipments into flows, lanes and the four sections of the lane report.

The ``by`` argument lists grouping columns, such as dataset, day or requirement. Each group is
analyzed independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from freightflow.functions.balance import (
    DEFAULT_LANE_THRESHOLDS,
    LaneThresholds,
    is_unbalanced,
    lane_imbalance,
    lane_total,
    volume_band,
)
from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import descending, top_n_per_group, with_rank
from freightflow.operators.routing import ENDPOINTS, FLOW, weigh_shipments
from freightflow.sources.scratch import Saved, save

LANE = ("region_a", "region_b")
LOCATION_LANE = ("location_a", "location_b")
WEIGHTS = ("weight_ab", "weight_ba")
REPORT_COLUMNS = ("section", "rank", *LANE, *WEIGHTS, "metric")
REPORT_SCHEMA = (
    "section string, rank bigint, region_a string, region_b string, "
    "weight_ab bigint, weight_ba bigint, metric bigint"
)


def aggregate_flows(routed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_shipments`` and total ``weight`` per origin and destination region."""
    return routed.groupBy(*by, *FLOW).agg(
        expr("count(*) AS n_shipments"), expr("sum(weight) AS weight")
    )


def orient_to_lanes(
    flows: DataFrame, ends: Sequence[str] = FLOW, lane: Sequence[str] = LANE
) -> DataFrame:
    """Add the lane key, smaller code first, and assign each row's ``weight`` to the matching direction column."""
    source, target = ends
    return flows.selectExpr(
        "*",
        f"least({source}, {target}) AS {lane[0]}",
        f"greatest({source}, {target}) AS {lane[1]}",
        f"if({source} <= {target}, weight, 0) AS weight_ab",
        f"if({source} <= {target}, 0, weight) AS weight_ba",
    )


def aggregate_lanes(
    routed: DataFrame,
    by: Sequence[str] = (),
    ends: Sequence[str] = FLOW,
    lane: Sequence[str] = LANE,
) -> DataFrame:
    """Compute each lane's weight per direction and ``n_shipments``, with a single shuffle of partial aggregates."""
    weight_sums = [expr(f"sum({name}) AS {name}") for name in WEIGHTS]
    return (
        orient_to_lanes(routed, ends, lane)
        .groupBy(*by, *lane)
        .agg(*weight_sums, expr("count(*) AS n_shipments"))
    )


def aggregate_location_lanes(shipments: DataFrame) -> DataFrame:
    """Aggregate lanes between different locations, including locations missing from the locations table."""
    return aggregate_lanes(
        weigh_shipments(shipments).where("origin <> destination"),
        ends=ENDPOINTS,
        lane=LOCATION_LANE,
    )


def aggregate_loaded_legs(shipments: DataFrame) -> DataFrame:
    """Sum ``weight`` per ordered pair of different locations, keeping only positive totals."""
    legs = (
        weigh_shipments(shipments)
        .where("origin <> destination")
        .groupBy(*ENDPOINTS)
        .agg(expr("sum(weight) AS weight"))
    )
    return legs.where("weight > 0")


def filter_inter_region(lanes: DataFrame) -> DataFrame:
    """Return the lanes between two different regions."""
    return lanes.where("region_a <> region_b")


def filter_unbalanced(
    lanes: DataFrame, rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS
) -> DataFrame:
    """Return all unbalanced inter-region lanes, with their imbalance as ``gap``."""
    return (
        filter_inter_region(lanes)
        .where(is_unbalanced(rules))
        .withColumn("gap", lane_imbalance())
    )


def rank_unbalanced(
    lanes: DataFrame,
    by: Sequence[str] = (),
    rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
) -> DataFrame:
    """Build the Unbalanced section. Lanes are filtered by ratio but ranked by absolute gap."""
    order = [descending("gap"), *LANE]
    ranked = top_n_per_group(
        filter_unbalanced(lanes, rules), rules.n_unbalanced, order=order, within=by
    )
    return ranked.select(*by, *LANE, *WEIGHTS, "gap", "rank")


def compute_band_thresholds(
    lanes: DataFrame,
    by: Sequence[str] = (),
    rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
) -> DataFrame:
    """Compute the min, max and ``high``/``low`` thresholds of inter-region lane totals. Empty if there are none."""
    min_total = F.min(lane_total())
    max_total = F.max(lane_total())
    thresholds = (
        filter_inter_region(lanes)
        .groupBy(*by)
        .agg(
            min_total.alias("min_total"),
            max_total.alias("max_total"),
            (max_total - (max_total - min_total) * rules.high_fraction).alias("high"),
            (min_total + (max_total - min_total) * rules.low_fraction).alias("low"),
        )
    )
    return thresholds.where("max_total IS NOT NULL")


def with_bands(
    lanes: DataFrame,
    by: Sequence[str] = (),
    rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
) -> DataFrame:
    """Add ``total``, ``high``, ``low`` and ``band``. ``lanes`` is read twice, so it should be materialized first."""
    thresholds = compute_band_thresholds(lanes, by, rules).select(
        *by, struct("high", "low").alias("marks")
    )
    if by:
        with_thresholds = join_lookup(
            lanes, save(thresholds), by, how="left", spread_by=LANE
        )
    else:
        with_thresholds = lanes.withColumn("marks", thresholds.scalar())
    return with_thresholds.select(
        *lanes.columns, lane_total().alias("total"), "marks.*"
    ).withColumn("band", volume_band())


def rank_by_volume(
    lanes: DataFrame, rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS
) -> DataFrame:
    """Rank all inter-region lanes by descending total weight, including their band and the thresholds used."""
    saved = save(filter_inter_region(lanes))
    banded = Saved(with_bands(saved.frame, rules=rules), saved.n_rows)
    ranked = with_rank(banded, order=[descending("total"), *LANE])
    return ranked.select(*LANE, "total", "rank", "band", "high", "low")


def rank_in_band(
    lanes: DataFrame, band: str, rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS
) -> DataFrame:
    """Build the High or Low section by ranking the lanes in ``band`` by descending total weight."""
    saved = save(filter_inter_region(lanes))
    band_lanes = (
        with_bands(saved.frame, rules=rules)
        .where(col("band") == band)
        .select(*LANE, "total")
    )
    return with_rank(
        Saved(band_lanes, saved.n_rows), order=[descending("total"), *LANE]
    )


def rank_intra_region(lanes: DataFrame) -> DataFrame:
    """Build the Hidden section by ranking regions by intra-region freight weight."""
    intra_region = lanes.where("region_a = region_b").selectExpr(
        "region_a AS region_code", "weight_ab AS weight"
    )
    return with_rank(save(intra_region), order=[descending("weight"), "region_code"])


def build_lane_report(
    lanes: DataFrame,
    by: Sequence[str] = (),
    rules: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
) -> DataFrame:
    """Build the Unbalanced, High, Low and Hidden sections as one table, scanning the shipments once.

    ``metric`` is the value each section is ranked by. A lane can appear in Unbalanced as well as in High or Low.
    """
    saved = save(lanes.select(*by, *LANE, *WEIGHTS))
    unbalanced = rank_unbalanced(saved.frame, by, rules).selectExpr(
        "*", "'Unbalanced' AS section", "gap AS metric"
    )
    volume_sections = (
        with_bands(saved.frame, by, rules)
        .selectExpr(
            *saved.frame.columns,
            "if(region_a = region_b, 'Hidden', band) AS section",
            "total AS metric",
        )
        .where("section <> 'Middle'")
    )
    # With grouping columns the bands come from a join, so materialize it to avoid recomputing it during ranking.
    rank_input = save(volume_sections) if by else Saved(volume_sections, saved.n_rows)
    ranked = with_rank(
        rank_input, order=[descending("metric"), *LANE], within=[*by, "section"]
    )
    return unbalanced.select(*by, *REPORT_COLUMNS).unionByName(ranked)
