"""Lane classification expressions over the ``weight_ab`` and ``weight_ba`` columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, try_divide


@dataclass(frozen=True)
class LaneThresholds:
    """Thresholds for the lane report.

    A lane is unbalanced if its imbalance is at least ``min_ratio`` of its heavier direction. The report
    lists ``n_unbalanced`` such lanes. ``high_fraction`` and ``low_fraction`` are fractions of the range of
    lane totals, measured from the maximum and minimum respectively; they are not percentiles.
    """

    min_ratio: float = 0.33
    n_unbalanced: int = 60
    high_fraction: float = 0.37
    low_fraction: float = 0.016


DEFAULT_LANE_THRESHOLDS = LaneThresholds()


def lane_total() -> Column:
    """Return the total weight across both directions."""
    return expr("weight_ab + weight_ba")


def lane_imbalance() -> Column:
    """Return the absolute weight difference between the two directions."""
    return expr("abs(weight_ab - weight_ba)")


def is_unbalanced(
    thresholds: LaneThresholds = DEFAULT_LANE_THRESHOLDS,
    forward: Column | str = "weight_ab",
    reverse: Column | str = "weight_ba",
) -> Column:
    """Check whether the imbalance is at least ``min_ratio`` of the larger weight. Equal weights are always balanced."""
    max_weight = greatest(forward, reverse)
    imbalance = max_weight - least(forward, reverse)
    return (imbalance > 0) & (try_divide(imbalance, max_weight) >= thresholds.min_ratio)


def volume_band() -> Column:
    """Classify ``total`` as ``High`` (at least ``high``), ``Low`` (strictly below ``low``) or otherwise ``Middle``."""
    return expr(
        "CASE WHEN total >= high THEN 'High' WHEN total < low THEN 'Low' ELSE 'Middle' END"
    )
