"""Forecast daily outbound freight for each region.

A single region's daily series is too noisy to fit, so weekly seasonality and trend are fitted
on the whole network. A region's forecast is its median share of that network index.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_add,
    datediff,
    expr,
    inline,
    lit,
    pmod,
    zeroifnull,
)

from freightflow.models.holdout import DEFAULT_CUTOFF
from freightflow.operators.daily import daily_weights
from freightflow.operators.routing import read_routed
from freightflow.sources.scratch import save

DAYS_PER_WEEK = 7
HORIZON_DAYS = 2 * DAYS_PER_WEEK
# Strength of the no-trend prior, as a number of zero-slope pseudo-observations.
PRIOR_SLOPES = 7


def fit_network_index(
    totals: np.ndarray, horizon: int, day_offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return the fitted network total for each historical day and for ``horizon`` days starting at day 0.

    ``day_offsets`` are negative and ascending, and default to the days just before day 0. Seasonality, slope
    and level are all medians, so outliers such as holidays or bursts of duplicates do not carry forward. Each
    median includes its prior as pseudo-observations, which dominate when data is sparse and fade as it grows.
    """
    history_days = np.arange(-len(totals), 0) if day_offsets is None else day_offsets
    calendar = np.append(history_days, np.arange(horizon))
    median_total = np.median([*totals, 1])
    seasonality = np.array(
        [
            np.median([*totals[history_days % DAYS_PER_WEEK == day], median_total])
            for day in range(DAYS_PER_WEEK)
        ]
    )[calendar % DAYS_PER_WEEK]

    is_valid = seasonality[: len(history_days)] > 0
    valid_days = history_days[is_valid]
    deseasonalized = totals[is_valid] / seasonality[: len(history_days)][is_valid]
    n_pairs = len(valid_days) // 2
    first_half = slice(n_pairs)
    second_half = slice(len(valid_days) - n_pairs, None)
    slope = np.median(
        [
            *(deseasonalized[second_half] - deseasonalized[first_half])
            / (valid_days[second_half] - valid_days[first_half]),
            *[0] * PRIOR_SLOPES,
        ]
    )
    return seasonality * np.maximum(
        np.median([*deseasonalized - slope * valid_days, 1]) + slope * calendar, 0
    )


def forecast_weights(
    routed: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return a daily ``forecast`` starting at ``cutoff``, fitted only on the full booking history before it.

    For comparison, the result includes the ``actual`` weight and a ``baseline``: the same weekday of the last training week.
    """
    daily = save(
        daily_weights(routed).withColumn("day", datediff("booking_date", lit(cutoff)))
    ).frame
    history = daily.where("day < 0")
    region_days = (
        history.select("origin_region")
        .distinct()
        .select("*", inline(_build_index_calendar(history, horizon)))
    )
    series = region_days.join(daily, ["origin_region", "day"], "left").fillna(
        {"weight": 0}
    )
    region_share = expr("median(if(day < 0, try_divide(weight, index), NULL))").over(
        Window.partitionBy("origin_region")
    )
    last_week_weight = expr(f"max(if(day BETWEEN -{DAYS_PER_WEEK} AND -1, weight, 0))")
    forecasts = series.select(
        "origin_region",
        date_add(lit(cutoff), "day").alias("forecast_date"),
        col("weight").alias("actual"),
        last_week_weight.over(
            Window.partitionBy("origin_region", pmod("day", DAYS_PER_WEEK))
        ).alias("baseline"),
        (zeroifnull(region_share) * col("index")).alias("forecast"),
    )
    return forecasts.where(col("forecast_date") >= lit(cutoff))


def _build_index_calendar(history: DataFrame, horizon: int) -> Column:
    """Return an array of ``day`` and network ``index`` structs, with the index fitted to daily totals.

    A day without bookings is zero-filled if the preceding week had some. Longer gaps are treated as
    missing data, so a mistyped year does not add centuries of zeros.
    """
    totals = dict(history.groupBy("day").sum("weight").collect())
    day_offsets = np.array(
        sorted(
            {
                day
                for booking_day in totals
                for day in range(booking_day, min(booking_day + DAYS_PER_WEEK, 0))
            }
        ),
        np.int32,
    )
    index = fit_network_index(
        np.array([totals.get(day, 0) for day in day_offsets.tolist()], float),
        horizon,
        day_offsets,
    )
    calendar = np.append(day_offsets, np.arange(horizon, dtype=np.int32))
    return arrays_zip(lit(calendar).alias("day"), lit(index).alias("index"))


def forecast_region_weight(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each region's daily outbound freight for the 14 days starting at ``cutoff``."""
    return forecast_weights(read_routed(spark, data_dir), cutoff)
