"""Compute a dataset's four summary counts and format them as a four-line report."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr, inline, lit, struct

from freightflow.functions.lines import listed_package_count
from freightflow.functions.packages import package_count
from freightflow.operators.uploads import DATASET

# Signature that identifies a summary in the results catalog.
SUMMARY_SIGNATURE = "count"

# Report label for each count column, in output order.
REPORT_LABELS = {
    "n_locations": "Number of locations: ",
    "n_regions": "Number of regions: ",
    "n_shipments": "Number of orders: ",
    "n_packages": "Number of packages: ",
}


def count_typed_dataset(
    regions: DataFrame, locations: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return a single row of totals for a typed dataset, including duplicate, unreferenced and invalid rows."""
    return _aggregate_totals(regions, locations, shipments, package_count(), by=[])


def count_uploads(
    region_lines: DataFrame,
    location_lines: DataFrame,
    order_lines: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute totals grouped by uploaded dataset and the ``by`` columns. Lines are counted without validation."""
    return _aggregate_totals(
        region_lines,
        location_lines,
        order_lines,
        listed_package_count(),
        by=[DATASET, *by],
    )


def format_summary_lines(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each row of totals as four numbered report lines."""
    lines = [
        struct(
            lit(line_no).cast("bigint").alias("line_no"),
            concat(lit(label), metric).alias("line"),
        )
        for line_no, (metric, label) in enumerate(REPORT_LABELS.items(), start=1)
    ]
    return totals.select(*by, inline(array(*lines)))


def _aggregate_totals(
    regions: DataFrame,
    locations: DataFrame,
    shipments: DataFrame,
    n_packages: Column,
    by: Sequence[str],
) -> DataFrame:
    """Union the per-row counts of all three tables and sum them in a single aggregation."""
    zero, one = lit(0), lit(1)

    def select_counts(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
        return df.select(
            *by, *(counts.get(metric, zero).alias(metric) for metric in REPORT_LABELS)
        )

    count_dfs = [
        select_counts(regions, {"n_regions": one}),
        select_counts(locations, {"n_locations": one}),
        select_counts(shipments, {"n_shipments": one, "n_packages": n_packages}),
    ]
    sums = [expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in REPORT_LABELS]
    return reduce(DataFrame.unionByName, count_dfs).groupBy(*by).agg(*sums)
