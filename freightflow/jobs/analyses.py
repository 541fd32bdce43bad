"""Run a user-defined analysis on a dataset.

An analysis is a function that takes a dataset's typed ``regions``, ``locations`` and ``shipments`` and
returns a DataFrame. Register it with ``@analysis("name")``, or reference it as ``module:function``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from freightflow.errors import NotFoundError
from freightflow.jobs.catalog import (
    DEFAULT_RUN_DATE,
    get_dataset_id,
    new_result_serials,
    register_results,
)
from freightflow.operators.lanes import build_lane_report, aggregate_lanes
from freightflow.operators.routing import (
    current_regions,
    build_region_lookup,
    route_shipments,
)
from freightflow.operators.summary import count_typed_dataset, format_summary_lines
from freightflow.operators.uploads import (
    decode_locations,
    decode_orders,
    malformed_locations,
    malformed_orders,
)
from freightflow.sources.storage import Storage
from freightflow.sources.tables import SCHEMAS, literal_table

Analysis = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

NETWORK = "network"
_ANALYSIS_REGISTRY: dict[str, Analysis] = {}


@dataclass(frozen=True)
class AnalysisResult:
    """The result rows, their serial (None for a dry run), and the malformed lines excluded from the input."""

    serial: str | None
    rows: DataFrame
    skipped: DataFrame


def analysis(name: str) -> Callable[[Analysis], Analysis]:
    """Return a decorator that registers an analysis under ``name``."""

    def register(function: Analysis) -> Analysis:
        _ANALYSIS_REGISTRY[name] = function
        return function

    return register


def find_analysis(name: str) -> Analysis:
    """Look up a registered analysis by name, or import one given as ``module:function``."""
    try:
        return resolve_name(name) if ":" in name else _ANALYSIS_REGISTRY[name]
    except (KeyError, ImportError, AttributeError, ValueError) as error:
        raise NotFoundError(
            f"no analysis {name!r}; registered are {', '.join(sorted(_ANALYSIS_REGISTRY))}"
        ) from error


def load_typed_tables(
    storage: Storage, dataset: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Load the regions, locations and shipments of the network or an upload, along with any malformed lines."""
    if dataset == NETWORK:
        empty_skipped = literal_table(
            storage.spark, f"{SCHEMAS['order_lines']}, reason string"
        )
        return (
            storage.read("regions"),
            storage.read("locations"),
            storage.read("shipments"),
            empty_skipped,
        )
    location_lines, order_lines = (
        storage.lines(table, dataset) for table in ("location_lines", "order_lines")
    )
    orders = decode_orders(order_lines).drop("dataset_serial", "shard")
    return (
        storage.lines("region_lines", dataset, in_order=False).selectExpr(
            "line AS region_code"
        ),
        decode_locations(location_lines).selectExpr(
            "line_id AS seq", "location_code", "region_code"
        ),
        orders.withColumnRenamed("line_id", "shipment_id").withColumn(
            "booked_at", lit(None).cast("timestamp_ntz")
        ),
        malformed_orders(order_lines).unionByName(
            malformed_locations(location_lines), allowMissingColumns=True
        ),
    )


def run_analysis(
    storage: Storage, name: str, dataset: str, run_date: date, trial: bool = False
) -> AnalysisResult:
    """Run an analysis on ``NETWORK`` or on a catalogued upload, store its result and then register it.

    With ``trial``, do a dry run that returns the rows without writing to the storage root.
    """
    function = find_analysis(name)
    dataset_id = None if dataset == NETWORK else get_dataset_id(storage, dataset)
    *tables, skipped = load_typed_tables(storage, dataset)
    result = function(*tables)
    if trial:
        return AnalysisResult(None, result, skipped)
    serial = new_result_serials(storage, 1).first()["result_serial"]
    storage.results.write_table(result, serial)
    entry = literal_table(
        storage.spark,
        "position bigint, dataset_id bigint, result_serial string",
        [(1, dataset_id, serial)],
    )
    register_results(storage, entry, name, run_date)
    return AnalysisResult(serial, storage.results.read_table(serial), skipped)


@analysis("totals")
def totals(regions: DataFrame, locations: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the four-line summary of the successfully decoded rows."""
    return format_summary_lines(count_typed_dataset(regions, locations, shipments))


@analysis("top")
def lane_lists(
    regions: DataFrame, locations: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Build the lane report with the Unbalanced, High, Low and Hidden lists."""
    return build_lane_report(
        aggregate_lanes(route_shipments(shipments, build_region_lookup(locations)))
    )


@analysis("region_activity")
def region_activity(
    regions: DataFrame, locations: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Count the locations and outbound shipments of each listed region."""
    origin_counts = shipments.groupBy(col("origin").alias("location_code")).count()
    activity = (
        current_regions(locations)
        .join(origin_counts, "location_code", "left")
        .groupBy("region_code")
        .agg(expr("count(*) AS n_locations"), F.sum("count").alias("n_shipments"))
    )
    return regions.dropna().distinct().join(activity, "region_code", "left").fillna(0)


def custom_analysis(
    spark: SparkSession, data_dir: str, name: str = "region_activity"
) -> DataFrame:
    """Run an analysis on the network, store and register its result, and return the stored rows."""
    return run_analysis(
        Storage.scratch(spark, data_dir), name, NETWORK, DEFAULT_RUN_DATE
    ).rows
