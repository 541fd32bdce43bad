"""Merge each account's uploads into one dataset, so that all its freight can be analyzed together.

Orders are deduplicated across uploads: each line keeps the maximum number of occurrences it has in any
single upload. Each location keeps its latest listing, and the regions are the distinct lines of all uploads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit, max_by, struct

from freightflow.functions.lines import (
    decode_location,
    is_location_line,
    order_parse_error,
)
from freightflow.operators.joins import join_lookup
from freightflow.operators.uploads import DATASET, malformed_locations
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import conform_to_schema
from freightflow.sources.tables import SCHEMAS, literal_table

RELATIONS = {
    "region_lines": "regions",
    "location_lines": "locations",
    "order_lines": "orders",
}
_LINE_DEDUP_KEY = ["account_id", "line"]
_SOURCE_SCHEMA = f"account_id bigint, relation string, {SCHEMAS['order_lines']}"


class MergedDatasets(Storage):
    """The merged datasets of a storage root, exposed as a separate root for the summary and lane jobs.

    Each merge gives an account's dataset a new serial, ``a<account id>-<number>``, so stale reports are
    never reused. Every line records its source upload and is filtered out if that upload is deleted.
    """

    def __init__(self, uploads: Storage):
        super().__init__(uploads.spark, f"{uploads.root}/merged")
        schema = f"{_SOURCE_SCHEMA}, first_dataset_id bigint, merged_serial string"
        self.merged = uploads.keyed_table("merged_lines", schema, ["account_id"])
        self.quarantine = uploads.keyed_table(
            "merge_quarantine", f"{_SOURCE_SCHEMA}, reason string", ["account_id"]
        )

    def read(self, name: str) -> DataFrame:
        if name not in RELATIONS:
            return super().read(name)
        lines = self.merged.read().where(col("relation") == RELATIONS[name])
        return conform_to_schema(
            lines.withColumn(DATASET, col("merged_serial")), SCHEMAS[name]
        )


def merge_uploads(storage: Storage, account_id: int | None = None) -> MergedDatasets:
    """Rebuild the merged dataset of one or all accounts. Malformed order and location lines are quarantined."""
    datasets = MergedDatasets(storage)
    entries = storage.read("input_datasets")
    account_entries = entries.where(
        col("account_id").isNotNull()
        if account_id is None
        else col("account_id") == account_id
    )
    uploads = save(
        account_entries.selectExpr(
            "account_id", DATASET, "struct(publish_date, dataset_id) AS upload"
        )
    )
    regions, locations, orders = (
        join_lookup(
            storage.lines(table), uploads, [DATASET], spread_by=["line_id"]
        ).withColumn("relation", lit(name))
        for table, name in RELATIONS.items()
    )
    orders = save(orders.withColumn("reason", order_parse_error())).frame

    rejected = orders.where("reason IS NOT NULL").unionByName(
        malformed_locations(locations), allowMissingColumns=True
    )
    dimensions = _deduplicate_lines(regions).unionByName(
        _get_latest_locations(locations.where(is_location_line()))
    )
    lines = _deduplicate_orders_across_uploads(
        orders.where("reason IS NULL")
    ).unionByName(dimensions, allowMissingColumns=True)
    serial = format_string(
        f"a%d-{max(datasets.merged.versions(), default=-1) + 1}", "account_id"
    )
    for table, df in (
        (datasets.quarantine, rejected),
        (datasets.merged, lines.withColumn("merged_serial", serial)),
    ):
        if account_id is None:
            table.replace(df)
        else:
            table.upsert(
                df,
                keys=literal_table(storage.spark, "account_id bigint", [(account_id,)]),
            )
    return datasets


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest occurrence of each line per account, with the ``first_dataset_id`` that contained it."""
    latest_expr = f"max(struct(upload, line_id, {DATASET})) AS last"
    grouped = lines.groupBy(*_LINE_DEDUP_KEY, "relation").agg(
        expr(latest_expr), expr("min(upload) AS first")
    )
    return grouped.selectExpr(
        "last.*", *_LINE_DEDUP_KEY, "relation", "first.dataset_id AS first_dataset_id"
    )


def _get_latest_locations(locations: DataFrame) -> DataFrame:
    location_code, _ = decode_location()
    listings = _deduplicate_lines(locations).groupBy("account_id", location_code)
    return listings.agg(
        max_by(struct("*"), struct("upload", "line_id")).alias("last")
    ).select("last.*")


def _deduplicate_orders_across_uploads(orders: DataFrame) -> DataFrame:
    """Keep each line's occurrences from the upload that has the most, breaking ties by latest upload."""
    counts_by_line = (
        orders.groupBy(*_LINE_DEDUP_KEY, "upload").count().groupBy(*_LINE_DEDUP_KEY)
    )
    selected_uploads = counts_by_line.agg(
        expr("max(struct(count, upload)).upload AS upload"),
        expr("min(upload).dataset_id AS first_dataset_id"),
    )
    return join_lookup(
        orders,
        save(selected_uploads),
        [*_LINE_DEDUP_KEY, "upload"],
        spread_by=["line_id"],
    )


def merge_account_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads of every account, and return the distinct stored lines with their occurrence counts."""
    lines = merge_uploads(Storage.scratch(spark, data_dir)).merged.read()
    return lines.groupBy("account_id", "relation", "line").agg(
        expr("count(*) AS n_copies"), expr("min(first_dataset_id) AS first_dataset_id")
    )
