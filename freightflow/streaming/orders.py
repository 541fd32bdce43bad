"""Parse and ingest order shards as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from freightflow.functions.packages import EXACT_WEIGHT_TYPE, package_count
from freightflow.operators import uploads
from freightflow.operators.uploads import DATASET
from freightflow.sources.storage import Storage
from freightflow.streaming.job import StreamJob

TOTALS = {
    "n_shipments": "bigint",
    "n_rejected": "bigint",
    "n_packages": "bigint",
    "weight": EXACT_WEIGHT_TYPE,
}


class OrderIngest(StreamJob):
    """Append parsed shipments, quarantine malformed lines and maintain running totals per dataset.

    Weights are summed exactly. A total that overflows 64 bits is null in the result and listed by ``overflows``.
    """

    name = "order_ingest"
    feed = "order_lines"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        self.orders = storage.table("streamed_orders", uploads.CLASSIFIED_ORDERS_SCHEMA)
        schema = ", ".join([f"{DATASET} string", *map(" ".join, TOTALS.items())])
        self.totals = storage.keyed_table("streamed_dataset_totals", schema, [DATASET])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.append(uploads.classify_orders(batch), batch_id)
        weight_expr = f"aggregate(packages.weight, CAST(0 AS {EXACT_WEIGHT_TYPE}), (total, next) -> total + next)"
        increments = (
            self.orders.added_by(batch_id)
            .groupBy(DATASET)
            .agg(
                expr("count_if(reason IS NULL) AS n_shipments"),
                expr("count(reason) AS n_rejected"),
                F.sum(package_count()).alias("n_packages"),
                expr(f"coalesce(sum({weight_expr}), 0) AS weight"),
            )
        )
        self.totals.add_up(increments, list(TOTALS), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn("weight", col("weight").try_cast("bigint"))

    def shipments(self) -> DataFrame:
        """Return the parsed shipments ingested so far."""
        return uploads.filter_accepted_orders(self.orders.read())

    def rejected(self) -> DataFrame:
        """Return the malformed lines quarantined so far, each with its rejection ``reason``."""
        return uploads.filter_rejected_orders(self.orders.read()).drop("line_no")

    def overflows(self) -> DataFrame:
        """Return the datasets whose total ``weight`` overflows a bigint, with the exact value."""
        return (
            self.totals.read()
            .where("try_cast(weight AS bigint) IS NULL")
            .select(DATASET, "weight")
        )


def stream_ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order lines as a stream, and return each dataset's final totals."""
    return OrderIngest(Storage.scratch(spark, data_dir)).backfill()
