"""Summary counts for the typed dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from freightflow.functions.packages import package_count
from freightflow.operators.summary import count_typed_dataset, format_summary_lines
from freightflow.sources.tables import read_table, read_tables

RELATIONS = ("regions", "locations", "shipments")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the location, region, shipment and package counts."""
    return count_typed_dataset(*read_tables(spark, data_dir, *RELATIONS))


def relation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the three relations."""
    counts = dataset_summary(spark, data_dir).selectExpr(
        *(f"n_{name} AS {name}" for name in RELATIONS)
    )
    return counts.unpivot([], list(RELATIONS), "relation", "n_rows")


def total_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total package count across all shipments."""
    return read_table(spark, data_dir, "shipments").agg(
        zeroifnull(F.sum(package_count())).alias("n_packages")
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dataset summary as four numbered report lines."""
    return format_summary_lines(dataset_summary(spark, data_dir))
