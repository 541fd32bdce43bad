"""Jobs that write four-line dataset summaries and read stored reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from freightflow.errors import NotFoundError
from freightflow.functions.lines import field_count
from freightflow.jobs.catalog import (
    DEFAULT_RUN_DATE,
    RETENTION_PERIOD,
    is_unexpired,
    new_result_serials,
    register_results,
)
from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import with_rank
from freightflow.operators.summary import (
    REPORT_LABELS,
    SUMMARY_SIGNATURE,
    count_uploads,
    format_summary_lines,
)
from freightflow.operators.uploads import DATASET
from freightflow.plans.summary import summary_report
from freightflow.sources.datasets import order_line_number
from freightflow.sources.reports import split_report_lines
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import KeyedTable
from freightflow.sources.tables import LINE_TABLES, SCHEMAS


def short_lines_table(storage: Storage) -> KeyedTable:
    """Return the table of order lines excluded from package totals for having fewer than five fields."""
    return storage.keyed_table(
        "short_order_lines", f"{SCHEMAS['order_lines']}, line_no bigint", [DATASET]
    )


def store_summaries(storage: Storage, serial: str | None = None) -> DataFrame:
    """Summarize one or all datasets, skipping those that already have a report, and return the new report lines."""
    storage.require_dataset(serial)
    # Scan the orders once: aggregate them into totals, but keep each short line in its own group.
    short_line = when(field_count() < 5, struct("line_id", "shard", "line"))
    dimensions = (
        storage.lines(table, serial, in_order=False)
        for table in ("region_lines", "location_lines")
    )
    dimension_lines = [lines.withColumn("short", lit(None)) for lines in dimensions]
    counts = count_uploads(
        *dimension_lines,
        storage.lines("order_lines", serial).withColumn("short", short_line),
        by=["short"],
    )
    pending = save(storage.summaries.without_report(counts, DATASET))

    totals = pending.frame.groupBy(DATASET).agg(
        *(F.sum(name).alias(name) for name in REPORT_LABELS)
    )
    reports = format_summary_lines(totals, by=[DATASET])
    if pending.n_rows:
        short_lines = pending.frame.where("short IS NOT NULL").select(
            DATASET, "short.*"
        )
        short_lines_table(storage).upsert(
            short_lines.withColumn("line_no", order_line_number()), keys=pending.frame
        )
        storage.summaries.write(reports, DATASET)
    return reports


def summarize_pending(storage: Storage, run_date: date) -> DataFrame:
    """Write and register a summary for each unexpired dataset that has no unexpired summary.

    Returns one row per new result. Results are registered in one step after all reports are written, so an
    interrupted run leaves at worst unregistered reports, and the next run retries the same datasets.
    """
    summarized = storage.read("result_datasets").where(
        is_unexpired(run_date) & (col("signature") == SUMMARY_SIGNATURE)
    )
    unexpired = (
        storage.read("input_datasets")
        .where(is_unexpired(run_date))
        .select("dataset_id", DATASET)
    )
    pending = save(
        unexpired.join(
            summarized.select("dataset_id").distinct(), "dataset_id", "left_anti"
        )
    )

    lines = [
        join_lookup(
            storage.lines(table, in_order=False),
            pending,
            [DATASET],
            how="left_semi",
            spread_by=["line_id"],
        )
        for table in LINE_TABLES
    ]
    results = save(
        with_rank(pending, order=["dataset_id"], name="position")
        .join(new_result_serials(storage, pending.n_rows), "position")
        .join(count_uploads(*lines), DATASET, "left")
        .fillna(0, list(REPORT_LABELS))
    ).frame
    if pending.n_rows:
        storage.results.write(
            format_summary_lines(results, by=["result_serial"]), "result_serial"
        )
        register_results(storage, results, SUMMARY_SIGNATURE, run_date)
    date_cols = lit(run_date).alias("publish_date"), lit(
        run_date + RETENTION_PERIOD
    ).alias("exp_date")
    summaries = results.select(
        "dataset_id", "result_serial", *date_cols, *REPORT_LABELS
    )
    return summaries.withColumnRenamed("n_shipments", "n_orders")


def load_reports(storage: Storage, serial: str | None = None) -> DataFrame:
    """Read one stored result, or all text results, as numbered lines from the result directories and table."""
    table_results = storage.read("result_files")
    if serial is not None and storage.results.locate(serial) is None:
        if (matching := table_results.where(col("result_serial") == serial)).isEmpty():
            raise NotFoundError(f"no result {serial!r}")
        return split_report_lines(matching)
    file_lines = storage.results.read(serial).withColumnRenamed(
        "serial", "result_serial"
    )
    if serial is not None:
        return file_lines
    return split_report_lines(
        storage.results.without_report(table_results, "result_serial")
    ).unionByName(file_lines)


def summary_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every uploaded dataset and write each report as a text file."""
    return store_summaries(Storage.scratch(spark, data_dir))


def summarize_pending_datasets(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write and register a summary for every unexpired catalog dataset that lacks one."""
    return summarize_pending(Storage.scratch(spark, data_dir), run_date)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of the typed network tables to one text file, then read it back and return it."""
    reports = Storage.scratch(spark, data_dir).summaries
    reports.write(
        summary_report(spark, data_dir).withColumn(DATASET, lit("network")), DATASET
    )
    return reports.read("network").drop("serial")


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored results as a DataFrame of numbered lines."""
    return load_reports(Storage(spark, data_dir))
