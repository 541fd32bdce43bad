"""Per-account upload and result summaries, and flow changes between consecutive uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from freightflow.functions.reshape import explode_to_two_rows
from freightflow.operators.joins import join_lookup
from freightflow.operators.lanes import aggregate_flows
from freightflow.operators.ordering import max_before, with_running_aggregates
from freightflow.operators.routing import FLOW
from freightflow.operators.summary import SUMMARY_SIGNATURE
from freightflow.operators.uploads import DATASET, route_orders
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.tables import read_tables

CATALOG_TABLES = ("accounts", "input_datasets", "result_datasets")


def summarize_accounts(
    accounts: DataFrame,
    input_datasets: DataFrame,
    result_datasets: DataFrame,
    order_lines: DataFrame,
) -> DataFrame:
    """Return each account's upload count, upload size and latest result.

    Order lines and results are aggregated before joining.
    """
    order_stats = order_lines.groupBy(DATASET).agg(
        F.expr("count(*) AS n_orders"),
        F.expr("sum(octet_length(line) + 1) AS order_bytes"),
    )
    result_stats = result_datasets.groupBy("dataset_id").agg(
        F.expr("count(*) AS n_results"),
        F.expr("max(struct(publish_date, result_id, result_serial)) AS latest"),
    )
    account_stats = (
        input_datasets.join(order_stats, DATASET, "left")
        .join(result_stats, "dataset_id", "left")
        .groupBy("account_id")
        .agg(
            F.expr("count(*) AS n_datasets"),
            *(
                F.sum(name).alias(name)
                for name in ("n_orders", "order_bytes", "n_results")
            ),
            F.expr("max(latest).result_serial AS latest_result"),
        )
    )
    return (
        accounts.select("account_id", "username")
        .join(account_stats, "account_id", "left")
        .fillna(0)
    )


def compare_uploads(
    input_datasets: DataFrame, order_lines: DataFrame, location_lines: DataFrame
) -> DataFrame:
    """Return the flows whose weight changed between consecutive uploads of the same account.

    Weights are compared exactly. Values that overflow bigint become null, but the flow is still reported as changed.
    """
    with_previous = with_running_aggregates(
        save(input_datasets.where("account_id IS NOT NULL")),
        order=["publish_date", "dataset_id"],
        within=["account_id"],
        previous=max_before(struct("publish_date", "dataset_id", DATASET)),
    )
    # Each dataset appears in at most two comparisons: once as the later upload and once as the earlier one.
    comparison_sides = with_previous.where("previous IS NOT NULL").select(
        "dataset_id",
        col("previous.dataset_id").alias("previous_id"),
        explode_to_two_rows(
            dataset_serial=(DATASET, f"previous.{DATASET}"), is_later=("true", "false")
        ),
    )
    flows = save(
        aggregate_flows(route_orders(order_lines, location_lines), by=[DATASET])
    ).frame
    compared = (
        join_lookup(flows, save(comparison_sides), [DATASET], spread_by=FLOW)
        .groupBy("dataset_id", *FLOW, "previous_id")
        .agg(
            F.expr("sum(if(is_later, 0, weight)) AS previous_weight"),
            F.expr("sum(if(is_later, weight, 0)) AS weight"),
        )
    )
    metrics = {
        "previous_weight": "previous_weight",
        "weight": "weight",
        "weight_change": "weight - previous_weight",
    }
    changed = compared.where("weight <> previous_weight")
    return changed.withColumns(
        {name: F.expr(expr).try_cast("bigint") for name, expr in metrics.items()}
    )


def describe_results(
    accounts: DataFrame,
    input_datasets: DataFrame,
    result_datasets: DataFrame,
    result_sizes: DataFrame,
) -> DataFrame:
    """Enrich each catalogued result with its input dataset, owner and ``stored_bytes``, or null where missing."""
    lookups = {
        "dataset_id": _with_owners(input_datasets, accounts),
        "result_serial": result_sizes.withColumnRenamed("n_bytes", "stored_bytes"),
    }
    enriched = result_datasets
    for join_key, lookup in lookups.items():
        enriched = join_lookup(
            enriched, save(lookup), [join_key], how="left", spread_by=["result_id"]
        )
    return enriched.selectExpr(
        "result_id",
        "result_serial",
        "signature",
        "array_join(sort_array(array_distinct(array_remove(tags, ''))), ',') AS tags",
        "publish_date",
        "exp_date",
        DATASET,
        "username",
        "stored_bytes",
    )


def _with_owners(input_datasets: DataFrame, accounts: DataFrame) -> DataFrame:
    owners = save(accounts.select("account_id", "username"))
    inputs = join_lookup(
        input_datasets, owners, ["account_id"], how="left", spread_by=["dataset_id"]
    )
    return inputs.select("dataset_id", DATASET, "username")


def accounts_in(storage: Storage) -> DataFrame:
    """Run ``summarize_accounts`` on the current state of a storage root, including its dataset folders."""
    return summarize_accounts(
        *map(storage.read, CATALOG_TABLES), storage.lines("order_lines", in_order=False)
    )


def results_in(storage: Storage) -> DataFrame:
    """Run ``describe_results`` on the current state of a storage root, including its result folders."""
    return describe_results(*map(storage.read, CATALOG_TABLES), storage.result_sizes())


def uploads_in(storage: Storage) -> DataFrame:
    """Return each catalogued upload in a storage root with its owner, result count, result size and summary.

    The summary is the full text of the latest summary result, or null if its file is missing.
    """
    accounts, input_datasets, result_datasets = map(storage.read, CATALOG_TABLES)
    sizes = (
        storage.result_sizes()
        .groupBy("result_serial")
        .agg(F.sum("n_bytes").alias("n_bytes"))
    )
    is_summary = col("signature") == SUMMARY_SIGNATURE
    summary = when(
        is_summary, struct("publish_date", "result_id", "result_serial", "n_bytes")
    )
    result_stats = save(
        result_datasets.join(sizes, "result_serial", "left")
        .groupBy("dataset_id")
        .agg(
            F.expr("count(*) AS n_results"),
            F.expr("sum(n_bytes) AS result_bytes"),
            F.max(summary).alias("latest"),
        )
        .select("*", "latest.*")
    ).frame

    summary_texts = result_stats.join(
        storage.result_bodies(result_stats), "result_serial"
    ).select("dataset_id", "body")
    uploads = _with_owners(input_datasets, accounts)
    enriched = uploads.join(result_stats, "dataset_id", "left").join(
        summary_texts, "dataset_id", "left"
    )
    return enriched.selectExpr(
        "dataset_id",
        DATASET,
        "username",
        "coalesce(n_results, 0) AS n_results",
        "coalesce(result_bytes, 0) AS result_bytes",
        "publish_date AS summary_date",
        "if(n_bytes = 0, '', body) AS summary",
    )


def account_dashboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each account's upload count, upload size and latest result, including job output under ``root``."""
    return accounts_in(Storage(spark, root or data_dir, data_dir))


def result_listing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each result's input dataset, owner, tags, size and expiry, including job output under ``root``."""
    return results_in(Storage(spark, root or data_dir, data_dir))


def dataset_flow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in region-to-region flows between each account's consecutive uploads."""
    return compare_uploads(
        *read_tables(spark, data_dir, "input_datasets", "order_lines", "location_lines")
    )
