"""Keep the catalog and stored data consistent: audit them, and delete entries along with their rows.

A delete first writes tombstones for the serials in one atomic step. This hides their data from all readers,
whether in folders, line tables or derived tables, and prevents the serials from being reused. The line
tables, the result table and then the catalog are rewritten without them. No files are physically removed:
deleted folders and superseded versions are left to the site's retention policy.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    lit,
    regexp_extract,
    when,
)

from freightflow.errors import NotFoundError, StorageError
from freightflow.jobs.catalog import DEFAULT_RUN_DATE, is_unexpired
from freightflow.operators.joins import join_lookup
from freightflow.sources.datasets import N_SHARDS, SAFE_SERIAL_PATTERN, validate_serial
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.tables import LINE_TABLES, literal_table


@dataclass(frozen=True)
class EntryKind:
    """A kind of catalog entry and the tables that hold its data."""

    name: str
    catalog: str
    id_column: str
    serial_column: str
    data_tables: Sequence[str]


INPUT = EntryKind(
    "input", "input_datasets", "dataset_id", "dataset_serial", LINE_TABLES
)
RESULT = EntryKind(
    "result", "result_datasets", "result_id", "result_serial", ("result_files",)
)
KIND_BY_FOLDER = {"inputs": INPUT, "results": RESULT}
ENTRY_KEY = ("kind", "serial")


def audit(storage: Storage) -> DataFrame:
    """Return one row per ``kind``, ``serial`` and ``problem``: entries without data, orphaned data, missing files.

    Each serial is aggregated to the distinct parts that exist for it, of which there are at most ten.
    """

    def select_parts(kind: EntryKind, df: DataFrame, part: Column) -> DataFrame:
        return df.select(
            lit(kind.name).alias("kind"),
            col(kind.serial_column).alias("serial"),
            part.alias("part"),
        )

    shard = when(
        col("shard").between(0, N_SHARDS - 1), col("shard").cast("string")
    ).otherwise("other shard")
    part_dfs = [
        *(
            select_parts(kind, storage.read(kind.catalog), lit("entry"))
            for kind in (INPUT, RESULT)
        ),
        select_parts(
            INPUT, storage.lines("region_lines", in_order=False), lit("regions")
        ),
        select_parts(
            INPUT, storage.lines("location_lines", in_order=False), lit("locations")
        ),
        select_parts(INPUT, storage.lines("order_lines", in_order=False), shard),
        select_parts(RESULT, storage.read("result_files"), lit("file")),
        select_parts(
            RESULT,
            storage.results.listing().selectExpr("serial AS result_serial"),
            lit("file"),
        ),
    ]
    parts_by_serial = (
        reduce(DataFrame.unionByName, part_dfs)
        .distinct()
        .groupBy("kind", "serial")
        .agg(collect_list("part").alias("parts"))
    )

    def is_missing_any(*parts: str) -> Column:
        return array_size(array_except(lit(list(parts)), "parts")) > 0

    is_stored = col("parts") != lit(["entry"])
    is_stored_input = is_stored & (col("kind") == INPUT.name)
    problems = array(
        when(~is_stored, "no_files"),
        when(is_missing_any("entry"), "not_catalogued"),
        when(is_stored_input & is_missing_any("regions"), "no_regions"),
        when(is_stored_input & is_missing_any("locations"), "no_locations"),
        when(
            is_stored_input & is_missing_any(*map(str, range(N_SHARDS))),
            "missing_shards",
        ),
    )
    return parts_by_serial.select(
        "kind", "serial", explode(array_compact(problems)).alias("problem")
    )


def purge_expired(storage: Storage, run_date: date) -> DataFrame:
    """Delete every entry that expired before ``run_date``, and return the outcome for each entry."""
    return _delete_entries(storage, ~is_unexpired(run_date))


def delete_entry(storage: Storage, path: str) -> DataFrame:
    """Delete the entry ``inputs/<serial>`` or ``results/<serial>`` and its data, wherever it is stored."""
    kind, serial = _parse_entry_path(path)
    is_requested = (col("kind") == kind) & (col("serial") == serial)
    if _snapshot_catalog_entries(storage).where(is_requested).isEmpty():
        raise NotFoundError(f"no catalog entry for {path!r}")
    return _delete_entries(storage, is_requested)


def delete_folders(storage: Storage, paths: Sequence[str] | DataFrame) -> DataFrame:
    """Delete the folders ``inputs/<serial>`` and ``results/<serial>`` and their catalog entries, if any.

    ``paths`` may also be a DataFrame with a ``path`` column. Paths of any other form are rejected before
    anything changes. The result has the ``outcome`` and the sizes for every folder and entry; a requested
    entry without a folder is reported as ``not_found`` and is not deleted.
    """
    requested = _parse_entry_paths(storage.spark, paths).withColumn(
        "is_named", lit(True)
    )
    entries = _snapshot_catalog_entries(storage)
    folders = save(get_folder_sizes(storage)).frame
    to_delete = folders.join(requested, list(ENTRY_KEY), "left_semi").join(
        entries, list(ENTRY_KEY), "left"
    )
    _delete_with_tombstones(storage, to_delete)

    statuses = _add_deletion_status(entries, _snapshot_catalog_entries(storage)).select(
        *ENTRY_KEY, "is_detached", "is_listed"
    )
    remaining = get_folder_sizes(storage).withColumnRenamed("n_bytes", "bytes_left")
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (requested, folders, statuses, remaining),
    )
    summary = combined.groupBy(*ENTRY_KEY).agg(
        *(F.max(name).alias(name) for name in combined.drop(*ENTRY_KEY).columns)
    )
    return summary.where("n_bytes IS NOT NULL OR is_listed IS NOT NULL").selectExpr(
        *ENTRY_KEY,
        "CASE WHEN NOT is_listed THEN 'deleted' WHEN is_named THEN if(n_bytes IS NULL, 'not_found', 'deleted') "
        "WHEN is_detached THEN 'detached' ELSE 'kept' END AS outcome",
        "if(is_named, coalesce(n_bytes, 0), 0) AS bytes_deleted",
        "coalesce(bytes_left, 0) AS bytes_left",
        "coalesce(is_listed, false) AS in_catalog",
    )


def get_folder_sizes(storage: Storage) -> DataFrame:
    """Return the ``kind``, ``serial`` and ``n_bytes`` of every dataset and result stored in a folder."""
    inputs = storage.dataset_folders().selectExpr(
        f"'{INPUT.name}' AS kind", "dataset_serial AS serial", "n_bytes"
    )
    return inputs.unionByName(
        storage.results.listing().withColumn("kind", lit(RESULT.name))
    )


def _parse_entry_path(path: str) -> tuple[str, str]:
    folder, _, serial = path.partition("/")
    if folder not in KIND_BY_FOLDER:
        raise StorageError(
            f"{path!r} is not a dataset or result inside the storage root"
        )
    return KIND_BY_FOLDER[folder].name, validate_serial(serial)


def _parse_entry_paths(
    spark: SparkSession, paths: Sequence[str] | DataFrame
) -> DataFrame:
    if not isinstance(paths, DataFrame):
        return literal_table(
            spark, "kind string, serial string", map(_parse_entry_path, paths)
        )
    pattern = rf"\A({INPUT.name}|{RESULT.name})s/({SAFE_SERIAL_PATTERN})\z"
    key_columns = [
        regexp_extract("path", pattern, group).alias(name)
        for group, name in enumerate(ENTRY_KEY, start=1)
    ]
    parsed = save(
        paths.fillna("").select("path", *key_columns),
        refused=expr("min(if(serial = '', path, NULL))"),
    )
    if (path := parsed.measures["refused"]) is not None:
        raise StorageError(
            f"{path!r} is not a dataset or result inside the storage root"
        )
    return parsed.frame.drop("path")


def _snapshot_catalog_entries(storage: Storage) -> DataFrame:
    """Return a snapshot of both catalogs. ``input_id`` is the ID of a result's input dataset."""

    def read_catalog(kind: EntryKind, input_id_expr: str) -> DataFrame:
        key_exprs = (
            f"'{kind.name}' AS kind",
            f"{kind.serial_column} AS serial",
            f"{kind.id_column} AS entry_id",
        )
        return storage.read(kind.catalog).selectExpr(
            *key_exprs, "exp_date", f"{input_id_expr} AS input_id"
        )

    return read_catalog(INPUT, "NULL").unionByName(read_catalog(RESULT, "dataset_id"))


def _add_deletion_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add the flags ``is_listed`` (still in the catalog) and ``is_detached`` (input reference cleared)."""
    remaining = after.selectExpr(
        "kind", "entry_id", "true AS remains", "input_id IS NULL AS lacks_input"
    )
    status_exprs = (
        "remains <=> true AS is_listed",
        "input_id IS NOT NULL AND lacks_input AS is_detached",
    )
    return before.join(remaining, ["kind", "entry_id"], "left").selectExpr(
        *before.columns, *status_exprs
    )


def _delete_entries(storage: Storage, condition: Column) -> DataFrame:
    entries = _snapshot_catalog_entries(storage)
    counts_before = _count_stored_rows(storage).withColumnRenamed(
        "count", "rows_before"
    )
    _delete_with_tombstones(storage, entries.where(condition))
    counts = counts_before.join(_count_stored_rows(storage), list(ENTRY_KEY), "left")
    return (
        _add_deletion_status(entries, _snapshot_catalog_entries(storage))
        .join(counts, list(ENTRY_KEY), "left")
        .selectExpr(
            "kind",
            "entry_id",
            "CASE WHEN NOT is_listed THEN 'deleted' WHEN is_detached THEN 'detached' ELSE 'kept' END AS outcome",
            "if(is_listed, 0, coalesce(rows_before, 0)) AS rows_deleted",
            "coalesce(count, 0) AS rows_left",
        )
    )


def _count_stored_rows(storage: Storage) -> DataFrame:
    """Count the currently readable lines per dataset and files per result."""
    lines = [
        storage.lines(table, in_order=False).select(lit(INPUT.name), "dataset_serial")
        for table in LINE_TABLES
    ]
    table_results = storage.results.without_report(
        storage.read("result_files"), "result_serial"
    ).select("result_serial")
    results = table_results.union(storage.results.listing().select("serial")).select(
        lit(RESULT.name), "*"
    )
    return (
        reduce(DataFrame.union, [*lines, results])
        .toDF(*ENTRY_KEY)
        .groupBy(*ENTRY_KEY)
        .count()
    )


def _delete_with_tombstones(storage: Storage, to_delete: DataFrame) -> None:
    """Write new tombstones, then apply all recorded ones, so a rerun completes an interrupted run's deletes."""
    if (new_tombstones := save(to_delete.select(*ENTRY_KEY, "entry_id"))).n_rows:
        storage.deletions.append(new_tombstones.frame)
    tombstones = save(storage.deletions.read())
    tombstones_by_kind = {
        kind: tombstones.where(f"kind = '{kind.name}'").select(
            f"serial AS {kind.serial_column}", f"entry_id AS {kind.id_column}"
        )
        for kind in (INPUT, RESULT)
    }

    def split_by_tombstones(
        table: str, kind: EntryKind, *join_keys: str
    ) -> Iterator[DataFrame]:
        df = storage.input_table(table).read()
        return (
            join_lookup(
                df,
                tombstones_by_kind[kind],
                join_keys,
                how=how,
                spread_by=df.columns[:1],
            )
            for how in ("semi", "anti")
        )

    for kind in (INPUT, RESULT):
        for table in kind.data_tables:
            deleted_rows, retained_rows = split_by_tombstones(
                table, kind, kind.serial_column
            )
            if not deleted_rows.isEmpty():
                storage.input_table(table).replace(retained_rows)

    deleted_inputs, retained_inputs = split_by_tombstones(
        INPUT.catalog, INPUT, INPUT.serial_column, INPUT.id_column
    )
    _, retained_results = split_by_tombstones(
        RESULT.catalog, RESULT, RESULT.serial_column, RESULT.id_column
    )
    deleted_input_ids = save(deleted_inputs.selectExpr("dataset_id", "true AS is_lost"))
    flagged_results = join_lookup(
        retained_results,
        deleted_input_ids,
        ["dataset_id"],
        how="left",
        spread_by=["result_id"],
    )
    updated_results = flagged_results.withColumn(
        "dataset_id", expr("if(is_lost, NULL, dataset_id)")
    )
    storage.input_table(RESULT.catalog).replace(updated_results)
    storage.input_table(INPUT.catalog).replace(retained_inputs)


def storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored datasets and results against the catalog and the expected file layout."""
    return audit(Storage(spark, data_dir))


def purge_expired_datasets(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Delete expired entries from scratch copies of the tables, keeping unexpired results of deleted inputs."""
    return purge_expired(Storage.scratch(spark, data_dir), run_date)
