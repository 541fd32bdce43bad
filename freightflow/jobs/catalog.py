"""The catalog of datasets and results: serial allocation, expiry and registration."""

from datetime import date, timedelta
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, floor, lit

from freightflow.errors import NotFoundError, StorageError
from freightflow.functions.draws import letter
from freightflow.operators.ordering import with_rank
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.tables import LINE_TABLES

SERIAL_LENGTH = 5
RETENTION_PERIOD = timedelta(days=5)

# Default date for expiry checks in the entry points that read from a data directory.
DEFAULT_RUN_DATE = date(2024, 4, 1)

N_SERIALS = len(ascii_lowercase) ** SERIAL_LENGTH
# Coprime with N_SERIALS, so stepping by it visits every serial exactly once, in non-sequential order.
SERIAL_STRIDE = 7_343_095


def is_unexpired(run_date: date) -> Column:
    """Return whether a catalog entry is still valid on ``run_date``. ``exp_date`` is inclusive."""
    return col("exp_date") >= lit(run_date)


def generate_unused_serials(n: int, *used_serials: DataFrame) -> DataFrame:
    """Generate ``n`` distinct serials absent from the given single-column tables, each with a 1-based ``position``."""
    used = save(reduce(DataFrame.union, used_serials).toDF("serial").distinct())
    number = (col("id") + 1) * SERIAL_STRIDE % N_SERIALS
    base = len(ascii_lowercase)
    serial = concat(
        *(
            letter(floor(number / base**exponent) % base)
            for exponent in range(SERIAL_LENGTH)
        )
    )
    candidates = used.frame.sparkSession.range(
        min(n + used.n_rows, N_SERIALS)
    ).withColumn("serial", serial)
    unused = save(candidates.join(used.for_join, "serial", "left_anti"))
    if unused.n_rows < n:
        raise StorageError(
            f"{n} serials are needed, but only {unused.n_rows} are unused"
        )
    return (
        with_rank(unused, order=["id"], name="position")
        .where(col("position") <= n)
        .drop("id")
    )


def new_dataset_serial(storage: Storage) -> str:
    """Return a serial not used by any catalog entry, dataset directory or stored line, including deleted ones."""
    tables = [
        storage.dataset_folders(),
        *map(storage.read, ("input_datasets", *LINE_TABLES)),
    ]
    used_serials = (table.select("dataset_serial") for table in tables)
    return generate_unused_serials(
        1, storage.deletions.read().select("serial"), *used_serials
    ).first()["serial"]


def new_result_serials(storage: Storage, n: int) -> DataFrame:
    """Return ``position`` and ``result_serial`` for ``n`` serials never used by a catalog entry or stored result."""
    tables = [
        storage.read(name).select("result_serial")
        for name in ("result_datasets", "result_files")
    ]
    stored_and_deleted = (
        table.select("serial")
        for table in (storage.results.listing(), storage.deletions.read())
    )
    return generate_unused_serials(n, *stored_and_deleted, *tables).withColumnRenamed(
        "serial", "result_serial"
    )


def get_account_id(storage: Storage, username: str) -> int:
    """Look up an account id by exact username."""
    return _find_id(storage.read("accounts"), "account_id", "username", username)


def get_dataset_id(storage: Storage, serial: str) -> int:
    """Look up a dataset's catalog id by its serial."""
    return _find_id(
        storage.read("input_datasets"), "dataset_id", "dataset_serial", serial
    )


def register_datasets(storage: Storage, datasets: DataFrame, run_date: date) -> None:
    """Register stored datasets, given a 1-based ``position``, ``account_id`` and ``dataset_serial``."""
    _register(storage, "input_datasets", "dataset_id", datasets, run_date)


def register_results(
    storage: Storage, results: DataFrame, signature: str, run_date: date
) -> None:
    """Register one job's stored results, given a 1-based ``position``, ``dataset_id`` and ``result_serial``."""
    entries = results.withColumns({"signature": lit(signature), "tags": array()})
    _register(storage, "result_datasets", "result_id", entries, run_date)


def _register(
    storage: Storage, table: str, id_column: str, entries: DataFrame, run_date: date
) -> None:
    catalog = storage.input_table(table)
    max_id = catalog.read().agg(F.max(id_column)).first()[0] or 0
    date_columns = {
        "publish_date": lit(run_date),
        "exp_date": lit(run_date + RETENTION_PERIOD),
    }
    catalog.append(
        entries.withColumns({id_column: col("position") + max_id, **date_columns})
    )


def _find_id(table: DataFrame, id_column: str, key_column: str, key: str) -> int:
    entry_id = table.where(col(key_column) == key).agg(F.min(id_column)).first()[0]
    if entry_id is None:
        raise NotFoundError(f"no entry with the {key_column} {key!r}")
    return entry_id
