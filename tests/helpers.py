"""Helpers for building small test tables and comparing results."""

import inspect
import pkgutil
import shutil
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from importlib import import_module
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import freightflow
from freightflow.operators.ordering import SINGLE_BLOCK_ROWS_KEY
from freightflow.sources import files
from freightflow.sql_statements import with_shared_ctes

_ID = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_TIME = pa.timestamp("us")
_PACKAGE = pa.struct({"x": _ID, "y": _ID, "z": _ID, "weight": _ID})
ARROW_TYPES = {
    "shipments": {
        "shipment_id": _ID,
        "origin": _TEXT,
        "destination": _TEXT,
        "duration": _ID,
        "requirements": pa.list_(_TEXT),
        "packages": pa.list_(_PACKAGE),
        "booked_at": _TIME,
    },
    "locations": {"seq": _ID, "location_code": _TEXT, "region_code": _TEXT},
    "regions": {"region_code": _TEXT},
    "location_updates": {
        "update_id": _ID,
        "location_code": _TEXT,
        "region_code": _TEXT,
        "changed_at": _TIME,
    },
    "order_lines": {
        "line_id": _ID,
        "dataset_serial": _TEXT,
        "shard": pa.int32(),
        "line": _TEXT,
    },
    "location_lines": {"line_id": _ID, "dataset_serial": _TEXT, "line": _TEXT},
    "region_lines": {"line_id": _ID, "dataset_serial": _TEXT, "line": _TEXT},
    "accounts": {"account_id": _ID, "username": _TEXT, "date_joined": _TIME},
    "input_datasets": {
        "dataset_id": _ID,
        "account_id": _ID,
        "dataset_serial": _TEXT,
        "publish_date": _DATE,
        "exp_date": _DATE,
    },
    "result_datasets": {
        "result_id": _ID,
        "dataset_id": _ID,
        "result_serial": _TEXT,
        "publish_date": _DATE,
        "exp_date": _DATE,
        "signature": _TEXT,
        "tags": pa.list_(_TEXT),
    },
    "result_files": {"result_serial": _TEXT, "body": _TEXT},
    "roads": {
        "road_id": _ID,
        "region_a": _TEXT,
        "region_b": _TEXT,
        "km": _ID,
        "hours": _ID,
    },
}

NOON = datetime(2024, 2, 5, 12)

# Force small tables through the code paths meant for large ones: salted shuffles and block-wise ranking.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SINGLE_BLOCK_ROWS_KEY: "0",
}


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def parametrize_query(query, *fixture_names: str):
    """Parametrize a test over data directory fixtures, providing the query's ``result`` and its ``data_dir``.

    The edge-case and sparse tables run with ``LARGE_DATA_CONFIG``, so that the large-data plans are tested too.
    """
    return pytest.mark.parametrize(
        ("query", "folder"),
        [(query, name) for name in fixture_names],
        ids=fixture_names,
    )


def write_tables(data_dir: Path, **table_rows) -> str:
    """Write every input table as Parquet from the given tuples. Unspecified tables are empty."""
    for name, column_types in ARROW_TYPES.items():
        records = [
            dict(zip(column_types, row, strict=True))
            for row in table_rows.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_shipment(
    shipment_id, origin, destination, weight=1, *, at=NOON, duration=2, requirements=()
):
    """Build a shipment row with a single package."""
    return (
        shipment_id,
        origin,
        destination,
        duration,
        list(requirements),
        [(1, 1, 1, weight)],
        at,
    )


def make_shipments(*legs):
    """Build shipment rows with sequential ids from ``(origin, destination)`` or ``(origin, destination, weight)``."""
    return [make_shipment(shipment_id, *leg) for shipment_id, leg in enumerate(legs)]


def make_locations(**regions):
    """Build location rows from ``code=region`` keyword arguments."""
    return [(seq, code, region) for seq, (code, region) in enumerate(regions.items())]


def write_dataset(root: Path, serial: str, lines_by_file: dict[str, list[str]]) -> None:
    """Write a dataset's text files to ``<root>/inputs/<serial>``."""
    dataset_dir = root / "inputs" / serial
    dataset_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (dataset_dir / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )


def edit_distance(source, target) -> int:
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def sort_nulls_last(records):
    """Return the records as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, records), key=lambda row: [(value is None, value) for value in row]
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_nulls_last((df.select(*columns) if columns else df).collect())


def run_in_duckdb(data_dir: str, statement: str) -> QueryResult:
    """Run a SQL statement in an in-process DuckDB database, with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ARROW_TYPES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        cursor = connection.execute(statement)
        return QueryResult(
            [column[0] for column in cursor.description],
            sort_nulls_last(cursor.fetchall()),
        )


def select(data_dir: str, sql: str):
    """Return the sorted rows of a DuckDB query, which may reference the library's shared CTEs."""
    return run_in_duckdb(data_dir, with_shared_ctes(sql)).rows


def expected_sql_result(data_dir: str, statement: str):
    """Return the columns and sorted rows of a complete SQL statement. Floats compare with a relative tolerance."""
    columns, expected_rows = run_in_duckdb(data_dir, statement)
    return columns, [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected_rows
    ]


def assert_same_result(df, data_dir: str, statement: str) -> None:
    assert (df.columns, rows(df)) == expected_sql_result(data_dir, statement)


@cache
def entry_points() -> dict:
    """Return the library's public query functions that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module in pkgutil.walk_packages(freightflow.__path__, "freightflow."):
        if module.name.split(".")[1] in (
            "plans",
            "jobs",
            "streaming",
            "graph",
            "dispatch",
            "models",
        ):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_query_signature
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_publishing(target_part: str, last_act=lambda staging_path: None):
    """Inject a crash at the first publish to a path containing ``target_part``, and assert that the block raises."""
    original_publish = files.publish

    def publish_or_crash(spark, staging_path, target_path):
        if target_part in target_path:
            last_act(Path(staging_path))
            raise SimulatedCrash(f"stopped before {target_path}")
        original_publish(spark, staging_path, target_path)

    with patch.object(files, "publish", publish_or_crash), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


def killed_before_publishing(target_part: str):
    """Like ``stopped_before_publishing``, but leave orphaned staging files, plus a copy as committed task output."""

    def create_orphaned_files(staging_path: Path) -> None:
        for orphan_dir in (
            f"{staging_path.name}-killed",
            "_temporary/0/task_202404010000_0001_m_000000",
        ):
            shutil.copytree(staging_path, staging_path.parent / orphan_dir)

    return stopped_before_publishing(target_part, create_orphaned_files)
