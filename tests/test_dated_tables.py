"""Tests for date-partitioned tables, which are stored as plain Parquet and read the latest partition for each day."""

from datetime import date

import pytest

from freightflow.errors import StorageError
from freightflow.sources.dated import DatePartitionedTable
from freightflow.sources.tables import literal_table
from tests.helpers import rows

SCHEMA = "booked date, weight bigint"
ONE, TWO, THREE = (date(1970, 1, 1 + day) for day in (1, 2, 3))


def test_resolves_current_rows_from_partitions_without_manifest(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, "booked")
    table.replace_days(
        {1, 2, 3},
        literal_table(spark, SCHEMA, [(ONE, 1), (TWO, 2), (THREE, 3)]),
        batch=7,
    )
    table.replace_days({1, 2}, literal_table(spark, SCHEMA, [(ONE, 4)]), batch=5)

    raw_df = spark.read.parquet(str(tmp_path))
    assert rows(raw_df, "_batch", "_day", "weight") == [
        (5, 1, 4),
        (7, 1, 1),
        (7, 2, 2),
        (7, 3, 3),
    ]
    assert not list(tmp_path.rglob("*.json"))
    assert rows(table.read()) == [(ONE, 4), (THREE, 3)]
    assert rows(table.read(lambda day: day.isin(2, 3))) == [(THREE, 3)]
    assert table.batches() == [5, 7]
    assert table.superseded() == [
        f"{tmp_path}/_step=0/_batch=7/_day={day}" for day in (1, 2)
    ]


def test_versioned_table_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / f"{0:019d}").mkdir()
    with pytest.raises(StorageError):
        DatePartitionedTable(spark, str(tmp_path), SCHEMA, "booked").read()
