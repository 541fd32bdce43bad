"""Tests that stored table writes are atomic, are idempotent per version and never modify published data."""

from functools import partial

import pytest

from freightflow.errors import StorageError
from freightflow.sources import stored
from freightflow.sources.stored import KeyedTable, StoredTable
from freightflow.sources.tables import literal_table
from tests.helpers import rows, stopped_before_publishing

SCHEMA = "key string, n bigint"


@pytest.fixture
def frame(spark):
    return partial(literal_table, spark, SCHEMA)


def test_append_extends_latest_full_snapshot(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, initial=frame([("given", 0)]))
    table.append(frame([("a", 1)]))
    previous_df = table.read()
    table.replace(frame([("b", 2)]))
    table.append(frame([("c", 3)]))
    assert rows(table.read()) == [("b", 2), ("c", 3)]
    assert rows(previous_df) == rows(table.read(as_of=0)) == [("a", 1), ("given", 0)]
    assert len(table.superseded()) == 1
    with pytest.raises(StorageError):
        table.read(as_of=7)


def test_append_ignores_duplicate_version_and_rejects_older_version(
    spark, frame, tmp_path
):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.append(frame([("a", 1)]), version=5)
    table.append(frame([("again", 1)]), version=5)
    with pytest.raises(StorageError):
        table.append(frame([("older", 1)]), version=4)
    assert rows(table.read()) == [("a", 1)]


def test_interrupted_write_leaves_no_rows_or_files(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    with stopped_before_publishing(str(tmp_path)):
        table.replace(frame([("a", 1)]))
    assert rows(table.read()) == [] and list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("between_rewrites", "at_share", "n_superseded"),
    [(1, 0, 2), (1, 100, 0), (16, 0, 0)],
)
def test_upsert_replaces_all_rows_for_key(
    spark, frame, tmp_path, monkeypatch, between_rewrites, at_share, n_superseded
):
    monkeypatch.setattr(stored, "UPSERTS_BETWEEN_REWRITES", between_rewrites)
    monkeypatch.setattr(stored, "REWRITE_AT_SHARE", at_share)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(frame([("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)]))
    table.upsert(frame([("a", 6)]))
    table.upsert(frame([(None, 7)]), keys=frame([("b", 0)]))
    table.add_up(frame([("a", 10), ("d", 1)]), ["n"], version=3)
    assert rows(table.read()) == [("a", 16), ("c", 4), ("d", 1), (None, 7)]
    assert len(table.superseded()) == n_superseded
