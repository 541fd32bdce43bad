"""Tests that report files are identical on mounted disks and other file systems, using synthetic edge cases."""

from hashlib import sha256

import pytest
from pyspark.sql import DataFrameWriter

from freightflow.sources.reports import ReportFolder
from freightflow.sources.tables import literal_table
from tests.helpers import rows

LINES = [
    ("plain", 2, b"second"),
    ("plain", 1, "first é\r".encode()),
    ("twice", 1, b"again"),
    ("twice", 1, b"again"),
    ("blank", 1, None),
    ("malformed", 1, b"\xff\xc3"),
    ("../outside", 1, b"unsafe"),
    ("", 1, b"empty"),
    (None, 1, b"unnamed"),
]
EXPECTED_CONTENTS = {
    "plain": "first é\r\nsecond\n".encode(),
    "twice": b"again\nagain\n",
    "blank": b"\n",
    "malformed": b"\xff\xc3\n",
    sha256(b"../outside").hexdigest()[:40]: b"unsafe\n",
    sha256(b"").hexdigest()[:40]: b"empty\n",
    "__HIVE_DEFAULT_PARTITION__": b"unnamed\n",
}


def store(spark, path, records=LINES):
    lines_df = literal_table(spark, "name string, line_no bigint, line binary", records)
    reports = ReportFolder(spark, str(path), lambda visible: visible)
    reports.write(
        lines_df.selectExpr("name", "line_no", "string(line) AS line"), "name"
    )
    return reports


def assert_all_stored(path):
    part_files = list(path.glob("_runs/*/serial=*/part-*"))
    assert sorted(
        (file.parent.name.removeprefix("serial="), file.read_bytes())
        for file in part_files
    ) == sorted(EXPECTED_CONTENTS.items())
    assert {
        (file.parent.stat().st_mode & 0o777, file.stat().st_mode & 0o777)
        for file in part_files
    } == {(0o755, 0o644)}


def test_tasks_write_reports_directly_to_mounted_disk(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "text")
    reports = store(spark, tmp_path / "x é+%20")
    assert_all_stored(tmp_path / "x é+%20")
    assert rows(reports.read("plain"), "line_no", "line") == [
        (1, "first é\r"),
        (2, "second"),
    ]


def test_non_local_file_system_produces_identical_files(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.reports.link./root", tmp_path.as_uri()
    )
    store(spark, "viewfs://reports/root/summaries")
    assert_all_stored(tmp_path / "summaries")


def test_duplicate_task_attempts_write_one_file_per_report(
    spark, tmp_path, monkeypatch
):
    df_class = type(spark.range(0))
    original_foreach = df_class.foreach
    monkeypatch.setattr(
        df_class, "foreach", lambda df, write: original_foreach(df.union(df), write)
    )
    store(spark, tmp_path)
    assert_all_stored(tmp_path)
    assert list(tmp_path.glob("_runs/*/serial=*/.*")) == []


def test_failed_file_write_publishes_no_reports(spark, tmp_path, monkeypatch):
    df_class = type(spark.range(0))
    original_foreach = df_class.foreach

    def foreach_with_path_conflict(df, write):
        (staging_dir,) = tmp_path.iterdir()
        (staging_dir / "serial=plain").write_text("a file where a folder should be")
        original_foreach(df, write)

    monkeypatch.setattr(df_class, "foreach", foreach_with_path_conflict)
    with pytest.raises(Exception, match="FileExistsError"):
        store(spark, tmp_path)
    assert not (tmp_path / "_runs").exists()


def test_empty_input_writes_no_files(spark, tmp_path):
    store(spark, tmp_path, [])
    assert list(tmp_path.iterdir()) == []
