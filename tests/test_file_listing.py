"""Tests that large folders are listed completely without holding the full listing in a single process."""

import pytest
from pyspark.sql import DataFrameReader

from freightflow.sources import files
from tests.helpers import rows, write_dataset

SERIALS = ["x é+%20", "a*[b]{c}", "_day=1", "plain", "other"]


@pytest.fixture
def expected(tmp_path, monkeypatch):
    """Create a folder with more entries than the listing batch size and return its expected listing."""
    monkeypatch.setattr(files, "LISTED_AT_ONCE", 2, raising=False)
    for serial in [*SERIALS, "_staging"]:
        write_dataset(
            tmp_path,
            serial,
            {
                "regions": ["aa"],
                "_hidden": ["x"],
                ".hidden": [],
                "new._COPYING_": ["x"],
            },
        )
        write_dataset(tmp_path, f"{serial}/locations", {"part-0": []})
    (tmp_path / "inputs" / "loose").write_text("x")
    contents = [(["regions"], 3), (["locations", "part-0"], 0)]
    return sorted(
        [
            (["loose"], 1),
            *(
                ([serial, *parts], size)
                for serial in SERIALS
                for parts, size in contents
            ),
        ]
    )


@pytest.fixture
def files_per_scan(monkeypatch):
    file_counts = []
    original_load = DataFrameReader.load

    def load_and_count_files(*args, **kwargs):
        df = original_load(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_and_count_files)
    return file_counts


def test_large_mounted_folder_is_listed_eagerly_on_executors(
    spark, tmp_path, expected, files_per_scan
):
    listing = files.file_table(spark, f"{tmp_path}/inputs")
    write_dataset(tmp_path, "later", {"regions": ["aa"]})
    assert rows(listing) == expected
    assert files_per_scan == []


def test_large_remote_folder_is_listed_in_batches(
    spark, tmp_path, expected, files_per_scan
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listing.link./root", tmp_path.as_uri()
    )
    assert rows(files.file_table(spark, "viewfs://listing/root/inputs")) == expected
    assert max(files_per_scan) <= 4
    (tmp_path / "empty").mkdir()
    assert rows(files.file_table(spark, "viewfs://listing/root/empty")) == []
