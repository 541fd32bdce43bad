"""Tests that whole-file reads of small files return the same lines as Spark's text reader."""

import gzip

import pytest

from freightflow.session import setting
from freightflow.sources import files
from freightflow.sources.text import read_lines, with_line_numbers
from tests.helpers import rows

UTF8_BOM = b"\xef\xbb\xbf"
# Synthetic edge cases: misplaced byte order marks, mixed line endings and invalid UTF-8.
CONTENTS = [
    b"",
    b"\n",
    UTF8_BOM,
    UTF8_BOM + b"\n",
    2 * UTF8_BOM + b"a\n" + UTF8_BOM,
    b"a\r\n\rb\n\r\r\nc\r",
    b"\xe9\x85\n\xff\x00\xc3",
]


def assert_matches_text_reader(spark, input_dir):
    expected_df = spark.read.text(str(input_dir)).selectExpr(
        "_metadata.file_path", "hex(value)"
    )
    actual_df = read_lines(spark, f"{input_dir}/*")
    assert rows(actual_df.selectExpr("path", "hex(line)")) == rows(expected_df)
    assert actual_df.select("line_id").distinct().count() == expected_df.count()
    return actual_df


def test_small_files_bypass_text_reader_and_preserve_bytes(spark, tmp_path, capsys):
    for i, content in enumerate([*CONTENTS, "é \x85 \n ".encode()]):
        (tmp_path / f"part-{i}").write_bytes(content)
    assert_matches_text_reader(spark, tmp_path).explain()
    assert "FileScan text" not in capsys.readouterr().out


@pytest.mark.parametrize("listed_at_once", [1, 100])
def test_reads_mix_of_small_large_and_compressed_files(
    spark, tmp_path, monkeypatch, listed_at_once
):
    monkeypatch.setattr(files, "LISTED_AT_ONCE", listed_at_once)
    lines = [f"line {i}" for i in range(200)]
    (tmp_path / "a").write_text("first\nsecond")
    (tmp_path / "b *[x]+%20").write_text("\n".join(lines))
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"last\n"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        numbered_df = with_line_numbers(assert_matches_text_reader(spark, tmp_path), [])
    assert rows(numbered_df, "line_no", "line") == list(
        enumerate(["first", "second", *lines, "last"], start=1)
    )
    assert numbered_df.select("split").distinct().count() > 2
