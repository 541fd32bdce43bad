"""Result storage for short, single-file text reports and tables of any size.

::

    <path>/_runs/<id>/serial=<serial>/part-*   reports written by one job run
    <path>/_runs/<id>/_index/                  Parquet index of their serials and sizes
    <path>/<serial>/part-*                     an externally written text result
    <path>/<serial>/table/                     a table result

Each run is written to its own staging folder and published with a single rename, so the write is
atomic even if the job is killed. The indexes let jobs avoid listing the report files.
"""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
)

from freightflow.errors import NotFoundError
from freightflow.session import repartition_across_cores
from freightflow.sources import files
from freightflow.sources.datasets import validate_serial, folder_name
from freightflow.sources.scratch import save
from freightflow.sources.stored import Filter
from freightflow.sources.tables import literal_table
from freightflow.sources.text import read_lines, with_line_numbers

PARTITION_PREFIX = "serial="
_INDEX_SCHEMA = "serial string, n_bytes bigint, folder string"
# Staging folders have no readers, so files can safely be moved at task commit instead of job commit.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# The partition value that Spark writes for null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ReportFolder:
    """The results stored under ``path``, filtered on ``serial`` by ``visible``."""

    def __init__(self, spark: SparkSession, path: str, visible: Filter):
        self.spark = spark
        self.path = path
        self.visible = visible

    def listing(self) -> DataFrame:
        """Return the ``serial`` and size (``n_bytes``) of every stored result, including empty ones."""
        unindexed_df = files.file_table(self.spark, self.path).where("size(names) > 1")
        files_df = unindexed_df.select(
            regexp_replace(col("names")[0], f"^{PARTITION_PREFIX}", "").alias("serial"),
            "n_bytes",
        )
        sizes_df = files_df.groupBy("serial").agg(F.sum("n_bytes").alias("n_bytes"))
        return self.visible(self._indexes().drop("folder").unionByName(sizes_df))

    def locate(self, serial: str) -> str | None:
        """Return a result's folder, or None if not found, without listing other result folders."""
        serial_df = literal_table(
            self.spark, "serial string", [(validate_serial(serial),)]
        )
        if self.visible(serial_df).isEmpty():
            return None
        for folder in (
            f"{self.path}/{serial}",
            f"{self.path}/{PARTITION_PREFIX}{serial}",
        ):
            if files.exists(self.spark, folder):
                return folder
        entry = self._indexes().where(col("serial") == serial).first()
        return entry and f"{self.path}/{entry['folder']}"

    def without_report(self, df: DataFrame, serial_col: str) -> DataFrame:
        """Return the rows whose ``serial_col`` value has no stored result yet."""
        existing_df = self.listing()
        return df.join(
            existing_df,
            folder_name(df[serial_col]) == existing_df["serial"],
            "left_anti",
        )

    def write(self, lines_df: DataFrame, serial_col: str) -> None:
        """Write each serial's ``line`` values to one file, ordered by ``line_no``. Existing reports are skipped."""
        reports_df = lines_df.groupBy(folder_name(col(serial_col)).alias("serial")).agg(
            _concat_lines("line_no", "\n").alias("text")
        )
        new_reports = save(self.without_report(reports_df, "serial"))
        run_path = f"_runs/{uuid4().hex}"
        if not new_reports.n_rows:
            return
        index_exprs = (
            "serial",
            "octet_length(text) + 1L AS n_bytes",
            f"concat('{run_path}/{PARTITION_PREFIX}', serial) AS folder",
        )
        with files.staging_folder(self.spark, self.path) as staging:
            repartitioned_df = repartition_across_cores(new_reports.frame, "serial")
            if local_path := files.mounted_path(self.spark, staging):
                _write_mounted(repartitioned_df, local_path)
            else:
                repartitioned_df.write.options(**_WRITE_OPTIONS).mode(
                    "append"
                ).partitionBy("serial").text(staging)
            new_reports.frame.selectExpr(*index_exprs).write.parquet(
                f"{staging}/_index"
            )
            files.make_folder(self.spark, f"{self.path}/_runs")
            files.publish(self.spark, staging, f"{self.path}/{run_path}")

    def read(self, serial: str | None = None) -> DataFrame:
        """Read one result, or all text results, as ``serial``, ``line_no`` and ``line``. Lines split on LF only.

        If ``serial`` identifies a table result, each row is returned as a JSON line.
        """
        if serial is None:
            lines_df = self._all_text(lineSep="\n")
        elif self.has_table(serial):
            position_exprs = (
                "_metadata.file_path AS path",
                "0L AS split",
                "_metadata.row_index AS line_id",
            )
            lines_df = self.read_table(serial).selectExpr(
                *position_exprs, "to_json(struct(*)) AS line", f"'{serial}' AS serial"
            )
        else:
            lines_df = self._text(self._require(serial), lineSep="\n")
        return self.visible(
            with_line_numbers(lines_df, ["serial"]).select("serial", "line_no", "line")
        )

    def bodies(self, serials_df: DataFrame) -> DataFrame:
        """Return the full text (``body``) of each short text result in ``serials_df``. Empty results are omitted."""
        parts_df = self.visible(
            self._all_text(wholetext=True).join(serials_df, "serial", "left_semi")
        )
        return parts_df.groupBy("serial").agg(_concat_lines("path", "").alias("body"))

    def write_table(self, df: DataFrame, serial: str) -> None:
        """Write a result of any size and schema as Parquet, failing if the serial is in use."""
        with files.staging_folder(self.spark, self.path) as staging:
            df.write.parquet(f"{staging}/table")
            files.publish(
                self.spark, staging, self.locate(serial) or f"{self.path}/{serial}"
            )

    def has_table(self, serial: str) -> bool:
        """Return whether the result was written by ``write_table``."""
        folder = self.locate(serial)
        return folder is not None and files.exists(self.spark, f"{folder}/table")

    def read_table(self, serial: str) -> DataFrame:
        """Read a result written by ``write_table``."""
        return self.spark.read.parquet(f"{self._require(serial)}/table")

    def _require(self, serial: str) -> str:
        if (folder := self.locate(serial)) is None:
            raise NotFoundError(f"no result {serial!r}")
        return folder

    def _indexes(self) -> DataFrame:
        if not files.matching(self.spark, f"{self.path}/_runs/*"):
            return literal_table(self.spark, _INDEX_SCHEMA)
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.path}/_runs/*/_index/*.parquet"
        )

    def _all_text(self, **options: str | bool) -> DataFrame:
        return self._text(self.path, **options).unionByName(
            self._text(f"{self.path}/_runs/*", **options)
        )

    def _text(self, folder_glob: str, **options: str | bool) -> DataFrame:
        lines_df = read_lines(
            self.spark,
            folder_glob,
            skipped=".parquet",
            pathGlobFilter="part-*",
            **options,
        )
        return lines_df.withColumn(
            "serial",
            regexp_extract("path", rf"/(?:{PARTITION_PREFIX})?([^/]+)/[^/]+\z", 1),
        )


def _write_mounted(reports_df: DataFrame, staging: Path) -> None:
    """Write each report's ``text`` to a mounted disk from the executors, using Spark's partition layout.

    Without Hadoop's native library, Spark's writer spawns three ``chmod`` processes per report on such a disk.
    """
    permissions = staging.stat().st_mode & 0o777

    def write_file(report: Row) -> None:
        folder = staging / f"{PARTITION_PREFIX}{report.serial or _NULL_PARTITION}"
        folder.mkdir(exist_ok=True)
        folder.chmod(permissions)
        # Write to a hidden temp file and rename it, so a task retry cannot leave a truncated report.
        temp_file = folder / f".{uuid4().hex}"
        temp_file.write_bytes(report.text + b"\n")
        temp_file.chmod(permissions & 0o666)
        temp_file.replace(folder / "part-00000.txt")

    reports_df.selectExpr("serial", "binary(text) AS text").foreach(write_file)


def _concat_lines(order_col: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, "line")))["line"], separator
    )


def split_report_lines(result_files_df: DataFrame) -> DataFrame:
    """Split report bodies into numbered lines, ignoring one trailing LF and preserving blank lines."""
    text = expr(r"if(endswith(body, '\n'), left(body, length(body) - 1), body)")
    lines_df = result_files_df.where("body <> ''").select(
        "result_serial", posexplode(split(text, "\n"))
    )
    return lines_df.selectExpr("result_serial", "pos + 1L AS line_no", "col AS line")
