"""The storage root that jobs read from and write to.

::

    <root>/inputs/<serial>/     dataset folders of text files
    <root>/results/             stored results, by result serial
    <root>/summaries/           summary reports, by dataset serial
    <root>/tables/<name>/       versioned tables: the catalog, typed data, quarantines and models
    <root>/landing/<feed>/      incoming data consumed by the streaming jobs
    <root>/checkpoints/<name>/  progress and state of the streaming jobs

Datasets and results are soft-deleted by recording their serial in the ``deletions`` table. Reads
through ``Storage`` then exclude them, even if their files and derived rows still exist.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freightflow.errors import NotFoundError
from freightflow.operators.joins import join_lookup
from freightflow.sources import files
from freightflow.sources.datasets import validate_serial, read_relation
from freightflow.sources.dated import DatePartitionedTable
from freightflow.sources.reports import ReportFolder
from freightflow.sources.scratch import Saved, save, create_scratch_folder
from freightflow.sources.stored import KeyedTable, StoredTable
from freightflow.sources.tables import (
    LINE_TABLES,
    SCHEMAS,
    literal_table,
    read_table,
    table_path,
)

DELETIONS_SCHEMA = "kind string, serial string, entry_id bigint"


class Storage:
    """A storage root whose input tables are seeded from the read-only ``data_dir``."""

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.data_dir = data_dir or root
        self.deletions = StoredTable(
            spark, self._table_folder("deletions"), DELETIONS_SCHEMA
        )
        self.results = ReportFolder(
            spark, f"{root}/results", partial(self._undeleted, "result", "serial")
        )
        self.summaries = ReportFolder(
            spark, f"{root}/summaries", partial(self._undeleted, "input", "serial")
        )
        self._of_live_datasets = partial(self._undeleted, "input", "dataset_serial")
        self._deleted: dict[tuple[str, int], Saved] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> "Storage":
        """Create a temporary root in the shared scratch space for a one-off job run over ``data_dir``."""
        return cls(spark, create_scratch_folder(spark), data_dir)

    def table(self, name: str, schema: str) -> StoredTable:
        """Return a versioned table that supports appends and overwrites."""
        return StoredTable(
            self.spark, self._table_folder(name), schema, visible=self._of_live_datasets
        )

    def keyed_table(
        self, name: str, schema: str, key_cols: Sequence[str]
    ) -> KeyedTable:
        """Return a table that supports upserts on ``key_cols``."""
        return KeyedTable(
            self.spark,
            self._table_folder(name),
            schema,
            key_cols,
            visible=self._of_live_datasets,
        )

    def dated_table(
        self, name: str, schema: str, time_col: Column | str
    ) -> DatePartitionedTable:
        """Return a table that is updated by date partition."""
        return DatePartitionedTable(
            self.spark, self._table_folder(name), schema, time_col
        )

    def input_table(self, name: str) -> StoredTable:
        """Return a writable input table. The source data is not copied until the first write."""
        source_exists = files.exists(self.spark, table_path(self.data_dir, name))
        source_df = (
            read_table(self.spark, self.data_dir, name) if source_exists else None
        )
        return StoredTable(
            self.spark, self._table_folder(name), SCHEMAS[name], source_df
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an input table. The result is empty if it was never seeded or written."""
        df = self.input_table(name).read()
        if name == "result_files":
            return self._undeleted("result", "result_serial", df)
        return self._of_live_datasets(df) if name in LINE_TABLES else df

    def dataset_folder(self, serial: str) -> str:
        """Return the folder path for a dataset's text files."""
        return f"{self.root}/inputs/{validate_serial(serial)}"

    def dataset_folders(self) -> DataFrame:
        """Return the ``dataset_serial`` and size (``n_bytes``) of every dataset folder."""
        files_df = files.file_table(self.spark, f"{self.root}/inputs").where(
            "size(names) > 1"
        )
        sizes_df = files_df.groupBy(col("names")[0].alias("dataset_serial")).agg(
            F.sum("n_bytes").alias("n_bytes")
        )
        return self._of_live_datasets(sizes_df)

    def lines(
        self, table: str, serial: str | None = None, in_order: bool = True
    ) -> DataFrame:
        """Read the raw lines of one or all datasets from the line table and the dataset folders.

        A dataset that has a folder is read only from that folder. Set ``in_order=False`` to skip
        line numbering for files when only counts are needed.
        """
        table_df = self.read(table)
        if serial is not None:
            if files.exists(self.spark, folder := self.dataset_folder(serial)):
                return self._of_live_datasets(
                    read_relation(self.spark, folder, table, in_order)
                )
            return table_df.where(col("dataset_serial") == serial)
        if not files.exists(self.spark, f"{self.root}/inputs"):
            return table_df
        file_lines_df = self._of_live_datasets(
            read_relation(self.spark, f"{self.root}/inputs/*", table, in_order)
        )
        folders = save(self.dataset_folders())
        return file_lines_df.unionByName(
            join_lookup(
                table_df, folders, ["dataset_serial"], how="anti", spread_by=["line_id"]
            )
        )

    def result_sizes(self) -> DataFrame:
        """Return the ``result_serial`` and ``n_bytes`` of every result. Folders take precedence over table rows."""
        folder_sizes = save(
            self.results.listing().withColumnRenamed("serial", "result_serial")
        )
        table_sizes_df = self.read("result_files").selectExpr(
            "result_serial", "bigint(octet_length(body)) AS n_bytes"
        )
        return table_sizes_df.join(
            folder_sizes.for_join, "result_serial", "anti"
        ).unionByName(folder_sizes.frame)

    def result_bodies(self, results_df: DataFrame) -> DataFrame:
        """Return the full text (``body``) of the short results whose ``result_serial`` is in ``results_df``."""
        serials_df = results_df.select("result_serial").dropna()
        table_df = self.read("result_files").join(serials_df, "result_serial", "semi")
        bodies_df = self.results.without_report(table_df, "result_serial").union(
            self.results.bodies(serials_df.toDF("serial"))
        )
        return bodies_df.groupBy("result_serial").agg(F.max("body").alias("body"))

    def is_deleted(self, serial: str) -> bool:
        """Return whether the dataset was soft-deleted. A deleted serial cannot be reused."""
        return self._of_live_datasets(
            literal_table(self.spark, "dataset_serial string", [(serial,)])
        ).isEmpty()

    def require_dataset(self, serial: str | None) -> None:
        """Raise ``NotFoundError`` if the given dataset was deleted or has no folder and no lines."""
        if (
            serial is None
            or files.exists(self.spark, self.dataset_folder(serial))
            and not self.is_deleted(serial)
        ):
            return
        if all(
            self.lines(table, serial, in_order=False).isEmpty() for table in LINE_TABLES
        ):
            raise NotFoundError(f"no dataset {serial!r}")

    def landing_folder(self, feed: str) -> str:
        """Return the landing path from which streaming jobs read a feed's new Parquet files."""
        return f"{self.root}/landing/{feed}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{name}"

    def _table_folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _undeleted(self, kind: str, serial_col: str, df: DataFrame) -> DataFrame:
        """Filter out rows whose serial is soft-deleted for ``kind``. This is a no-op if ``serial_col`` is missing."""
        if serial_col not in df.columns or not (versions := self.deletions.versions()):
            return df
        if (cache_key := (kind, versions[-1])) not in self._deleted:
            self._deleted[cache_key] = save(
                self.deletions.read().where(col("kind") == kind).select("serial")
            )
        salt_cols = ["line_id"] if "line_id" in df.columns else df.columns
        deleted = self._deleted[cache_key].renamed(serial=serial_col)
        return join_lookup(
            df, deleted, [serial_col], how="anti", spread_by=salt_cols
        ).select(*df.columns)
