"""Versioned Parquet tables with atomic commits.

Each change is written to a staging folder and then renamed to its version number, so readers never
see a partial write. Writing an existing version is a no-op, which makes batch retries idempotent.
Published files are never modified or removed. Each table assumes a single writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from freightflow.errors import StorageError
from freightflow.session import setting
from freightflow.sources import files
from freightflow.sources.scratch import save
from freightflow.sources.tables import literal_table

VERSION_COLUMN = "_version"
IS_KEY_COLUMN = "_is_key"
SNAPSHOT_SUFFIX = "-whole"
UPSERTS_BETWEEN_REWRITES = 16
REWRITE_AT_SHARE = 0.25

Filter = Callable[[DataFrame], DataFrame]


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition on the ``key`` columns."""
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in key))


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types."""
    fields = StructType.fromDDL(schema)
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def _parse_version(folder: str) -> int:
    return int(files.base_name(folder).removesuffix(SNAPSHOT_SUFFIX))


class StoredTable:
    """A versioned table consisting of its latest snapshot and any subsequent appends.

    ``initial`` provides the table's contents until the first version is written. The ``visible``
    filter is applied to stored rows on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: DataFrame | None = None,
        visible: Filter = _no_filter,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.initial = initial
        self.visible = visible

    def versions(self) -> list[int]:
        """Return all published version numbers in ascending order."""
        return sorted(set(map(_parse_version, self._folders())))

    def superseded(self) -> list[str]:
        """Return the superseded version folders, which an external retention policy can remove."""
        current_folders = self._current_folders()
        return [folder for folder in self._folders() if folder not in current_folders]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version or at version ``as_of``. Later writes do not affect the result."""
        if as_of is not None and as_of not in self.versions():
            raise StorageError(f"{self.path} no longer has version {as_of}")
        folders = self._current_folders(as_of)
        if folders:
            return self.visible(self._read(folders))
        return (
            literal_table(self.spark, self.schema)
            if self.initial is None
            else self.initial
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by publishing ``rows`` as a new snapshot."""
        self._publish(conform_to_schema(rows, self.schema), version, SNAPSHOT_SUFFIX)

    def replace_and_divert(
        self, rows: DataFrame, divert_condition: Column, other: "StoredTable"
    ) -> None:
        """Overwrite ``other`` with the rows matching ``divert_condition``, then this table with the rest, in one pass.

        ``other`` must have all columns of this table and be on the same file system.
        """
        next_versions = {
            table: max(table.versions(), default=-1) + 1 for table in (self, other)
        }
        flagged_df = conform_to_schema(rows, other.schema).withColumn(
            "_diverted", divert_condition.eqNullSafe(True)
        )
        version = (
            when(col("_diverted"), next_versions[other])
            .otherwise(next_versions[self])
            .cast("bigint")
        )
        with files.staging_folder(self.spark, self.path) as staging:
            # Concurrent writers let each task keep both partition files open, which avoids a sort.
            with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
                flagged_df.withColumn(VERSION_COLUMN, version).write.parquet(
                    staging, mode="append", partitionBy="_diverted"
                )
            for table, partition_path in (
                (other, f"{staging}/_diverted=true"),
                (self, f"{staging}/_diverted=false"),
            ):
                for folder in (partition_path, table.path):
                    files.make_folder(self.spark, folder)
                files.publish(
                    self.spark,
                    partition_path,
                    table._folder(next_versions[table], SNAPSHOT_SUFFIX),
                )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to the table."""
        if self.initial is not None and not self._folders():
            self.replace(
                self.initial.unionByName(conform_to_schema(rows, self.schema)), version
            )
        else:
            self._publish(conform_to_schema(rows, self.schema), version)

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def compact(self) -> None:
        """Compact the current folders into one snapshot at the latest version. No writer may be running."""
        if len(folders := self._current_folders()) > 1:
            self._write(self.read(), _parse_version(folders[-1]), SNAPSHOT_SUFFIX)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folder(self, version: int, suffix: str = "") -> str:
        return f"{self.path}/{version:019d}{suffix}"

    def _folders(self) -> list[str]:
        return files.matching(self.spark, f"{self.path}/[0-9]*")

    def _current_folders(self, as_of: int | None = None) -> list[str]:
        folders = [
            folder
            for folder in self._folders()
            if as_of is None or _parse_version(folder) <= as_of
        ]
        start = max(
            (
                index
                for index, folder in enumerate(folders)
                if folder.endswith(SNAPSHOT_SUFFIX)
            ),
            default=0,
        )
        return folders[start:]

    def _publish(self, rows: DataFrame, version: int | None, suffix: str = "") -> None:
        published_versions = self.versions()
        next_version = max(published_versions, default=-1) + 1
        version = next_version if version is None else version
        if version in published_versions:
            return
        if version < next_version:
            raise StorageError(
                f"version {version} of {self.path} cannot follow version {next_version - 1}"
            )
        self._write(rows, version, suffix)

    def _write(self, rows: DataFrame, version: int, suffix: str) -> None:
        with files.staging_folder(self.spark, self.path) as staging:
            rows.withColumn(VERSION_COLUMN, lit(version).cast("bigint")).write.parquet(
                staging, mode="append"
            )
            files.publish(self.spark, staging, self._folder(version, suffix))


class KeyedTable(StoredTable):
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    An upsert writes only the changed keys. Once accumulated upserts reach the count and relative size
    thresholds, the next one writes a full snapshot to keep read-time merging cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        visible: Filter = _no_filter,
    ):
        super().__init__(spark, path, schema, visible=visible)
        self.key = key

    def upsert(
        self, rows: DataFrame, version: int | None = None, keys: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows for every key in ``rows``. Keys found only in ``keys`` are deleted."""
        changes_df = conform_to_schema(rows, self.schema).withColumn(
            IS_KEY_COLUMN, lit(False)
        )
        if keys is not None:
            tombstones_df = keys.select(*self.key, lit(True).alias(IS_KEY_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if not self._is_due_for_rewrite():
            self._publish(changes_df, version)
        else:
            current_df = self.read()
            changed_keys_df = changes_df.select(*self.key).distinct()
            unchanged_df = current_df.join(
                changed_keys_df,
                null_safe_join_condition(current_df, changed_keys_df, self.key),
                "left_anti",
            )
            self.replace(
                unchanged_df.unionByName(conform_to_schema(rows, self.schema)), version
            )

    def add_up(
        self, increments_df: DataFrame, sum_cols: Sequence[str], version: int
    ) -> None:
        """Increment the stored totals in ``sum_cols``, grouping by all other columns. New groups start at zero."""
        changes_df = save(conform_to_schema(increments_df, self.schema)).frame
        group_cols = [name for name in changes_df.columns if name not in sum_cols]
        grouped = self.rows_of(changes_df).unionByName(changes_df).groupBy(*group_cols)
        self.upsert(
            grouped.agg(*(F.sum(name).alias(name) for name in sum_cols)), version
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys``."""
        keys_df = keys.select(*self.key).distinct()
        return self._read_some(
            lambda rows: rows.join(
                keys_df, null_safe_join_condition(rows, keys_df, self.key), "left_semi"
            )
        )

    def where(self, key_condition: Column) -> DataFrame:
        """Return the current rows whose key satisfies ``key_condition``."""
        return self._read_some(lambda rows: rows.where(key_condition))

    def _read_some(self, key_filter: Filter) -> DataFrame:
        """Apply ``key_filter`` before merging versions, so that the cost scales with the requested keys."""
        folders = self._current_folders()
        return (
            self.visible(self._read(folders, key_filter))
            if folders
            else literal_table(self.spark, self.schema)
        )

    def _is_due_for_rewrite(self) -> bool:
        folders = self._current_folders()
        n_upserts = len(folders) - 1
        if n_upserts < 1 or n_upserts % UPSERTS_BETWEEN_REWRITES:
            return False
        base_size, *upsert_sizes = (
            files.get_folder_size(self.spark, folder) for folder in folders
        )
        return sum(upsert_sizes) >= REWRITE_AT_SHARE * base_size

    def _read(
        self, folders: Sequence[str], key_filter: Filter = _no_filter
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {VERSION_COLUMN} bigint, {IS_KEY_COLUMN} boolean"
        )
        rows = key_filter(reader.parquet(*folders)).where(
            f"{IS_KEY_COLUMN} IS NOT TRUE"
        )
        if len(folders) > 1:
            upserts_df = key_filter(reader.parquet(*folders[1:]))
            latest_df = save(
                upserts_df.groupBy(*self.key).agg(
                    F.max(VERSION_COLUMN).alias("_latest")
                )
            ).for_join
            is_stale = null_safe_join_condition(rows, latest_df, self.key) & (
                rows[VERSION_COLUMN] < latest_df["_latest"]
            )
            rows = rows.join(latest_df, is_stale, "left_anti")
        return rows.drop(VERSION_COLUMN, IS_KEY_COLUMN)
