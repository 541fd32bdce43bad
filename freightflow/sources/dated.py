"""Date-partitioned Parquet tables for incremental batch jobs.

Each batch rewrites only the affected dates, so the number of rows read and written does not grow with the
table's history. Its partitions are committed with a single rename, and nothing is deleted.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    to_date,
    unix_date,
)

from freightflow.errors import StorageError
from freightflow.sources import files
from freightflow.sources.scratch import save
from freightflow.sources.stored import conform_to_schema
from freightflow.sources.tables import literal_table

UNDATED = -(2**31)


def day_number(time: Column | str) -> Column:
    """Convert a date or timezone-naive timestamp to days since the Unix epoch, or ``UNDATED`` if null."""
    return coalesce(unix_date(to_date(time)), lit(UNDATED))


class DatePartitionedTable:
    """Plain Parquet at ``<path>/_step=<step>/_batch=<batch>/_day=<day>/``, partitioned by the day of ``time``.

    Low-volume tables can truncate ``time``, for example to the month, to avoid small files.
    Each day is read from the batch that wrote it last. Batches may arrive out of order, so ``_step`` records
    the commit order.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time: Column | str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day = day_number(time)

    def batches(self) -> list[int]:
        """Return the sorted IDs of the committed batches."""
        if files.matching(self.spark, f"{self.path}/[0-9]*"):
            raise StorageError(
                f"{self.path} holds numbered versions instead of batch partitions and must be rebuilt"
            )
        folders = files.matching(self.spark, f"{self.path}/_step=*/_batch=*")
        return sorted(map(_partition_value, folders))

    def read(
        self, day_filter: Callable[[Column], Column] = lambda day: lit(True)
    ) -> DataFrame:
        """Read the days matching ``day_filter``. Files in other or superseded partitions are not opened."""
        folders = (
            self._folders(_latest(self._partitions().where(day_filter(col("day")))))
            if self.batches()
            else []
        )
        if not folders:
            return literal_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace_days(self, days: Collection[int], df: DataFrame, batch: int) -> None:
        """Overwrite ``days`` with ``df``, whose rows must all fall on those days. Replaying a batch is a no-op."""
        committed_batches = self.batches()
        if batch in committed_batches:
            return
        with files.staging_folder(self.spark, self.path) as staging:
            folder = f"{staging}/_batch={batch}"
            partitioned = (
                conform_to_schema(df, self.schema)
                .withColumn("_day", self.day)
                .hint("rebalance", "_day")
            )
            partitioned.write.partitionBy("_day").parquet(folder)
            written_days = map(
                _partition_value, files.matching(self.spark, f"{folder}/_day=*")
            )
            # Write an empty partition for each day with no rows left; otherwise reads would return stale data.
            for day in set(days).difference(written_days):
                literal_table(self.spark, self.schema).write.parquet(
                    f"{folder}/_day={day}"
                )
            files.publish(
                self.spark, staging, f"{self.path}/_step={len(committed_batches)}"
            )

    def add_up(
        self, increments: DataFrame, sum_cols: Sequence[str], batch: int
    ) -> None:
        """Upsert ``increments``: add ``sum_cols`` to the rows matching on all other columns, and insert the rest."""
        delta = save(
            conform_to_schema(increments, self.schema), days=collect_set(self.day)
        )
        days = set(delta.measures["days"])
        key_cols = [name for name in delta.frame.columns if name not in sum_cols]
        grouped = (
            self.read(lambda day: day.isin(*days))
            .unionByName(delta.frame)
            .groupBy(*key_cols)
        )
        self.replace_days(
            days, grouped.agg(*(F.sum(name).alias(name) for name in sum_cols)), batch
        )

    def superseded(self) -> list[str]:
        """List the superseded partition folders, for cleanup by the deployment's retention policy."""
        partitions = save(self._partitions()).frame
        return self._folders(
            partitions.join(_latest(partitions), "folder", "left_anti").distinct()
        )

    def _partitions(self) -> DataFrame:
        """Return the ``step``, ``day`` and ``folder`` of each file, from Spark's file listing."""
        return files.file_table(self.spark, self.path).selectExpr(
            "bigint(substring_index(names[0], '=', -1)) AS step",
            "int(substring_index(names[2], '=', -1)) AS day",
            "array_join(slice(names, 1, 3), '/') AS folder",
        )

    def _folders(self, partitions: DataFrame) -> list[str]:
        return sorted(
            f"{self.path}/{folder}"
            for (folder,) in partitions.select("folder").collect()
        )


def _latest(partitions: DataFrame) -> DataFrame:
    return partitions.groupBy("day").agg(max_by("folder", "step").alias("folder"))


def _partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
