"""Materialize intermediate results in the cluster's shared checkpoint folder and collect their metrics.

Materialized data survives executor loss. Row counts and sizes are observed during the write, so
downstream steps can choose between a broadcast and a shuffle join without another scan.
"""

import math
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from freightflow.sources import files
from freightflow.sources.files import checkpoint_folder

BROADCAST_BYTES_KEY = "spark.freightflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
WORD_BYTES = 8


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared checkpoint folder that is removed when the application ends."""
    return files.create_session_folder(spark, checkpoint_folder(spark))


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a folder in the shared checkpoint folder and removes it on exit."""
    return files.staging_folder(spark, checkpoint_folder(spark))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for materialized tables, or -1 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(
        spark.conf.get(BROADCAST_BYTES_KEY, None)
        or min(DEFAULT_BROADCAST_BYTES, _heap_bytes(spark) // 16)
    )


def _heap_bytes(spark: SparkSession) -> int:
    """Return the driver's max heap size. Building a broadcast there takes several times the table's size."""
    return getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()


@dataclass(frozen=True)
class Saved:
    """A DataFrame that is cheap to re-read, with upper bounds on its row count and uncompressed size.

    ``save`` collects both, and stores any additional requested aggregates in ``measures``.
    """

    frame: DataFrame
    n_rows: int
    n_bytes: float = math.inf
    measures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the measured size, or the estimate for fixed-width rows, is within the broadcast threshold."""
        return self.may_broadcast(times=1)

    def may_broadcast(self, times: int) -> bool:
        """Return whether ``times`` broadcasts of this size together fit within the broadcast threshold."""
        limit = broadcast_limit(self.frame.sparkSession) / times
        return (
            self.n_bytes <= limit
            or self.n_rows * _fixed_width(self.frame.schema) <= limit
        )

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def renamed(self, **new_names: str) -> "Saved":
        """Return a copy with columns renamed, given as ``old="new"``."""
        return replace(
            self,
            frame=self.frame.toDF(
                *(new_names.get(name, name) for name in self.frame.columns)
            ),
        )

    def select(self, *expressions: str) -> "Saved":
        """Select, rename or restructure columns with SQL expressions, keeping the existing size bounds."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def where(self, condition: str, n_rows: int | None = None) -> "Saved":
        """Filter the rows. Pass ``n_rows`` if the resulting row count is known."""
        return replace(
            self,
            frame=self.frame.where(condition),
            n_rows=self.n_rows if n_rows is None else n_rows,
        )


def save(frame: DataFrame, **measures: Column) -> Saved:
    """Materialize ``frame`` as a reliable checkpoint, computing the aggregate ``measures`` in the same pass."""
    checkpoint_folder(frame.sparkSession)
    return _write_with_metrics(
        frame, measures, lambda observed_df: observed_df.checkpoint()
    )


def save_as_table(
    frame: DataFrame, parent: str | None = None, **measures: Column
) -> Saved:
    """Materialize ``frame`` as Parquet. Use this instead of ``save`` for iterative self-joins.

    A checkpoint inherits the size estimate of its plan, and repeated self-joins square that estimate
    until planning stalls. Writing a table resets the estimate to the actual size. The table is removed
    when the application ends, or along with its ``parent`` from ``temporary_folder``.
    """
    spark = frame.sparkSession

    def write_parquet(observed_df: DataFrame) -> DataFrame:
        folder = files.create_session_folder(spark, parent or checkpoint_folder(spark))
        observed_df.write.parquet(folder, mode="append")
        return spark.read.schema(frame.schema).parquet(folder)

    return _write_with_metrics(frame, measures, write_parquet)


def _write_with_metrics(
    frame: DataFrame,
    measures: Mapping[str, Column],
    write: Callable[[DataFrame], DataFrame],
) -> Saved:
    observation = Observation()
    materialized_df = write(
        frame.observe(
            observation,
            expr("count(*) AS _rows"),
            expr(f"coalesce(sum({_size_sql('struct(*)', frame.schema)}), 0) AS _bytes"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    metrics = dict(observation.get)
    return Saved(materialized_df, metrics.pop("_rows"), metrics.pop("_bytes"), metrics)


def _fixed_width(data_type: DataType) -> float:
    """Return the in-memory size of a fixed-width type in bytes, or infinity for a variable-width type."""
    if isinstance(data_type, StructType):
        return 2 * WORD_BYTES + sum(
            _fixed_width(column.dataType) for column in data_type
        )
    return (
        math.inf
        if isinstance(
            data_type, (StringType, BinaryType, DecimalType, ArrayType, MapType)
        )
        else WORD_BYTES
    )


def _size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL to estimate a value's in-memory size in bytes. Maps and decimals count one word per byte of text."""
    if math.isfinite(width := _fixed_width(data_type)):
        return f"{width}L"
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_sql(f"{value_sql}.`{column.name}`", column.dataType)
            for column in data_type
        )
        return " + ".join([f"{2 * WORD_BYTES}L", *field_sizes])
    if isinstance(data_type, ArrayType):
        if math.isfinite(width := _fixed_width(data_type.elementType)):
            return (
                f"{2 * WORD_BYTES}L + coalesce({width}L * array_size({value_sql}), 0)"
            )
        merge_sql = (
            f"(total, item) -> total + {_size_sql('item', data_type.elementType)}"
        )
        return (
            f"{2 * WORD_BYTES}L + coalesce(aggregate({value_sql}, 0L, {merge_sql}), 0)"
        )
    size_factor = 1 if isinstance(data_type, (StringType, BinaryType)) else WORD_BYTES
    return f"{2 * WORD_BYTES}L + coalesce({size_factor}L * octet_length(string({value_sql})), 0)"
