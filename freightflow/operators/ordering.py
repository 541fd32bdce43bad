"""Ranks and running aggregates over groups of any size, up to a whole table.

A plain window sends each group to one task. This module instead range-partitions rows into *blocks* using
sampled split points. The window runs within each block, and a group that spans several blocks gets a *carry*:
the aggregate of its rows in the preceding blocks. A row's block depends only on its own key, so carries
can be computed from partial aggregates and the rows are shuffled only once.

Sort order is ascending with nulls first; use ``descending`` to reverse a numeric key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    negative,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from freightflow.session import get_shuffle_partitions
from freightflow.sources.scratch import Saved, save

SINGLE_BLOCK_ROWS_KEY = "spark.freightflow.singleBlockRows"
DEFAULT_SINGLE_BLOCK_ROWS = 15_000
SAMPLES_PER_BLOCK = 50
ROWS_PER_BLOCK = 250_000

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def descending(number: Column | str) -> Column:
    """Negate a numeric column so that it sorts in descending order."""
    return negative(number)


def sum_preceding(value: Column) -> RunningAggregate:
    """Return a running sum of ``value`` over the preceding rows, 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum of non-null ``value`` over the preceding rows, null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Return a running minimum of non-null ``value`` over the preceding rows, null if there is none."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    data: DataFrame | Saved,
    *,
    order: Order,
    within: Sequence[str] = (),
    **columns: RunningAggregate,
) -> DataFrame:
    """Add ``columns`` that aggregate the preceding rows in each group, excluding the current row.

    ``order`` must be unique within a group. The input is read several times, so it is materialized
    unless it is already ``Saved``. Small inputs use a plain window without blocks.
    """
    saved = data if isinstance(data, Saved) else save(data)
    df = saved.frame
    if saved.n_rows <= int(
        df.sparkSession.conf.get(SINGLE_BLOCK_ROWS_KEY, str(DEFAULT_SINGLE_BLOCK_ROWS))
    ):
        partitioned = df
        window = Window.partitionBy(*within)
        carries = {name: lit(None) for name in columns}
    else:
        # Spark sorts fastest on the first key, so lead with a numeric hash that distinguishes groups within a block.
        group_keys = [xxhash64(*within), *within] if within else []
        partitioned = _partition_into_blocks(saved, within, order, columns)
        window = Window.partitionBy(*group_keys, "_block")
        carries = {name: col(f"_carry_{name}") for name in columns}
    preceding_window = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    agg_cols = [
        agg.combine(
            carries[name], agg.aggregate(agg.value).over(preceding_window)
        ).alias(name)
        for name, agg in columns.items()
    ]
    return partitioned.select(*df.columns, *agg_cols)


def with_rank(
    data: DataFrame | Saved,
    *,
    order: Order,
    within: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    ranked = with_running_aggregates(
        data, order=order, within=within, **{name: sum_preceding(lit(1))}
    )
    return ranked.withColumn(name, col(name) + 1)


def index_distinct_values(df: DataFrame, column: str, name: str) -> Saved:
    """Return the distinct non-null values of ``column``, with their 1-based index in sorted order as ``name``."""
    return save(
        with_rank(
            save(df.select(column).dropna().distinct()), order=[column], name=name
        )
    )


def top_n_per_group(
    df: DataFrame, n: int, *, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    Spark's window group limit keeps only each task's top ``n`` per group before the shuffle, so large groups
    are safe. That optimization stops once ``n`` reaches a configured threshold, so rows are then ranked in blocks.
    """
    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(df, order=order, within=within).where(col("rank") <= n)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return ranked.where(col("rank") <= n).withColumn("rank", col("rank").cast("bigint"))


def _partition_into_blocks(
    saved: Saved,
    within: Sequence[str],
    order: Order,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Partition the rows by ``_block`` and add ``_carry_<name>`` per column.

    Only the group containing a block's upper split point can continue into the next block, so there is at most
    one carry per block, which bounds the broadcast size. Larger inputs produce more blocks, not larger ones.
    """
    n_blocks = max(
        get_shuffle_partitions(saved.frame.sparkSession), saved.n_rows // ROWS_PER_BLOCK
    )
    group_key = struct(*within) if within else struct(lit(0))
    sort_key = struct(group_key.alias("group"), struct(*order).alias("order"))
    split_points = _compute_split_points(saved, sort_key, n_blocks)
    boundaries = split_points.agg(sort_array(collect_list("point"))).scalar()
    block_id = col("_block")

    def with_block_id(df: DataFrame) -> DataFrame:
        """Set ``_block`` to the number of split points below each row's key, using binary search."""
        df = df.withColumns({"_key": sort_key, "_block": lit(0)})
        for step in (1 << bit for bit in reversed(range((n_blocks - 1).bit_length()))):
            exceeds_boundary = get(boundaries, block_id + (step - 1)) < col("_key")
            df = df.withColumn(
                "_block", block_id + when(exceeds_boundary, step).otherwise(0)
            )
        return df.drop("_key")

    # A row can only contribute to a carry if it has a non-null value and its group contains a split point.
    candidates = saved.frame.where(
        reduce(or_, (agg.value.isNotNull() for agg in columns.values()))
    )
    if within:
        split_groups = broadcast(split_points.selectExpr("point.group AS _group"))
        candidates = candidates.join(
            split_groups, group_key == col("_group"), "left_semi"
        )

    # Filter with a generator: Spark would push a predicate below the binary search, doubling its size at every step.
    value_cols = [agg.value.alias(name) for name, agg in columns.items()]
    carry_array = array(struct(group_key.alias("_group"), "_block", *value_cols))
    carry_rows = with_block_id(candidates).select(
        inline(when(get(boundaries, block_id)["group"] == group_key, carry_array))
    )
    block_aggregates = (
        carry_rows.unionByName(
            split_points.selectExpr("point.group AS _group", "_block"),
            allowMissingColumns=True,
        )
        .groupBy("_group", "_block")
        .agg(*(agg.aggregate(name).alias(name) for name, agg in columns.items()))
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_block")
    carries = block_aggregates.coalesce(1).select(
        "_group",
        (block_id + 1).alias("_next_block"),
        *(
            agg.aggregate(name).over(cumulative_window).alias(f"_carry_{name}")
            for name, agg in columns.items()
        ),
    )
    join_condition = (block_id == col("_next_block")) & (group_key == col("_group"))
    return (
        with_block_id(saved.frame)
        .repartitionById(n_blocks, "_block")
        .join(broadcast(carries), join_condition, "left")
    )


def _compute_split_points(saved: Saved, key: Column, n_blocks: int) -> DataFrame:
    """Compute the inclusive upper bound ``point`` of each ``_block`` but the last, materialized for consistent reads."""
    sample = saved.frame.select(key.alias("key")).sample(
        min(1.0, SAMPLES_PER_BLOCK * n_blocks / saved.n_rows), seed=0
    )
    boundaries_sql = f"transform(sequence(1L, {n_blocks}), n -> get(keys, int(n * size(keys) DIV {n_blocks})))"
    sorted_keys = sample.selectExpr("sort_array(collect_list(key)) AS keys")
    return save(
        sorted_keys.selectExpr(
            f"posexplode(array_compact({boundaries_sql})) AS (_block, point)"
        )
    ).frame
