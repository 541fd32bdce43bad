"""Joins that handle data skew by salting hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from freightflow.session import get_shuffle_partitions
from freightflow.sources.scratch import Saved, save

SALT_COLUMN = "_salt"
HOT_KEY_SAMPLE_FRACTION = 0.01
SLICES_PER_PARTITION = 16
MAX_HASHED_BYTES = 64 * 1024 * 1024
MAX_GRID_SIDE = 16


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets (slices) for each."""

    keys: Sequence[str]
    slices: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect keys whose rows exceed one slice, a fixed fraction of a shuffle partition.

        There are fewer hot keys than slices, which bounds the broadcast size. Sampling only
        affects how work is distributed, never the join result.
        """
        sample = rows.select(*keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        key_counts = sample.groupBy(_composite_key(keys).alias("_hot_key")).count()
        saved_counts = save(key_counts, total=F.sum("count"), largest=F.max("count"))
        n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        rows_per_slice = max(1.0, (saved_counts.measures["total"] or 0) / n_slices)
        if (saved_counts.measures["largest"] or 0) <= rows_per_slice:
            return cls(keys, None)
        slices = saved_counts.frame.select(
            "_hot_key", ceil(col("count") / rows_per_slice).alias("_slices")
        )
        return cls(keys, slices.where("_slices > 1"))

    def scatter(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a salt to each row. The salt is hash-based, so it is deterministic across task retries."""
        salt = pmod(xxhash64(*spread_by), col("_slices"))
        return self._with_slices(rows).withColumn(SALT_COLUMN, salt).drop("_slices")

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(expr("sequence(0L, _slices - 1)"))
        return self._with_slices(rows).withColumn(SALT_COLUMN, salts).drop("_slices")

    def join(
        self, rows: DataFrame, lookup: Saved, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Salt ``rows`` and shuffle join them to the replicated ``lookup``.

        If each lookup partition fits in memory, use a shuffle hash join to avoid a sort.
        """
        fits_in_memory = (
            lookup.n_bytes / get_shuffle_partitions(rows.sparkSession)
            <= MAX_HASHED_BYTES
        )
        replicated = self.replicate(lookup.frame).hint(
            "shuffle_hash" if fits_in_memory else "merge"
        )
        return (
            self.scatter(rows, spread_by)
            .join(replicated, [*self.keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        if self.slices is None:
            return rows.withColumn("_slices", lit(1))
        joined = rows.join(
            broadcast(self.slices), _composite_key(self.keys) == col("_hot_key"), "left"
        )
        return joined.drop("_hot_key").fillna({"_slices": 1})


def _composite_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct. Struct equality is null-safe, so null keys can also be salted."""
    return struct(*(col(name).alias(f"key_{i}") for i, name in enumerate(keys)))


def join_lookup(
    rows: DataFrame,
    lookup: Saved,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a broadcast join if it is small and a salted shuffle join otherwise.

    ``spread_by`` lists the columns hashed for the salt, which should vary within a key. ``keys_like`` is a table
    with a similar key distribution to sample for hot keys when ``rows`` is streaming or expensive to compute.
    """
    if lookup.is_small:
        return rows.join(lookup.for_join, list(on), how)
    return HotKeys.of(rows if keys_like is None else keys_like, on).join(
        rows, lookup, how, spread_by
    )


def join_on_endpoints(
    rows: DataFrame,
    lookup: Saved,
    key: str,
    ends: Sequence[str],
    *,
    how: str = "inner",
    within: Sequence[str] = (),
    spread_by: Sequence[str] | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join as in ``join_lookup``, matching each column in ``ends`` to ``key`` and adding ``<endpoint>_<value>`` columns.

    ``within`` lists additional join keys. The salt is derived from the endpoints unless ``spread_by`` is given.
    Hot keys for all endpoints are detected from a single sample.
    """
    value_cols = [name for name in lookup.frame.columns if name not in (key, *within)]
    endpoint_keys = (rows if keys_like is None else keys_like).select(
        *within, explode(array(*ends)).alias(key)
    )
    hot_keys = None if lookup.is_small else HotKeys.of(endpoint_keys, [*within, key])
    joined = rows
    for endpoint in ends:
        endpoint_lookup = lookup.renamed(
            **{key: endpoint}, **{name: f"{endpoint}_{name}" for name in value_cols}
        )
        if hot_keys is None:
            joined = joined.join(endpoint_lookup.for_join, [*within, endpoint], how)
        else:
            joined = replace(hot_keys, keys=[*within, endpoint]).join(
                joined, endpoint_lookup, how, spread_by or ends
            )
    return joined.select(
        *rows.columns,
        *(f"{endpoint}_{name}" for endpoint in ends for name in value_cols),
    )


def join_on_grid(
    rows: DataFrame,
    lookup: Saved,
    key: str,
    ends: tuple[str, str],
    *,
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join on two endpoints as in ``join_on_endpoints``, but shuffle wide rows once instead of once per endpoint.

    Keys are hashed into buckets that fit in memory, with hot keys salted across several. Each row is partitioned
    into the grid cell for its two endpoint buckets, and both lookup buckets are replicated to that cell. Falls back
    to one join per endpoint if the lookup is small or would need too much replication.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(lookup.n_bytes / MAX_HASHED_BYTES, math.sqrt(2 * n_cores))
    if lookup.is_small or min_buckets > MAX_GRID_SIDE:
        return join_on_endpoints(rows, lookup, key, ends, how=how, spread_by=spread_by)
    n_buckets = math.ceil(min_buckets)
    value_cols = lookup.frame.drop(key).columns
    hot_keys = HotKeys.of(rows.select(explode(array(*ends)).alias(key)), [key])

    def bucket_id(name: str) -> Column:
        return pmod(F.hash(name) + col(SALT_COLUMN), n_buckets).cast("int")

    joined = rows.withColumn("_cell", lit(0))
    for endpoint in ends:
        salted = replace(hot_keys, keys=[endpoint]).scatter(
            joined, [*spread_by, "_cell"]
        )
        joined = salted.withColumn(
            "_cell", col("_cell") * n_buckets + bucket_id(endpoint)
        ).drop(SALT_COLUMN)
    joined = joined.repartitionById(n_buckets**2, "_cell")

    replicated = hot_keys.replicate(lookup.frame).where(col(SALT_COLUMN) < n_buckets)
    replicated = replicated.withColumn("_other", explode(lit(list(range(n_buckets)))))
    cell_ids = bucket_id(key) * n_buckets + col("_other"), col(
        "_other"
    ) * n_buckets + bucket_id(key)
    for endpoint, cell_id in zip(ends, cell_ids):
        endpoint_lookup = replicated.select(cell_id, key, *value_cols).toDF(
            "_cell", endpoint, *(f"{endpoint}_{name}" for name in value_cols)
        )
        joined = joined.join(
            endpoint_lookup.repartitionById(n_buckets**2, "_cell").hint("shuffle_hash"),
            ["_cell", endpoint],
            how,
        )
    return joined.select(
        *rows.columns,
        *(f"{endpoint}_{name}" for endpoint in ends for name in value_cols),
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames that may have skewed keys on either or both sides.

    Each side's hot keys are salted by its id column and replicated on the other side, so every salt pair is joined.
    """
    left_hot_keys = HotKeys.of(left, on)
    right_hot_keys = HotKeys.of(right, on)
    left = right_hot_keys.replicate(
        left_hot_keys.scatter(left, [left_id]).withColumnRenamed(
            SALT_COLUMN, "_left_salt"
        )
    )
    right = right_hot_keys.scatter(
        left_hot_keys.replicate(right).withColumnRenamed(SALT_COLUMN, "_left_salt"),
        [right_id],
    )
    return left.join(right.hint("merge"), [*on, "_left_salt", SALT_COLUMN]).drop(
        "_left_salt", SALT_COLUMN
    )
