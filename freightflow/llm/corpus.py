"""Helpers for reading corpus tables and joining results back to their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    transform,
    xxhash64,
)

from freightflow.operators.joins import HotKeys
from freightflow.session import setting
from freightflow.sources.scratch import Saved, save_as_table
from freightflow.sources.tables import table_path

DOC_KEY = ("doc_rank", "text_hash")
NULL_ID_RANK = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` (doc_id, quality) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which identify and order documents even with null or duplicate ids.

    They depend only on the row, so they are deterministic across scans and task retries.
    """
    return [value.alias(name) for name, value in zip(DOC_KEY, _key_values())]


def _key_values() -> tuple[Column, Column]:
    return coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_RANK)), xxhash64(
        text_or_empty()
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def keep(frame: DataFrame, parent: str | None = None, **metrics: Column) -> Saved:
    """Materialize an intermediate result to shared storage as compressed Parquet and clean up its shuffle files."""
    spark = frame.sparkSession
    with (
        setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        return save_as_table(frame, parent, **metrics)


def salted_shuffle_join(
    frame: DataFrame,
    lookup: Saved,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup that is large relative to the corpus, always using a shuffle and salting hot keys."""
    return HotKeys.of(frame, on).join(frame, lookup, how, spread_by)


def join_on_doc_key(
    docs: DataFrame,
    results: Saved,
    columns: Callable[[Column], Mapping[str, Column]],
    may_broadcast: bool = True,
    shuffle_hint: str = "merge",
) -> DataFrame:
    """Left-join ``results``, which must be unique on ``DOC_KEY``, and add the columns derived from each match.

    ``columns`` receives the matching row as a struct (null if unmatched) to avoid column name collisions.
    If ``doc_rank`` is unique across documents, ``results`` may omit the rest of the key.
    """
    prefix = "_"
    while any(name.startswith(prefix) for name in docs.columns):
        prefix += "_"
    join_keys = [prefix + name for name in DOC_KEY if name in results.frame.columns]
    struct_col = f"{prefix}found"
    packed = results.select(
        *(f"{name} AS {key}" for name, key in zip(DOC_KEY, join_keys)),
        f"struct(*) AS {struct_col}",
    )
    lookup = (
        packed.for_join
        if may_broadcast and packed.is_small
        else packed.frame.hint(shuffle_hint)
    )
    joined = docs.withColumns(dict(zip(join_keys, _key_values()))).join(
        lookup, join_keys, "left"
    )
    return joined.withColumns(dict(columns(col(struct_col)))).drop(
        *join_keys, struct_col
    )


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column as lowercase hex."""
    return sha2(value, 256)


def spans_as_text(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a string, separating ``fields`` with colons and structs with commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
