"""Count words or n-grams in a corpus and broadcast the most frequent ones.

A few keys make up most of any corpus, and a join on them would be heavily skewed. Operators therefore
look up frequent keys in a broadcast of bounded size and shuffle only the remaining keys.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length

from freightflow.llm.batches import iter_chunks, prepare_workers, text_bytes

MAX_PENDING_KEYS = 1 << 20
MAX_FREQUENT_WORDS = 1 << 18
MAX_FREQUENT_KEY_BYTES = 32


def count_keys(
    docs: DataFrame,
    extract_keys: Callable[..., Iterable[pa.Array]],
    key_type: str,
    *extra_cols: Column,
) -> DataFrame:
    """Return each ``key`` with its corpus-wide ``count``. ``extract_keys`` takes chunks of texts and ``extra_cols``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compute_partial_counts(
            keys
            for batch in batches
            for chunk in iter_chunks(*batch.columns)
            for keys in extract_keys(*chunk)
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(text_bytes(), *extra_cols).mapInArrow(
        count_partition, f"key {key_type}, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _compute_partial_counts(arrays: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts within a task, flushing the buffer when merging no longer frees enough memory."""
    buffer = []
    for keys in arrays:
        buffer.append(pa.table(pc.value_counts(keys).flatten(), ["key", "count"]))
        if sum(map(len, buffer)) > MAX_PENDING_KEYS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > MAX_PENDING_KEYS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": sums["key"], "count": sums["count_sum"]})


@dataclass(frozen=True)
class FrequentKeys:
    """Lookup table of the most frequent keys, indexed lazily on each worker."""

    table: pa.Table

    def rows_of_words(self, keys: Sequence) -> np.ndarray:
        """Return the row index of each string or bytes key, or -1 if it is absent."""
        return np.fromiter(
            map(self._word_rows.get, keys, repeat(-1)), np.int32, len(keys)
        )

    def rows_of_numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each integer key, or -1 if it is absent."""
        return self._number_rows.get_indexer(keys)

    def column(self, name: str) -> pa.Array:
        """Return a non-key column as a contiguous Arrow array."""
        return self._columns[name]

    @cached_property
    def _columns(self) -> dict[str, pa.Array]:
        return {
            name: self.table[name].combine_chunks()
            for name in self.table.column_names
            if name != "key"
        }

    @cached_property
    def _word_rows(self) -> dict:
        return {word: index for index, word in enumerate(self.table["key"].to_pylist())}

    @cached_property
    def _number_rows(self) -> pd.Index:
        return pd.Index(self.table["key"].to_numpy())


def broadcast_frequent(counts: DataFrame, max_rows: int) -> Broadcast[FrequentKeys]:
    """Broadcast at most ``max_rows`` rows with a short ``key`` and the highest ``count``, most frequent first.

    The cutoff comes from a log-scale histogram of the counts, which avoids a global sort.
    """
    short_keys = counts.where(
        octet_length(col("key").cast("string")) <= MAX_FREQUENT_KEY_BYTES
    )
    bucket_col = floor(8 * log2("count"))
    cutoff, n_rows = -1, 0
    for bucket, n_keys in sorted(
        short_keys.groupBy(bucket_col).count().collect(), reverse=True
    ):
        n_rows += n_keys
        if n_rows > max_rows:
            cutoff = bucket
            break
    table = (
        short_keys.where(bucket_col > cutoff)
        .toArrow()
        .sort_by([("count", "descending")])
        .drop_columns("count")
    )
    return short_keys.sparkSession.sparkContext.broadcast(FrequentKeys(table))
