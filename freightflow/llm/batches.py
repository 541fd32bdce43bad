"""Apply Python functions to Arrow batches of text in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from freightflow.llm.corpus import text_or_empty
from freightflow.session import add_package_to_worker_path

CHUNK_BYTES = 1 << 19
BATCH_BYTES = 1 << 22
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on workers and cap the Arrow batch size unless it is already configured.

    Spark's default suits narrow rows. With whole documents, it makes the JVM and every worker hold
    hundreds of megabytes in Arrow buffers.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which unlike a string can be passed to Python even if malformed."""
    return text_or_empty().cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, replacing each malformed sequence with U+FFFD."""
    return text.decode(errors="replace")


def iter_chunks(texts: pa.Array, *extra_cols: pa.Array) -> Iterator[list[list]]:
    """Yield aligned column chunks as Python lists, with about ``CHUNK_BYTES`` of text each. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.unique(
        np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES, return_index=True
    )[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield [column[start:end].to_pylist() for column in (texts, *extra_cols)]


def map_batches(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return func(*arrays)

    prepare_workers(SparkSession.active())
    return arrow_udf(process_batch, result_type)(*columns)


def map_chunks(
    func: Callable[..., Iterable], result_type: str, texts: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to binary texts and extra columns, chunked by ``iter_chunks``. Returned tuples become structs."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*arrays):
        results = (func(*chunk) for chunk in iter_chunks(*arrays))
        parts = [
            pa.array(part if isinstance(part, pa.Array) else list(part), arrow_type)
            for part in results
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return map_batches(process_batch, result_type, texts, *extra_cols)


def map_texts(func: Callable, result_type: str, *extra_cols: Column) -> Column:
    """Apply ``func`` to each document's ``text_bytes`` and its values in ``extra_cols``."""
    return map_chunks(
        lambda *chunk: map(func, *chunk), result_type, text_bytes(), *extra_cols
    )
