"""Split a stored table into batches to simulate incremental ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, id_column: str, n_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split into equal ranges of an increasing id. Each is a plain filter, so pushdown skips other batches' Parquet files."""
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id - min_id + 1) * batch // n_batches
        for batch in range(n_batches + 1)
    ]
    return [
        df.where(col(id_column).between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]
