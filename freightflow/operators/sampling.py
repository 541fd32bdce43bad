"""Deterministic sampling by seed and row id, independent of input order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from freightflow.functions.draws import SeededRandom
from freightflow.operators.ordering import top_n_per_group


def exact_sample(df: DataFrame, n: int, seed: int, row_id: str) -> DataFrame:
    """Sample exactly ``n`` rows (or all, if fewer) without replacement by taking the lowest random sort keys."""
    with_sort_key = df.withColumn("_ticket", SeededRandom(seed, row_id).bits("sample"))
    return top_n_per_group(with_sort_key, n, order=["_ticket", row_id]).select(
        *df.columns
    )


def fraction_sample(
    df: DataFrame, fraction: float, seed: int, row_id: str
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(SeededRandom(seed, row_id).uniform("sample") < lit(fraction))
