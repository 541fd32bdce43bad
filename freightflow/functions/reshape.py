"""Expressions that explode one row into multiple rows."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import expr


def explode_to_two_rows(**columns: Sequence[str]) -> Column:
    """Emit two rows per input row, e.g. one per endpoint. Each keyword maps an output column to two SQL expressions."""
    first_row, second_row = zip(*columns.values(), strict=True)
    return expr(f"stack(2, {', '.join(chain(first_row, second_row))})").alias(*columns)
