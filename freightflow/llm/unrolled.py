"""Partially unrolled loops over array columns, since Spark compiles plain expressions but interprets lambdas.

``element_sql`` maps an element's SQL expression to the SQL for its result. Arrays may be of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNROLLED_STEPS = 128
BLOCK_SIZE = 8


def transform(items: str, element_sql: Callable[[str], str]) -> Column:
    """Map over ``items``, preserving order. ``element_sql`` is also applied to nulls past the end of the array."""
    blocks = _unroll_blocks(
        items, element_sql, lambda values: f"array({', '.join(values)})", "array()"
    )
    transformed_tail = f"if(size({items}) > {UNROLLED_STEPS}, transform({tail_sql(items)}, item -> {element_sql('item')}), array())"
    return expr(
        f"slice(concat({', '.join(blocks)}, {transformed_tail}), 1, size({items}))"
    )


def unrolled_xor(items: str, element_sql: Callable[[str], str]) -> Column:
    """XOR the results for the first ``UNROLLED_STEPS`` elements. ``element_sql`` must map null to null."""
    blocks = _unroll_blocks(
        items, lambda item: f"coalesce({element_sql(item)}, 0L)", " ^ ".join, "0L"
    )
    return expr(" ^ ".join(blocks))


def tail_sql(items: str) -> str:
    """Return SQL for the elements of ``items`` after the unrolled prefix."""
    return f"if(size({items}) > {UNROLLED_STEPS}, slice({items}, {UNROLLED_STEPS + 1}, size({items})), array())"


def _unroll_blocks(
    items: str,
    element_sql: Callable[[str], str],
    combine: Callable[[list[str]], str],
    empty_sql: str,
) -> list[str]:
    """Return SQL that combines the results of each unrolled block. Blocks past the end of the array are skipped."""
    values = [element_sql(f"get({items}, {index})") for index in range(UNROLLED_STEPS)]
    return [
        f"if(size({items}) > {start}, {combine(values[start : start + BLOCK_SIZE])}, {empty_sql})"
        for start in range(0, UNROLLED_STEPS, BLOCK_SIZE)
    ]
