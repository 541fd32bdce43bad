"""Expressions over the ``packages`` and ``requirements`` array columns of a typed shipment."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    expr,
    get,
    sort_array,
    transform,
    translate,
    trim,
    when,
)

PACKAGE_FIELDS = ("x", "y", "z", "weight")
EXACT_WEIGHT_TYPE = "decimal(38, 0)"

# The four standard packages as (x, y, z, weight).
STANDARD_PACKAGES = (
    (10, 15, 1, 1),
    (15, 15, 15, 5),
    (50, 70, 20, 10),
    (120, 120, 120, 60),
)


def package_count() -> Column:
    """Return the number of packages, or 0 if the array is null."""
    return expr("CAST(coalesce(array_size(packages.weight), 0) AS bigint)")


def total_weight() -> Column:
    """Sum the package weights. Nested column pruning avoids reading the package dimensions from Parquet."""
    return expr("aggregate(packages.weight, 0L, (total, next) -> total + next)")


def all_present_and_non_negative(field: str) -> Column:
    """Return true if ``packages`` is non-empty and ``field`` is never null or negative; otherwise false or null.

    For an absent value, ``array_contains`` returns null if and only if the array contains a null. Unlike
    ``forall``, it supports codegen.
    """
    return expr(
        f"array_min(packages.{field}) >= 0 AND NOT array_contains(packages.{field}, -1)"
    )


def has_valid_weight() -> Column:
    """Return a predicate matching shipments with no ``weight_validation_error``."""
    return all_present_and_non_negative("weight")


def weight_validation_error() -> Column:
    """Return an error code if a shipment's package weights are missing or invalid, otherwise null."""
    min_weight = get(sort_array("packages.weight"), 0)
    return (
        when(package_count() == 0, "no_packages")
        .when(min_weight.isNull(), "missing_weight")
        .when(min_weight < 0, "negative_weight")
    )


def normalize_requirements() -> Column:
    """Trim, lowercase (ASCII only) and deduplicate requirements, dropping nulls and empty strings."""
    normalized = transform(
        "requirements",
        lambda word: translate(trim(word), ascii_uppercase, ascii_lowercase),
    )
    return array_distinct(F.filter(normalized, lambda word: word != ""))
