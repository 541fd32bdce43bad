r"""Expressions to parse, validate and serialize the dataset text format. Parsers read a ``line`` column.

An order line has five tab-separated fields: origin, destination, duration, requirements delimited by
``,`` and packages delimited by ``;``. A package is ``x,y,z,weight``; extra numbers are ignored::

    abcdef<TAB>uvwxyz<TAB>2<TAB>fragile,chilled<TAB>10,15,1,1;50,70,20,10

A location line is a location code and a region code separated by a tab. Fields are not quoted or trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    forall,
    get,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_add,
    when,
)

from freightflow.functions.packages import (
    EXACT_WEIGHT_TYPE,
    PACKAGE_FIELDS,
    all_present_and_non_negative,
)

# Line format patterns. Quantifiers are possessive, so lines of any length match without recursion, and
# \z is used because $ also matches before a trailing line break.
WORD = r"\A\w++\z"
_LEADING_FIELDS = r"\A\w++\t\w++\t{number}\t[\w,]*+\t"
_PACKAGE_LIST = r"{number}(?:,{number}){{3,}}+(?:;{number}(?:,{number}){{3,}}+)*+\z"
_FIVE_FIELDS_PATTERN = _LEADING_FIELDS.format(number=r"\d++") + r"[\d,;]++\z"
_COMPLETE_PACKAGES_PATTERN = (_LEADING_FIELDS + _PACKAGE_LIST).format(number=r"\d++")
_WELL_FORMED_WITH_SHORT_NUMBERS = (_LEADING_FIELDS + _PACKAGE_LIST).format(
    number=r"\d{1,18}+"
)


def _split_part(text: Column | str, separator: str, position: int) -> Column:
    """Return the part at a 1-based position, which must exist. Much faster than a full split."""
    prefix = substring_index(text, separator, position)
    return prefix if position == 1 else substring_index(prefix, separator, -1)


def _count_occurrences(text: Column | str, separator: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(separator)))


def _get_field(position: int) -> Column:
    return _split_part("line", "\t", position)


def field_count() -> Column:
    """Count the tab-separated fields."""
    return _count_occurrences("line", "\t") + 1


def listed_package_count() -> Column:
    """Count the packages in the fifth field, including invalid ones. Return 0 if the field is missing."""
    return (
        when(field_count() >= 5, _count_occurrences(_get_field(5), ";") + 1)
        .otherwise(0)
        .cast("bigint")
    )


def order_parse_error() -> Column:
    """Return the parse error code for an order line, or null if it is well-formed.

    ``bad_grammar``: wrong field count or invalid characters. ``bad_number``: a number is missing
    or exceeds 64 bits. ``short_package``: a package has fewer than four numbers. The first regex is
    a fast path for typical valid lines.
    """
    line = col("line")
    numbers = split(concat_ws(",", _get_field(3), _get_field(5)), "[,;]").try_cast(
        "array<bigint>"
    )
    return (
        when(line.rlike(_WELL_FORMED_WITH_SHORT_NUMBERS), lit(None))
        .when(~line.rlike(_FIVE_FIELDS_PATTERN), "bad_grammar")
        .when(get(sort_array(numbers), 0).isNull(), "bad_number")
        .when(~line.rlike(_COMPLETE_PACKAGES_PATTERN), "short_package")
    )


def parse_order_endpoints() -> list[Column]:
    """Parse ``origin`` and ``destination`` from a well-formed order line."""
    return [_get_field(1).alias("origin"), _get_field(2).alias("destination")]


def order_weight() -> Column:
    """Return a well-formed order line's weight without parsing package dimensions, or null on 64-bit overflow."""
    return _sum_package_weights("bigint")


def exact_order_weight() -> Column:
    """Return ``order_weight`` as a decimal wide enough to sum without overflow."""
    return coalesce(
        order_weight().cast(EXACT_WEIGHT_TYPE), _sum_package_weights(EXACT_WEIGHT_TYPE)
    )


def _sum_package_weights(data_type: str) -> Column:
    return aggregate(
        split(_get_field(5), ";"),
        lit(0).cast(data_type),
        lambda total, package: try_add(
            total, _split_part(package, ",", 4).try_cast("bigint")
        ),
    )


def decode_order() -> list[Column]:
    """Parse a well-formed order line into five typed columns."""

    def to_package_struct(values: Column) -> Column:
        return struct(
            *(
                get(values, index).alias(name)
                for index, name in enumerate(PACKAGE_FIELDS)
            )
        )

    package_values = transform(
        split(_get_field(5), ";"),
        lambda text: split(text, ",").try_cast("array<bigint>"),
    )
    return [
        *parse_order_endpoints(),
        _get_field(3).try_cast("bigint").alias("duration"),
        when(_get_field(4) == "", array())
        .otherwise(split(_get_field(4), ","))
        .alias("requirements"),
        transform(package_values, to_package_struct).alias("packages"),
    ]


def order_encoding_error() -> Column:
    """Return an error code if a typed shipment cannot round-trip through an order line, otherwise null."""
    endpoints_valid = col("origin").rlike(WORD) & col("destination").rlike(WORD)
    requirements_valid = col("requirements").isNull() | forall(
        "requirements", lambda word: word.rlike(WORD)
    )
    checks = [
        ("bad_end", endpoints_valid),
        ("bad_duration", col("duration") >= 0),
        ("bad_requirement", requirements_valid),
        *(
            ("bad_packages", all_present_and_non_negative(name))
            for name in PACKAGE_FIELDS
        ),
    ]
    return coalesce(
        *(when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in checks)
    )


def encode_packages() -> Column:
    """Serialize a typed shipment's packages as the package field of an order line."""

    def encode_package(package: Column) -> Column:
        return concat_ws(",", *(package[name] for name in PACKAGE_FIELDS))

    return concat_ws(";", transform("packages", encode_package))


def encode_order() -> Column:
    """Serialize a typed shipment as an order line. Assumes ``order_encoding_error`` is null."""
    requirements = concat_ws(",", "requirements")
    return concat_ws(
        "\t", "origin", "destination", "duration", requirements, encode_packages()
    )


def is_location_line() -> Column:
    """Check whether a line has exactly two fields, as required for a location line."""
    return field_count() == 2


def location_parse_error() -> Column:
    """Return the parse error code for a location line as ``reason``, or null if it is well-formed."""
    return (
        when(field_count() < 2, "too_few_fields")
        .when(field_count() > 2, "too_many_fields")
        .alias("reason")
    )


def decode_location() -> list[Column]:
    """Parse ``location_code`` and ``region_code`` from a location line."""
    return [_get_field(1).alias("location_code"), _get_field(2).alias("region_code")]


def is_serializable_code(col_name: str) -> Column:
    """Check whether a code can be serialized: it must be non-null and contain no tabs or line breaks."""
    return col(col_name).isNotNull() & ~col(col_name).rlike(r"[\t\r\n]")
