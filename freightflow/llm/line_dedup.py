"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark SQL functions."""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    contains,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from freightflow.llm import unrolled
from freightflow.llm.corpus import DOC_KEY, join_on_doc_key, doc_key, keep, read_corpus
from freightflow.llm.set_similarity import (
    RARITY_BITS,
    JaccardThreshold,
    find_near_duplicate_sets,
)

MIN_SIMILARITY = 0.8
_OTHER_WHITESPACE = "\t\v\f\r"


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Remove near-duplicates of earlier lines from ``text``, and add their line numbers as ``removed_lines``.

    Lines are LF-delimited and numbered from 0. They are lowercased and tokenized on ASCII whitespace, and two
    lines are near-duplicates if the Jaccard similarity of their token sets is at least ``min_similarity``.
    The earlier line may be in the same document, and it counts even if it is itself removed. Token
    frequencies are counted in ``2 ** rarity_bits`` hash buckets, which only affects performance.

    Lines without tokens are kept, and null and empty texts are returned unchanged. Documents are ordered
    by id (nulls last), then by text hash; rows with the same id and hash get the same result. No rows are
    dropped, and an existing ``removed_lines`` column is overwritten.
    """
    threshold = JaccardThreshold(Fraction(min_similarity).limit_denominator(10**6))
    duplicate_lines = find_near_duplicate_sets(
        _build_token_sets(docs), threshold, rarity_bits
    ).select("place.*")
    duplicates_by_doc = duplicate_lines.groupBy(*DOC_KEY).agg(
        expr("sort_array(collect_set(line_no)) AS numbers")
    )
    annotated_docs = join_on_doc_key(
        docs,
        keep(duplicates_by_doc),
        lambda row: {"removed_lines": coalesce(row["numbers"], array())},
    )
    return annotated_docs.withColumn(
        "text", _remove_lines(col("text"), col("removed_lines"))
    )


def _build_token_sets(docs: DataFrame) -> DataFrame:
    """Return the corpus position (``place``) and hashed ``tokens`` of every non-blank line."""
    # Byte searches and literal splits are several times faster than regexes, and most texts have no other whitespace.
    lowercased = F.lower("text")
    text_bytes = col("text").cast("binary")
    has_other_whitespace = reduce(
        or_, (contains(text_bytes, lit(char.encode())) for char in _OTHER_WHITESPACE)
    )
    normalized = when(
        has_other_whitespace, regexp_replace(lowercased, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(lowercased)
    numbered_lines = posexplode(split(normalized, "\n")).alias("line_no", "line")
    lines = (
        docs.select(*doc_key(), "text")
        .select(*DOC_KEY, numbered_lines)
        .where("trim(line) <> ''")
    )
    tokenized = lines.select(
        struct(*DOC_KEY, "line_no").alias("place"), split("line", " ").alias("words")
    )
    token_hashes = unrolled.transform("words", "xxhash64({})".format)
    return tokenized.select(
        "place", array_except(token_hashes, array(xxhash64(lit("")))).alias("tokens")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the sorted ``line_numbers`` by concatenating the ranges between them, in linear time."""
    lower_bounds = array_prepend(line_numbers, -1)
    upper_bounds = array_append(line_numbers, lit(None).cast("int"))

    def concat_remaining_lines(lines: Column) -> Column:
        def slice_between(lower: Column, upper: Column) -> Column:
            upper = coalesce(upper, size(lines))
            return when(
                upper > lower + 1,
                transform(sequence(lower + 1, upper - 1), lambda i: get(lines, i)),
            )

        return array_join(
            flatten(array_compact(zip_with(lower_bounds, upper_bounds, slice_between))),
            "\n",
        )

    # The single-element array binds the split text to a lambda variable, so the split is evaluated only once.
    return when(size(line_numbers) == 0, text).otherwise(
        transform(array(split(text, "\n")), concat_remaining_lines)[0]
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines that are near-duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(size(removed_lines)) AS n_removed",
        "array_join(removed_lines, ',') AS removed_lines",
        "text",
    )
