"""Build an inverted index of byte trigrams and compile regular expressions to Boolean queries on it.

Any match of ``passw(or)?d`` contains ``pas``, ``ass`` and ``ssw``, and either ``swd`` or all of ``swo``,
``wor`` and ``ord``. Only documents in the intersection of those postings can match (Cox, 2012). The index
and queries are lowercased, so they support both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Mapping
from re import _constants as node
from re import _parser as regex_syntax

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_set,
    inline,
    lit,
    lower,
    struct,
)

from freightflow.llm.corpus import DOC_KEY, doc_key
from freightflow.session import get_shuffle_partitions

# Queries are in disjunctive normal form: an OR of terms, where each term is an AND of trigrams.
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset({frozenset()})
MAX_ALTERNATIVES = 16
_BLOCK_SIZE = 2048


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match, or ``ANY_TEXT`` if no trigram is required.

    Constructs that are unsupported or have too many alternatives are omitted, which only adds false positives.
    """
    if re.search(r"\[[^\]]*(\[|&&)|\\[v0]", pattern):
        # Java parses nested character classes, vertical whitespace and octal escapes differently from Python.
        return ANY_TEXT
    try:
        return _analyze_sequence(regex_syntax.parse(pattern))[1]
    except re.error:
        return ANY_TEXT


def _analyze_sequence(items) -> tuple[set[str] | None, Query]:
    """Return all strings a concatenation can match (None if there are too many) and its trigram query."""
    strings, query, is_exact = {""}, ANY_TEXT, True
    for opcode, value in items:
        suffixes, node_query = _analyze_node(opcode, value)
        if suffixes is not None and len(strings) * len(suffixes) <= MAX_ALTERNATIVES:
            strings = {prefix + suffix for prefix in strings for suffix in suffixes}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(strings)),
                node_query if suffixes is None else ANY_TEXT,
            )
            strings, is_exact = suffixes or {""}, False
    return strings if is_exact else None, _and_queries(
        query, _query_from_strings(strings)
    )


def _analyze_node(opcode, value) -> tuple[set[str] | None, Query]:
    """Analyze one node of a parsed pattern. See ``_analyze_sequence`` for the return value."""
    if opcode is node.LITERAL and value < 128:
        return {chr(value).lower()}, ANY_TEXT
    if opcode in (node.AT, node.ASSERT, node.ASSERT_NOT):
        return {""}, ANY_TEXT
    if opcode is node.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is node.IN:
        return _analyze_alternation([[member] for member in value])
    if opcode is node.BRANCH:
        return _analyze_alternation(value[1])
    if opcode in (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if max_repeats == 1:
            return _analyze_alternation([body] if min_repeats else [body, []])
        return None, _analyze_sequence(list(body) * min(min_repeats, 3))[1]
    return None, ANY_TEXT


def _analyze_alternation(branches) -> tuple[set[str] | None, Query]:
    strings, queries = zip(*map(_analyze_sequence, branches))
    return None if None in strings else set().union(*strings), _simplify_query(
        frozenset().union(*queries)
    )


def _query_from_strings(strings: set[str]) -> Query:
    return _simplify_query(
        {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings}
    )


def _and_queries(left: Query, right: Query) -> Query:
    if min(len(left), len(right)) > 1 and len(left) * len(right) > MAX_ALTERNATIVES:
        return min(left, right, key=len)
    return _simplify_query(
        {left_term | right_term for left_term in left for right_term in right}
    )


def _simplify_query(terms) -> Query:
    """Drop redundant terms that are strict supersets of another term."""
    return frozenset(term for term in terms if not any(other < term for other in terms))


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the index: one (document key, ``trigram``) row per occurrence in the lowercased UTF-8 text.

    The index can be persisted for reuse. If used directly, it is generated and filtered to the query trigrams
    in a single pass.
    """
    texts = docs.where("octet_length(text) >= 3").select(
        *doc_key(), lower("text").cast("binary").alias("bytes")
    )
    block_starts = texts.selectExpr(
        "*", f"explode(sequence(1, length(bytes), {_BLOCK_SIZE})) AS at"
    )
    blocks = block_starts.selectExpr(
        *DOC_KEY, f"substring(bytes, at, {_BLOCK_SIZE + 2}) AS block"
    )
    positions = blocks.selectExpr(
        "*", "explode(sequence(1, greatest(length(block) - 2, 1))) AS at"
    )
    return positions.selectExpr(*DOC_KEY, "substring(block, at, 3) AS trigram")


def find_candidates(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the keys of documents that satisfy at least one query, with the ``names`` of the matching queries."""
    term_structs = [
        struct(*map(lit, (name, term_id, len(term), trigram.encode())))
        for name, query in queries.items()
        for term_id, term in enumerate(sorted(map(sorted, query)))
        for trigram in term
    ]
    term_array = array(*term_structs).cast(
        "array<struct<name: string, term: int, n_trigrams: int, trigram: binary>>"
    )
    terms = postings.sparkSession.range(1, numPartitions=1).select(inline(term_array))
    matched_postings = postings.join(broadcast(terms), "trigram", "semi").distinct()
    by_document = matched_postings.repartition(
        get_shuffle_partitions(postings.sparkSession), *DOC_KEY
    )
    match_counts = (
        by_document.join(broadcast(terms), "trigram")
        .groupBy(*DOC_KEY, "name", "term", "n_trigrams")
        .count()
    )
    return (
        match_counts.where("count = n_trigrams")
        .groupBy(*DOC_KEY)
        .agg(collect_set("name").alias("names"))
    )
