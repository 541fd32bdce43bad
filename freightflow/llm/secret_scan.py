"""Detect credentials in document text using only built-in Spark SQL functions.

Each rule's regex is compiled to a trigram index query and evaluated only on the candidate documents that
the query returns. A rule with no required trigrams falls back to scanning every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    expr,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    size,
    split,
    struct,
    transform,
    when,
)

from freightflow.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    doc_key,
    keep,
    read_corpus,
    sha256,
    spans_as_text,
)
from freightflow.llm.trigram_index import (
    ANY_TEXT,
    find_candidates,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one ``kind`` of secret, defined by a Java regex ``pattern``.

    A match is reported only if capture ``group`` has at least ``min_length`` characters. The pattern must
    not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{32,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with each full match's ``kind``, ``start`` and ``end``, sorted by start, then rule.

    Offsets are zero-based code points with an exclusive end. Each rule finds its leftmost non-overlapping
    matches before the minimum length is applied; matches from different rules may overlap. ``postings``
    is an optional precomputed ``build_trigram_postings`` index of these documents.

    Null and empty texts have no secrets. The result depends only on the text, so it is unaffected by null or
    duplicate ids and duplicate rows. An existing ``secrets`` column is overwritten.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be at least one rule, and one rule per kind")
    index_queries = {
        kind: query for kind, query in queries.items() if query != ANY_TEXT
    }
    candidates = keep(
        find_candidates(
            build_trigram_postings(docs) if postings is None else postings,
            index_queries,
        )
    )

    texts = join_on_doc_key(
        docs.select("doc_id", "text"), candidates, lambda row: {"kinds": row["names"]}
    )
    match_columns = [
        (
            when(array_contains("kinds", rule.kind), _find_rule_matches(rule))
            if rule.kind in index_queries
            else _find_rule_matches(rule)
        )
        for rule in rules
    ]
    rule_matches = texts.select(*doc_key(), array(*match_columns).alias("lists"))
    spans = _compute_spans(
        rule_matches.select(
            *DOC_KEY, posexplode_outer("lists").alias("rule", "matches")
        ),
        list(queries),
    )
    return join_on_doc_key(
        docs, keep(spans), lambda row: {"secrets": coalesce(row["spans"], array())}
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return each match's preceding ``gap`` length, its ``length`` and whether it meets ``min_length`` (``counts``)."""
    pattern = lit(rule.pattern)
    gaps = transform(split("text", pattern), length).alias("gap")
    lengths = transform(regexp_extract_all("text", pattern, 0), length).alias("length")
    groups = regexp_extract_all("text", pattern, rule.group)
    meets_min_length = transform(
        groups, lambda group: length(group) >= rule.min_length
    ).alias("counts")
    return when(
        regexp_like("text", pattern), arrays_zip(gaps, lengths, meets_min_length)
    )


def _compute_spans(rule_matches: DataFrame, kinds: list[str]) -> DataFrame:
    """Convert gap and match lengths to offsets using a running sum per document and rule."""
    matches = rule_matches.select(
        *DOC_KEY, "rule", posexplode("matches").alias("number", "match")
    ).distinct()
    window = Window.partitionBy(*DOC_KEY, "rule").orderBy("number")
    offsets = matches.withColumn(
        "end", F.sum(col("match.gap") + col("match.length")).over(window).cast("int")
    )
    sorted_spans = expr(
        "sort_array(collect_list(struct(end - match.length AS start, rule, end)))"
    )

    def label_span(span: Column) -> Column:
        kind = lit(kinds)[span["rule"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return (
        offsets.where("match.counts")
        .groupBy(*DOC_KEY)
        .agg(transform(sorted_spans, label_span).alias("spans"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus per-kind counts and a SHA-256 digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha256(
            spans_as_text(filter_by_kind(*base_kinds), "kind", "start", "end")
        ).alias("base_sha256"),
        spans_as_text(col("secrets"), "kind", "start", "end").alias("spans"),
    )
