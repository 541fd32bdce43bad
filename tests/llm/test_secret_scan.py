"""Test secret scanning against a plain regex scan. All credentials in this file are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightflow.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    secret_spans,
)
from freightflow.llm.trigram_index import (
    ANY_TEXT,
    find_candidates,
    build_trigram_postings,
    build_trigram_query,
)
from tests.helpers import sort_nulls_last, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

HEX = "0123456789abcdef" * 2
TEXTS = [
    f"😀é token = \"{HEX}\" and PassWord:abcdefgh, api_key=short, APIKEY'  :  'a+b/c_d.e=f",
    "token=token: abcdefghij secret=1234567 passwd=12345678",
    f"AKIA{'A' * 11} AKIA{'B' * 12}x akia{'C' * 16} {HEX[:31]} g{HEX}{HEX}",
    "toKen=abcdefgh ſecret=abcdefgh",
    f"ghp_{'x' * 36} xoxb-{'1' * 10} AIza{'y' * 35} Bearer {'z' * 32} ftp://me:pw@host",
    f"-----BEGIN RSA PRIVATE KEY----- eyJ{'h' * 8}.eyJ{'p' * 8}.sig",
    *(f"{'.' * padding}passwd=abcdefgh" for padding in range(2042, 2050)),
    f"{HEX} " * 3000,
]


def reference_spans(text, rules):
    matches = [
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [span for _, _, span in sorted(matches)]


def matches_trigram_query(text, query):
    return any(all(trigram in text.lower() for trigram in term) for term in query)


def test_indexed_scan_matches_full_scan(spark, as_if_large, corpus_with, sample):
    records = [*sample, *EDGE_CASE_DOCUMENTS, *enumerate(TEXTS, 1000)]
    expected = []
    for doc_id, text, *_ in records:
        base_spans = reference_spans(text, BASE_RULES)
        counts = [
            sum(span.startswith(rule.kind) for span in base_spans)
            for rule in BASE_RULES
        ]
        digest = sha256(",".join(base_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, ",".join(reference_spans(text, RULES)))
        )
    assert all(any(f"{rule.kind}:" in row[-1] for row in expected) for rule in RULES)
    assert rows(secret_spans(spark, corpus_with(records))) == sort_nulls_last(expected)


@pytest.mark.parametrize(
    ("pattern", "terms"),
    [
        ("AKIA[A-Z0-9]+", [{"aki", "kia"}]),
        ("ab(c|d)", [{"abc"}, {"abd"}]),
        ("abc.*xyz", [{"abc", "xyz"}]),
        ("ab_?cd", [{"abc", "bcd"}, {"ab_", "b_c", "_cd"}]),
        ("(ab){2,}", [{"aba", "bab"}]),
        ("[0-9a-f]{32}", [set()]),
        ("abc|x", [set()]),
        ("(abc)*", [set()]),
        ("(?!abc)x", [set()]),
        (r"abc\p{L}", [set()]),
        ("ab[c[d]]", [set()]),
    ],
)
def test_builds_trigram_query_from_regex(pattern, terms):
    assert build_trigram_query(pattern) == set(map(frozenset, terms))


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "cab", "[ab]", "[^a]", "[a-c]", ".", "é"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map("(?:{0[0]}|{0[1]})".format),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{0}", "{4,5}"])).map(
            "({0[0]}){0[1]}".format
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(pattern=PATTERNS, data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_trigram_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_only_documents_with_all_trigrams_of_a_term_are_candidates(spark):
    docs = documents(
        spark,
        [
            "SECRET",
            "sec ecr cre",
            "ret cre ecr sec",
            "akia secrets",
            generate_text(1),
            None,
        ],
    )
    queries = {
        "secret": build_trigram_query("secret"),
        "access": build_trigram_query("AKIA.+"),
    }
    candidates = find_candidates(build_trigram_postings(docs), queries).selectExpr(
        "doc_rank", "sort_array(names)"
    )
    assert rows(candidates) == [
        (0, ["secret"]),
        (2, ["secret"]),
        (3, ["access", "secret"]),
    ]


def test_indexed_rules_scan_only_candidates_from_stored_index(spark, tmp_path):
    docs = documents(spark, [f"token={HEX}"] * 2)
    build_trigram_postings(docs.where("doc_id = 0")).distinct().write.parquet(
        f"{tmp_path}/index"
    )
    result = find_secrets(docs, postings=spark.read.parquet(f"{tmp_path}/index"))
    assert rows(result, "doc_id", "secrets.kind") == [
        (0, ["assign", "hex"]),
        (1, ["hex"]),
    ]


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    assert build_trigram_query(r"\d{4}") == ANY_TEXT
    result = find_secrets(
        documents(spark, ["1234 x 5678"]), [SecretRule("pin", r"\d{4}")]
    )
    assert rows(result, "secrets") == [([("pin", 0, 4), ("pin", 7, 11)],)]
