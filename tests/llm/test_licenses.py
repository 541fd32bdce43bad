"""Test license detection against a brute-force search of word spans. The notices and misspellings are synthetic."""

import re
from random import Random

import pytest

from freightflow.llm.licenses import (
    BASE_NOTICES,
    NOTICES,
    Notice,
    NoticeMatcher,
    license_notices,
)
from tests.helpers import edit_distance, sort_nulls_last, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, ascii_lower

MATCHER = NoticeMatcher(NOTICES)
TEXTS = [
    "CC BY-NC cc_by_nc; Under  the\nMIT license (Apache License, Version 2.0)",
    "thunder the mit license, under the mit licenses, cc by ncé, apache license version 21",
    "under the mit license",
    "under the mit license " * 500,
]


def find_notices(text):
    return [
        (label, edits, text[start:end])
        for label, _, edits, _, start, end in MATCHER.findings(text.encode())
    ]


def test_base_notice_positions_match_exact_phrase_search(spark, corpus_with, sample):
    records = [*sample, *EDGE_CASE_DOCUMENTS, *enumerate(TEXTS, 1000)]
    expected = []
    for doc_id, text, *_ in records:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        phrases = [(notice.label, notice.phrase.split()) for notice in BASE_NOTICES]
        matches = {
            i: label
            for label, phrase in phrases
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    result = rows(license_notices(spark, corpus_with(records)))
    assert [row[:6] for row in result] == sort_nulls_last(expected)
    for *_, base_labels, labels, score in result:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.85 < score <= 1 if labels else score == 0


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 é: Under the MIT Licence.", [("mit", 1, "Under the MIT Licence")]),
        (
            "Apche Licensse - Version 2.0",
            [("apache-2", 2, "Apche Licensse - Version 2")],
        ),
        ("Allrights reserved", [("all-rights-reserved", 1, "Allrights reserved")]),
        (
            "a GNU Lesser General Public License b",
            [("lgpl", 0, "GNU Lesser General Public License")],
        ),
        ("Apache License, Version 1.1", []),
        ("under the MPL license", []),
        ("cc by mc", []),
    ],
)
def test_reports_spans_and_edit_distances(text, expected):
    assert find_notices(text) == expected


def test_seed_filter_finds_all_matches_within_max_edits():
    notice = Notice("x", "mozilla public license", 3)
    rng = Random(0)
    n_found = 0
    matcher = NoticeMatcher([notice])
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 7)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "l", "x", " "])
        words = [
            *rng.choice([[], ["public", "a"]]),
            *"".join(chars).split(),
            *rng.choice([[], ["e"]]),
        ]
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        edits = [finding[2] for finding in matcher.findings(" ".join(words).encode())]
        assert edits == ([min_distance] if min_distance <= notice.max_edits else [])
        n_found += len(edits)
    assert 150 < n_found < 290


@pytest.mark.parametrize(
    ("phrase", "max_edits"), [("Capital", 0), ("two  spaces", 0), ("", 0), ("ab", 2)]
)
def test_rejects_unsearchable_phrases(phrase, max_edits):
    with pytest.raises(ValueError):
        Notice("x", phrase, max_edits)
