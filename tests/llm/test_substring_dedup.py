"""Tests for substring deduplication, using a set-based reference implementation and embedded duplicate passages."""

import re
from random import Random

import pytest

from freightflow.llm.approximate_match import merged
from freightflow.llm.substring_dedup import (
    PARAGRAPH_BREAK,
    TextSegmenter,
    dedup_substrings,
    deduplicated_passages,
)
from tests.helpers import sort_nulls_last, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, words


def run_substring_dedup(spark, texts, segmenter=TextSegmenter()):
    result = dedup_substrings(documents(spark, texts), segmenter)
    return [
        (text, list(map(tuple, spans)))
        for _, text, spans in rows(result, "doc_id", "text", "removed_spans")
    ]


def normalise_text(text):
    tokens = tuple(re.findall(r"[^\W_]+", text.lower()))
    return tokens, "" if tokens else "".join(text.split())


@pytest.mark.parametrize(
    "floor", [{}, {"min_words": 3}], ids=["default", "three_words"]
)
def test_line_dedup_matches_reference_implementation(spark, as_if_large, sample, floor):
    seen_lines = set()
    seen_texts = set()
    expected = []
    for _, text, _ in sample:
        deduped_text, spans = "", []
        for line in re.finditer(r".*\n?", text):
            line_key = normalise_text(line[0])
            if (
                any(line_key)
                and len(line_key[0]) >= floor.get("min_words", 0)
                and line_key in seen_lines
            ):
                spans.append(line.span())
            else:
                deduped_text += line[0]
            seen_lines.add(line_key)
        if text.strip() and normalise_text(text) in seen_texts:
            deduped_text, spans = "", [(0, len(text))]
        seen_texts.add(normalise_text(text))
        expected.append((deduped_text, merged(spans)))
    assert any(spans for _, spans in expected)
    assert (
        run_substring_dedup(spark, sample, TextSegmenter(passage_words=None, **floor))
        == expected
    )


def test_removes_duplicate_lines_regardless_of_length(spark, corpus_with):
    texts = [
        "one\n\ntwo more words\n* * *\nfirst",
        "second\n\nONE!\n***\ntwo more words\n---\nsecond",
    ]
    assert rows(deduplicated_passages(spark, corpus_with(texts)), "doc_id", "text") == [
        (0, texts[0]),
        (1, "second\n\n---\n"),
    ]


def test_removes_all_text_from_short_duplicate_documents(spark):
    originals = ["one two\n\nthree", "?!", " \n", " \n"]
    duplicates = ["one two\n\nthree", "One\ntwo three.", "?!"]
    expected = [
        *((text, []) for text in originals),
        *(("", [(0, len(text))]) for text in duplicates),
    ]
    assert run_substring_dedup(spark, originals + duplicates) == expected


def test_paragraphs_match_on_normalised_words_and_are_removed_by_original_offsets(
    spark,
):
    texts = ["Één two\nthree.\n\nshort", "😀 first\n \nÉÉN,  TWO - three\n\n\nshort"]
    assert run_substring_dedup(
        spark, texts, TextSegmenter(PARAGRAPH_BREAK, min_words=2)
    ) == [
        (texts[0], []),
        ("😀 first\n \nshort", [(10, 30)]),
    ]


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = [f"p{word}" for word in words("passage", 50)]
    rng = Random(0)
    contexts = [
        (words(i, rng.randint(0, 70)), words(f"after {i}", rng.randint(1, 70)))
        for i in range(40)
    ]
    texts = [" ".join([*prefix, *passage, *suffix]) for prefix, suffix in contexts]
    first, *rest = run_substring_dedup(spark, texts)
    assert first == (texts[0], [])
    for (prefix, suffix), (text, spans) in zip(contexts[1:], rest):
        assert (
            len(spans) == 1 and sum(word.startswith("p") for word in text.split()) <= 10
        )
        assert [
            word for word in text.split() if not word.startswith("p")
        ] == prefix + suffix


def test_self_repeating_text_keeps_first_window(spark):
    ((text, _),) = run_substring_dedup(spark, ["echo " * 500])
    assert 40 <= len(text.split()) <= 50


def test_handles_edge_case_documents(spark, corpus_with):
    duplicate = generate_text("twice")
    unchanged = [
        (doc_id, 0, "", text)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        if (doc_id, text) != (None, duplicate)
    ]
    expected = [*unchanged, (None, len(duplicate), f"0:{len(duplicate)}", "")]
    assert rows(
        deduplicated_passages(spark, corpus_with(EDGE_CASE_DOCUMENTS))
    ) == sort_nulls_last(expected)


def test_rejects_slack_equal_to_passage_length():
    with pytest.raises(ValueError):
        TextSegmenter(passage_words=10, slack=10)
