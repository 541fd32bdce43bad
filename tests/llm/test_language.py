"""Test language identification on held-out documents and against exact n-gram sets."""

import zlib
from random import Random

import numpy as np
import pytest

from freightflow.llm import language
from freightflow.llm.language import (
    document_languages,
    drop_unknown_languages,
    train_language_filters,
)
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SYLLABLES, documents, generate_text

TRAINING = [
    (i, generate_text(i, 200, lang), lang) for i, lang in enumerate([*SYLLABLES] * 4)
]


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(documents(spark, TRAINING))


def reference_ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    return [
        word[i : i + size]
        for word in padded
        for size in (2, 3, 4)
        for i in range(len(word) - size + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_langs = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    result = document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert len(result) == len(true_langs) and all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


def test_held_out_documents_are_excluded_from_training(spark, corpus_with):
    held_out_id = next(
        doc_id
        for doc_id in range(100, 200)
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    corpus_dir = corpus_with(
        [*TRAINING, *EDGE_CASE_DOCUMENTS, (held_out_id, "ωμέγα ωμέγα", "el")]
    )
    result = document_languages(spark, corpus_dir).collect()
    assert len(result) == len(TRAINING) + len(EDGE_CASE_DOCUMENTS) + 1
    assert {row.lang_pred for row in result} == {*SYLLABLES, "und"}
    undetermined = {row.doc_id: row.score for row in result if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys(range(9001, 9005), 0)


def test_score_is_fraction_of_known_ngrams(filters):
    known_ngrams = {
        ngram
        for _, text, lang in TRAINING
        if lang == "cc"
        for ngram in reference_ngrams(text)
    }
    text = generate_text("new", 30, "cc").upper() + " жжж щука"
    expected = np.mean([ngram in known_ngrams for ngram in reference_ngrams(text)])
    assert list(filters.identify([text.encode()])) == [
        ("cc", pytest.approx(expected, abs=1e-6))
    ]


def test_prediction_uses_full_text_and_is_independent_of_batch(filters):
    mixed_text = generate_text(1, 3000, "aa") + " " + generate_text(2, 30_000, "bb")
    texts = [text.encode() for text in ("a", mixed_text, "", generate_text(3, 5, "cc"))]
    batch_predictions = list(filters.identify(texts))
    assert batch_predictions == [next(filters.identify([text])) for text in texts]
    assert [lang for lang, _ in batch_predictions[1:]] == ["bb", "und", "cc"]


def test_score_is_corrected_for_false_positive_rate(spark):
    undersized_filters = train_language_filters(
        documents(spark, TRAINING), n_slots=1024
    )
    rng = Random(0)
    unknown_text = "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψωאבגדהוזחטי ", k=20_000))
    assert undersized_filters.false_positive_rates.min() > 0.3
    assert next(undersized_filters.identify([unknown_text.encode()]))[1] < 0.15


def test_supports_more_than_eight_languages(spark):
    texts = {
        f"l{lang_index:02}": "".join(
            chr(0x4E00 + 10 * lang_index + i) for i in range(10)
        )
        for lang_index in range(20)
    }
    model = train_language_filters(
        documents(spark, [(0, text, lang) for lang, text in texts.items()]),
        n_slots=1 << 16,
    )
    assert [
        lang for lang, _ in model.identify([text.encode() for text in texts.values()])
    ] == list(texts)


def test_ties_are_broken_alphabetically(spark):
    model = train_language_filters(
        documents(spark, [(1, "same text", "zz"), (2, "same text", "mm")])
    )
    assert list(model.identify([b"same"])) == [("mm", 1.0)]


def test_drops_documents_in_unknown_languages(spark, filters):
    docs = documents(spark, [generate_text("fresh"), "ωμέγα ψ", "12345", None])
    assert rows(drop_unknown_languages(docs, filters), "doc_id") == [(0,)]
    assert rows(
        drop_unknown_languages(docs, train_language_filters(docs.limit(0))), "doc_id"
    ) == [(0,), (1,)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError):
        train_language_filters(documents(spark, TRAINING))
