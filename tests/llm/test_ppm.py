"""Test PPM and unigram scores against pure-Python reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from freightflow.llm.ppm import (
    BITS_PER_SYMBOL,
    N_SYMBOLS,
    language_model_scores,
    score_ppm,
    train_ppm,
)
from freightflow.llm.unigram import score_unigrams, train_unigrams
from tests.helpers import sort_nulls_last, rows
from tests.llm.corpora import (
    ASCII_WORD,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_text,
)

END_SYMBOL = 256


def extract_ngrams(text, order):
    symbols = [END_SYMBOL] * order + [*(text or "").encode(), END_SYMBOL]
    return zip(*(symbols[offset:] for offset in range(order + 1)))


def train_reference_ppm(train_texts, order):
    counts_by_context = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    ).items():
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += count

    @cache
    def probability(ngram):
        excluded, weight = set(), 1.0
        for start in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in counts_by_context[ngram[start:-1]].items()
                if symbol not in excluded
            }
            if counts:
                weight /= sum(counts.values()) + len(counts)
                if ngram[-1] in counts:
                    return weight * counts[ngram[-1]]
                weight *= len(counts)
                excluded |= counts.keys()
        return weight / (257 - len(excluded))

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def train_reference_unigram_model(train_texts):
    def tokenize(text):
        return [*ASCII_WORD.findall(ascii_lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    divisor = counts.total() + 0.1 * (len(counts) + 1)

    def score_text(text):
        freqs = [counts[token] for token in tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            sum(math.log10((count + 0.1) / divisor) for count in freqs),
        )

    return score_text


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0


def assert_close(result, expected):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert result == [
        tuple(map(approx_if_float, row)) for row in sort_nulls_last(expected)
    ]


def test_scores_all_documents_with_models_fit_on_training_split(
    spark, corpus_with, sample
):
    records = [
        (doc_id, is_held_out(doc_id), text)
        for doc_id, text, *_ in sample + EDGE_CASE_DOCUMENTS
    ]
    train_texts = [text for _, held_out, text in records if not held_out]
    unigrams = train_reference_unigram_model(train_texts)
    ppm = train_reference_ppm(train_texts, 4)
    expected = [
        (doc_id, held_out, *unigrams(text), ppm(text))
        for doc_id, held_out, text in records
    ]
    assert_close(
        rows(
            language_model_scores(
                spark, corpus_with(sample + EDGE_CASE_DOCUMENTS)
            ).drop("bits_per_symbol")
        ),
        expected,
    )


@pytest.mark.parametrize(("order", "frequent_grams"), [(0, 5), (2, 0), (5, 500)])
def test_escapes_and_exclusions_match_reference_across_orders(
    spark, as_if_large, order, frequent_grams
):
    train_texts = [
        "abracadabra",
        "abracadabra",
        "",
        generate_text(1, 300),
        generate_text(2, 100, "cc"),
    ]
    texts = [
        *train_texts,
        "abrabbra",
        "cad",
        None,
        generate_text(3, 80),
        generate_text(4, 40, "bb"),
    ]
    scored = score_ppm(
        documents(spark, texts),
        train_ppm(documents(spark, train_texts), order),
        frequent_grams,
    )
    assert_close(
        rows(scored, "doc_id", "ppm_score"),
        enumerate(map(train_reference_ppm(train_texts, order), texts)),
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    trie = train_ppm(documents(spark, ["abracadabra", "arcade"]), order=2)
    contexts = [
        (1 << BITS_PER_SYMBOL | first) << BITS_PER_SYMBOL | second
        for first, second in (b"ab", b"ra", b"xa", b"xx", (END_SYMBOL, END_SYMBOL))
    ]
    keys = spark.range(N_SYMBOLS).selectExpr(
        f"explode(array{tuple(contexts)}) AS context", "id"
    )
    scores = trie.scores(keys.selectExpr(f"context * {2**BITS_PER_SYMBOL} + id AS key"))
    sums = (
        scores.selectExpr(
            f"key >> {BITS_PER_SYMBOL} AS context", "pow(10, score) AS share"
        )
        .groupBy("context")
        .sum("share")
    )
    assert_close(rows(sums), [(context, 1.0) for context in contexts])


def test_unseen_text_has_lower_cross_entropy_than_shuffled_text(spark):
    text = generate_text("unseen", 200)
    trie = train_ppm(documents(spark, [generate_text(seed, 500) for seed in range(10)]))
    scored = score_ppm(
        documents(spark, [text, "".join(Random(0).sample(text, len(text)))]), trie
    )
    (_, original_bits), (_, shuffled_bits) = rows(scored, "doc_id", "bits_per_symbol")
    assert original_bits < 2.5 and shuffled_bits > 2 * original_bits


def test_rare_words_are_scored_by_a_join(spark, as_if_large, sample):
    records = sample[:60] + EDGE_CASE_DOCUMENTS
    unigrams = train_reference_unigram_model([text for _, text, _ in sample[:30]])
    model = train_unigrams(documents(spark, sample[:30]))
    scored = score_unigrams(documents(spark, records), model, frequent_words=100)
    result = rows(
        scored.selectExpr(
            "doc_id", "n_tokens", "n_known", str(model.n_tokens), "unigram_score"
        )
    )
    assert_close(result, [(record[0], *unigrams(record[1])) for record in records])


def test_empty_training_set_gives_uniform_distribution(spark, corpus_with):
    held_out_id = next(filter(is_held_out, range(100)))
    expected = held_out_id, True, 2, 0, 0, 0.0, -3 * math.log10(257), math.log2(257)
    assert_close(
        rows(language_model_scores(spark, corpus_with([(held_out_id, "ab")]))),
        [expected],
    )
