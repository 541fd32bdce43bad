"""Test quality signals against a pure-Python reference, and the false rejection bound of the calibrated cutoffs.

The low-quality documents are synthetic.
"""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from freightflow.llm.quality import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    measure_quality,
    quality_verdicts,
)
from freightflow.sources.tables import literal_table
from tests.helpers import sort_nulls_last, rows
from tests.llm.corpora import ASCII_WORD, EDGE_CASE_DOCUMENTS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_features(text):
    words = ASCII_WORD.findall(text)
    lines = [line for line in text.split("\n") if ASCII_WORD.search(line)]
    ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {
        i + offset
        for i in range(len(words))
        if ngram_counts[tuple(words[i : i + 5])] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_text_with_symbols(count):
    return generate_text("host", 100) + "#" * count


def test_signals_and_base_rules_match_reference(spark, corpus_with, sample):
    repetitive_texts = [
        f"a b c d e {generate_text(2, n_words)} a b c d e" for n_words in (39, 40)
    ]
    boundary_texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *repetitive_texts,
        "x\nx\nx \n",
    ]
    records = [*sample, *EDGE_CASE_DOCUMENTS, *enumerate(boundary_texts, 1000)]
    expected = [
        (doc_id, *reference_base_features(text or "")) for doc_id, text, *_ in records
    ]
    assert [row[-1] for row in expected[-5:]] == [True, False, True, False, True]
    assert rows(quality_verdicts(spark, corpus_with(records))) == sort_nulls_last(
        (*row, not row[-1]) for row in expected
    )


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 200), (40, 900), (7, 7)]
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    terms = (
        math.comb(trials, count) * 0.05**count * 0.95 ** (trials - count)
        for count in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(sum(terms), rel=1e-9)


def test_more_strata_require_larger_samples(spark):
    """With no rejections, a 5% bound at 95% confidence requires 59 good documents, or 72 each with two strata."""
    stratum_sizes = {"aa": 71, None: 72}
    records = [
        (i, make_text_with_symbols(0), lang)
        for i, lang in enumerate(Counter(stratum_sizes).elements())
    ]
    low_quality_records = [
        (500, make_text_with_symbols(300), "aa"),
        (501, make_text_with_symbols(300), None),
    ]
    signals = measure_quality(
        documents(spark, [*records, *records, *low_quality_records])
    )
    labels = literal_table(
        spark,
        LABELS_SCHEMA,
        [
            *((doc_id, 1) for doc_id, _, _ in records),
            (0, 1),
            (1, 0),
            (500, None),
            (None, 1),
        ],
    )
    assert rows(
        calibrate_cutoffs(signals.where("lang = 'aa'"), labels), "stratum", "n_good"
    ) == [("aa", 71)]

    cutoffs = calibrate_cutoffs(signals, labels)
    assert rows(cutoffs, "stratum", "n_good", "p_value") == [
        (None, 72, pytest.approx(0.95**72))
    ]
    assert rows(apply_cutoffs(signals, cutoffs).where("NOT kept"), "doc_id") == [(501,)]


def test_held_out_false_rejection_rate_is_bounded_per_stratum(spark, as_if_large):
    rng = Random(1)
    doc_specs = [
        (lang, scale, is_good)
        for lang, scale in (("aa", 3), ("bb", 20))
        for is_good in (1, 1, 0)
    ] * 900
    records = [
        (
            i,
            make_text_with_symbols(
                round(scale * (rng.expovariate(1) + 2.5 * (1 - is_good)))
            ),
            lang,
        )
        for i, (lang, scale, is_good) in enumerate(doc_specs)
    ]
    n_labeled = len(doc_specs) // 2
    signals = measure_quality(documents(spark, records))
    cutoffs = calibrate_cutoffs(
        signals,
        literal_table(
            spark, LABELS_SCHEMA, [(i, doc_specs[i][2]) for i in range(n_labeled)]
        ),
    )
    kept_by_id = dict(
        apply_cutoffs(signals, cutoffs).select("doc_id", "kept").collect()
    )
    for spec in set(doc_specs):
        rejection_rate = np.mean(
            [
                not kept_by_id[i]
                for i in range(n_labeled, len(doc_specs))
                if doc_specs[i] == spec
            ]
        )
        assert 0.01 < rejection_rate <= 0.05 if spec[2] else rejection_rate > 0.2


def test_rejects_low_quality_documents_in_strata_with_enough_labels(spark, medium_dir):
    tables = [
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    labeled_results = (
        quality_verdicts(spark, medium_dir)
        .join(tables[0], "doc_id")
        .join(tables[1], "doc_id")
    )
    pass_rates = (
        labeled_results.where("lang = 'en' AND NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    (_, bad_pass_rate), (_, good_pass_rate) = rows(pass_rates)
    assert bad_pass_rate < 0.2 and good_pass_rate > 0.95
