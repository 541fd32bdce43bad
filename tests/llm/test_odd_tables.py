"""Test that every operator handles empty input and column name collisions."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from freightflow import llm
from freightflow.llm import corpus, quality
from freightflow.llm.bpe import Tokenizer, decode_tokens, encode_texts
from freightflow.llm.decontamination import find_contamination
from freightflow.llm.language import identify_languages, train_language_filters
from freightflow.llm.licenses import find_licenses
from freightflow.llm.line_dedup import dedup_lines
from freightflow.llm.ppm import score_ppm, train_ppm
from freightflow.llm.secret_scan import find_secrets
from freightflow.llm.simhash import group_near_duplicates
from freightflow.llm.substring_dedup import dedup_substrings
from freightflow.llm.unigram import score_unigrams, train_unigrams
from tests.helpers import rows
from tests.llm.corpora import documents, generate_text


def judge_quality(docs):
    signals = quality.measure_quality(docs)
    labels = docs.selectExpr("doc_id", "1 AS quality")
    return quality.apply_cutoffs(signals, quality.calibrate_cutoffs(signals, labels))


# Operators keyed by the space-separated names of the columns they add.
OPERATORS = {
    "lang_pred score": lambda docs: identify_languages(
        docs, train_language_filters(docs)
    ),
    "removed_lines": lambda docs: dedup_lines(docs, rarity_bits=6),
    "removed_spans": dedup_substrings,
    "secrets": find_secrets,
    "fingerprint component_id": group_near_duplicates,
    "token_ids decoded": lambda docs: decode_tokens(
        encode_texts(docs, Tokenizer.from_file()), Tokenizer.from_file()
    ),
    " ".join([*quality.SIGNALS, "base_failed", "kept"]): judge_quality,
    "benchmark_matches": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "n_words licenses": find_licenses,
    "ppm_score bits_per_symbol": lambda docs: score_ppm(docs, train_ppm(docs)),
    "n_tokens n_known unigram_score": lambda docs: score_unigrams(
        docs, train_unigrams(docs)
    ),
}
BUILT_IN_ONLY = ("removed_lines", "secrets")


def find_internal_column_names():
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    return set(re.findall(r'(?:alias\("|withColumn\("| AS )([a-z_]+)', source)) - {
        "doc_id",
        "text",
        "lang",
    }


@pytest.mark.parametrize("added", OPERATORS, ids=lambda added: added.split()[-1])
def test_empty_input_returns_empty_output(spark, added):
    docs = documents(spark, [])
    result = OPERATORS[added](docs)
    assert result.columns == docs.columns + added.split() and rows(result) == []


@pytest.mark.parametrize("added", OPERATORS, ids=lambda added: added.split()[-1])
def test_overwrites_output_columns_and_preserves_others(spark, added):
    extra_cols = {
        *find_internal_column_names(),
        *corpus.DOC_KEY,
        *added.split(),
        "_found",
        "_doc_rank",
        "a.b",
    }
    docs = documents(
        spark, [generate_text(1), generate_text(1) + " more", None]
    ).withColumns(dict.fromkeys(extra_cols, lit("mine")))
    result = [row.asDict() for row in OPERATORS[added](docs).collect()]
    assert len(result) == 3 and set(result[0]) == set(docs.columns)
    assert all(
        {name for name in row if row[name] == "mine"} == extra_cols - set(added.split())
        for row in result
    )


@pytest.mark.parametrize("added", BUILT_IN_ONLY)
def test_plans_have_no_python_udfs_or_cross_joins(spark, capsys, monkeypatch, added):
    original_save = corpus.save_as_table
    monkeypatch.setattr(
        corpus,
        "save_as_table",
        lambda *args, **kwargs: args[0].explain() or original_save(*args, **kwargs),
    )
    OPERATORS[added](
        documents(spark, [generate_text(1), generate_text(1) + " more"])
    ).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )
