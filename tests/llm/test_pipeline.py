"""Test that each corpus pipeline stage applies its filter and retains clean documents."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from freightflow.llm.bpe import Tokenizer, decode_tokens
from freightflow.llm.corpus import keep, read_corpus
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, words

FOOTER = generate_text("footer", 12)
ITEM = generate_text("item", 30)
# Wrapping these words at different widths gives texts that pass line dedup but share a SimHash fingerprint.
BODY = words("body", 120)
REWRAPPED = [
    "\n".join(" ".join(BODY[i : i + width]) for i in range(0, 120, width))
    for width in (60, 15)
]
ENTRIES = [
    (1, f"{generate_text(1)}\n{FOOTER}"),
    (2, f"{generate_text(2, lang='cc')}\n{FOOTER} again", "cc"),
    (3, "ωμέγα ψυχή", None),
    (4, f"{generate_text(1)}\n{FOOTER}"),
    (5, REWRAPPED[0]),
    (6, REWRAPPED[1]),
    (7, f"{generate_text(7)} {ITEM} {generate_text(8)}"),
]


def test_each_stage_drops_expected_documents(spark, corpus_with):
    corpus_dir = corpus_with(ENTRIES, benchmark=[(1, ITEM)])
    conflicting_cols = dict.fromkeys(
        ["score", "row", "removed_lines", "doc_rank", "token_ids"], lit("mine")
    )
    docs = read_corpus(spark, corpus_dir).withColumns(conflicting_cols)
    input_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, corpus_dir)).frame
        assert docs.dtypes == input_dtypes
        remaining_ids.append([doc_id for doc_id, in rows(docs, "doc_id")])
    assert remaining_ids == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 5, 7],
        [1, 2, 5],
    ]
    assert rows(docs.where("n_chars <> length(text)")) == []

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert rows(
        decode_tokens(tokens, Tokenizer.from_file()).selectExpr(
            "doc_id", "string(decoded)"
        )
    ) == [ENTRIES[0], (2, generate_text(2, lang="cc")), ENTRIES[4]]


def test_edge_case_documents_end_to_end(spark, corpus_with):
    """Letterless and mixed-script texts fail the language filter, and the three copies are deduplicated to one."""
    result = corpus_pipeline.run(spark, corpus_with(EDGE_CASE_DOCUMENTS))
    assert rows(
        result.where("doc_id IS NULL OR doc_id BETWEEN 9000 AND 9999"),
        "doc_id",
        "round_trip_ok",
    ) == [(doc_id, True) for doc_id in (9006, 9007, 9008, 9009, 9009, None)]


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([0, 4, 1, 4, 4])))
def test_each_stage_handles_null_rows(spark, corpus_with, number, n_rows):
    _, stage = corpus_pipeline.STAGES[number]
    corpus_dir = corpus_with(
        [(None, None, None), (None, None, None), (1, "", None), (2, " ", "aa")],
        benchmark=[(1, ITEM)],
    )
    assert (
        len(stage(spark, read_corpus(spark, corpus_dir), corpus_dir).collect())
        == n_rows
    )


def test_empty_corpus_returns_empty_output(spark, corpus_with):
    assert rows(corpus_pipeline.run(spark, corpus_with([]))) == []
