"""Test byte-level BPE encoding against tiktoken and verify the encode/decode round trip."""

from hashlib import sha256
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from freightflow.llm import bpe
from freightflow.llm.bpe import Tokenizer, decode_tokens, encode_texts, token_round_trip
from freightflow.llm.pretokens import SPLIT_PATTERN, split_words
from freightflow.sources.tables import literal_table
from tests.helpers import sort_nulls_last, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_split_matches_regex(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert split_words([text.encode() for text in texts]).to_pylist() == expected


EDGE_CASE_TEXT = st.text(" '''strevmld\n\0\x1c\x85\xa0é日1²!😀")
UNICODE_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]))


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT | UNICODE_TEXT, max_size=4))
def test_split_words_matches_regex(texts):
    assert_split_matches_regex(texts)


def test_split_words_matches_regex_for_all_short_texts():
    assert_split_matches_regex(
        ["".join(chars) for chars in product(" \n'slre1é", repeat=5)]
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(text=st.text("aaeeinrst", max_size=200) | EDGE_CASE_TEXT | UNICODE_TEXT)
def test_encode_word_matches_tiktoken(tokenizer, library_ids, text):
    (words,) = split_words([text.encode()]).to_pylist()
    assert sum(map(tokenizer.encode_word, words), []) == library_ids(text)


def test_round_trip_hashes_token_ids_and_decoded_bytes(
    spark, corpus_with, sample, library_ids
):
    records = [*sample, *EDGE_CASE_DOCUMENTS, (1000, "<|endoftext|>")]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in (
            (record[0], record[1] or "", library_ids(record[1])) for record in records
        )
    ]
    assert rows(token_round_trip(spark, corpus_with(records))) == sort_nulls_last(
        expected
    )


@pytest.mark.parametrize("frequent_words", [0, 300])
def test_joined_and_broadcast_words_are_reassembled(
    spark, as_if_large, sample, tokenizer, library_ids, frequent_words
):
    records = [*sample[:50], *EDGE_CASE_DOCUMENTS]
    encoded = encode_texts(documents(spark, records), tokenizer, frequent_words)
    assert rows(encoded, "doc_id", "token_ids") == sort_nulls_last(
        (record[0], library_ids(record[1])) for record in records
    )


@pytest.mark.parametrize("frequent_words", [0, 300])
def test_unique_doc_ids_regroup_words_in_one_shuffle(
    spark, as_if_large, capsys, tokenizer, library_ids, frequent_words
):
    records = list({record[0]: record for record in EDGE_CASE_DOCUMENTS}.values())
    encoded = encode_texts(documents(spark, records), tokenizer, frequent_words)
    encoded.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 2
        and "collect_set" in plan
        and "text_hash" not in plan
        and "Sort" not in plan
    )
    assert rows(encoded, "doc_id", "token_ids") == sort_nulls_last(
        (record[0], library_ids(record[1])) for record in records
    )


@pytest.mark.parametrize(
    "doc_ids", [(None, 1), (None, None), (None, 2**63 - 1), (1, 1)]
)
def test_documents_with_null_or_duplicate_ids_are_encoded_separately(
    spark, tokenizer, library_ids, doc_ids
):
    records = [*zip(doc_ids, [generate_text(1), generate_text(2)]), (5, None), (6, "")]
    encoded = encode_texts(documents(spark, records), tokenizer, frequent_words=0)
    assert rows(encoded, "doc_id", "token_ids") == sort_nulls_last(
        (doc_id, library_ids(text)) for doc_id, text in records
    )


def test_partition_count_scales_with_rare_word_volume(
    spark, as_if_large, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "_GROUPED_BYTES_PER_TASK", 2000)
    small_df, large_df = (
        encode_texts(
            documents(spark, [generate_text(1)] * n), tokenizer, frequent_words=0
        )
        for n in (1, 4)
    )
    assert small_df.rdd.getNumPartitions() < large_df.rdd.getNumPartitions()


@pytest.mark.parametrize(
    ("highest", "id_type"),
    [(2**16 - 1, "smallint"), (2**16, "int"), (2**31 - 1, "int")],
)
def test_ids_are_shuffled_as_smallints_if_they_fit(
    spark, as_if_large, capsys, highest, id_type
):
    tokenizer = Tokenizer({b"a": 0, b"b": 2**15, b" ": highest})
    encoded = encode_texts(
        documents(spark, ["ab a a a b", None]), tokenizer, frequent_words=1
    )
    encoded.explain("formatted")
    assert (
        f"ids:array<{id_type}>" in capsys.readouterr().out
        and dict(encoded.dtypes)["token_ids"] == "array<int>"
    )
    assert rows(encoded, "doc_id", "token_ids") == [
        (0, [0, 2**15, *[highest, 0] * 3, highest, 2**15]),
        (1, []),
    ]


def test_unknown_ids_decode_to_null_and_partial_characters_to_bytes(spark, tokenizer):
    token_id_lists = [
        [],
        [tokenizer.ranks[b"\xc3"]],
        None,
        [1, None],
        [-1],
        [len(tokenizer.ranks)],
    ]
    encoded = literal_table(
        spark, "doc_id bigint, token_ids array<int>", enumerate(token_id_lists)
    )
    assert [
        row[1] for row in rows(decode_tokens(encoded, tokenizer), "doc_id", "decoded")
    ] == [b"", b"\xc3", *[None] * 4]
