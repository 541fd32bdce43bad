"""Byte-level BPE that encodes each distinct word of the corpus only once.

Texts are split into pre-tokens, here called words. One shuffle deduplicates the words, which are then
encoded within their partitions. Token ids for the most frequent words, which would be hot keys in a join,
are looked up in a broadcast of bounded size. All other words are exploded with their positions and joined
to the vocabulary. Each text's token ids are then reassembled from both sources by position.
"""

import base64
import heapq
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, inline, size, transform

from freightflow.llm.batches import map_batches, map_chunks, text_bytes
from freightflow.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    doc_key,
    keep,
    read_corpus,
    sha256,
)
from freightflow.llm.counts import (
    MAX_FREQUENT_WORDS,
    FrequentKeys,
    broadcast_frequent,
    count_keys,
)
from freightflow.llm.pretokens import split_words
from freightflow.operators.joins import join_lookup
from freightflow.session import get_shuffle_partitions
from freightflow.sources.scratch import Saved, temporary_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_ROWS_PER_SLICE = 256
_GROUPED_BYTES_PER_TASK = 16 * 1024 * 1024
_POSITIONED_WORDS_TYPE = "array<struct<position: int, key: binary>>"
# Spark integers are signed, so subtract this offset from intermediate token ids to fit 65,536 ids in a smallint.
_ID_OFFSET = 2**15


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer. ``ranks`` maps each token's bytes to its rank, which is both its id and its merge priority."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Read a file with a base64 token and its rank on each line, by default ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .split()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain.

        A heap of candidate merges keeps the running time nearly linear in the word length.
        """
        get_rank, length = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        token_ends = list(range(1, length + 2))
        prev_starts = list(range(-1, length))
        pair_ranks = [get_rank(word[i : i + 2]) for i in range(length - 1)]
        merges = [
            (rank, i, i + 1, i + 2)
            for i, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, middle, end = heapq.heappop(merges)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merges, (rank, prev_starts[start], start, end))
            if (
                end < length
                and (rank := get_rank(word[start : token_ends[end]])) is not None
            ):
                heapq.heappush(merges, (rank, start, end, token_ends[end]))
        return [
            self.ranks[word[start:end]]
            for start, end in enumerate(token_ends[:length])
            if end
        ]

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Token bytes indexed by token id, with nulls for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Add each text's ``token_ids``, without truncation or special tokens.

    Null or empty text produces no tokens. The result depends only on the text: it is unaffected by null or
    duplicate document ids, duplicate rows, or ``frequent_words``, the maximum number of words to broadcast.
    An existing ``token_ids`` column is overwritten.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ranks = map_chunks(
        lambda words: map(tokenizer_bc.value.encode_word, words),
        "array<int>",
        col("key"),
    )
    id_type = (
        "smallint"
        if max(tokenizer.ranks.values(), default=0) < 2 * _ID_OFFSET
        else "int"
    )
    ids = transform(ranks, lambda rank: (rank - _ID_OFFSET).cast(id_type))
    counts = count_keys(docs, lambda texts: [split_words(texts).values], "binary")
    with temporary_folder(docs.sparkSession) as temp_dir:
        vocabulary = keep(counts.withColumn("ids", ids), temp_dir)
        frequent_bc = broadcast_frequent(vocabulary.frame, frequent_words)

        rare_words = map_chunks(
            lambda texts: _extract_rare_words(frequent_bc.value, texts),
            _POSITIONED_WORDS_TYPE,
            text_bytes(),
        )
        doc_rare_words = keep(
            docs.select(*doc_key(), rare_words.alias("rare")), temp_dir
        ).frame
        # If document ids are unique, the join key does not need the text hash.
        is_unique = (
            doc_rare_words.groupBy("doc_rank").count().where("count > 1").isEmpty()
        )
        join_keys = ["doc_rank"] if is_unique else DOC_KEY
        exploded = doc_rare_words.select(*join_keys, inline("rare"))
        encoded = join_lookup(
            exploded,
            vocabulary.select("key", "ids"),
            ["key"],
            spread_by=[*join_keys, "position"],
        )
        ordered_ids = expr("sort_array(collect_set(struct(position, ids))).ids AS ids")
        if is_unique:
            rare_ids = _group_words_by_document(keep(encoded.drop("key")), ordered_ids)
        else:
            # Duplicate rows can create a hot key, and Spark only splits skewed partitions if the join has its own shuffle.
            rare_ids = keep(
                keep(encoded.drop("key"), temp_dir)
                .frame.groupBy(*DOC_KEY)
                .agg(ordered_ids)
            )

    def build_output_columns(row: Column) -> dict[str, Column]:
        def reassemble_batch(indices: pa.Array, batch_rare_ids: pa.Array) -> pa.Array:
            return _map_slices(
                lambda *arrays: _reassemble_token_ids(
                    frequent_bc.value.column("ids"), *arrays
                ),
                indices,
                batch_rare_ids,
            )

        return {
            "token_ids": map_batches(
                reassemble_batch, "array<int>", col("token_ids"), row["ids"]
            )
        }

    compressed_indices = map_chunks(
        lambda texts: _compress_indices(
            _lookup_frequent_indices(frequent_bc.value, split_words(texts))
        ),
        "binary",
        text_bytes(),
    )
    shuffle_hint = "shuffle_hash" if is_unique else "merge"
    return join_on_doc_key(
        docs.withColumn("token_ids", compressed_indices),
        rare_ids,
        build_output_columns,
        shuffle_hint=shuffle_hint,
    )


def _group_words_by_document(words: Saved, ids: Column) -> Saved:
    """Group words by ``doc_rank``, using a partitioning that the join to the documents can reuse.

    The partition count scales with the input, so each partition fits in a hash table and documents need no sort.
    """
    n_partitions = max(
        get_shuffle_partitions(words.frame.sparkSession),
        math.ceil(words.n_bytes / _GROUPED_BYTES_PER_TASK),
    )
    return replace(
        words,
        frame=words.frame.repartition(n_partitions, "doc_rank")
        .groupBy("doc_rank")
        .agg(ids),
    )


def _lookup_frequent_indices(
    frequent_keys: FrequentKeys, words: pa.ListArray
) -> pa.ListArray:
    """Return each word's row index in ``frequent_keys``, or -1 if it is absent."""
    dict_encoded = words.values.dictionary_encode()
    indices = frequent_keys.rows_of_words(
        dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return pa.ListArray.from_arrays(
        words.offsets, indices.take(dict_encoded.indices.to_numpy())
    )


def _extract_rare_words(
    frequent_keys: FrequentKeys, texts: list[bytes]
) -> pa.ListArray:
    """For each text, return the position and bytes of every word absent from ``frequent_keys``."""
    words = split_words(texts)
    rare_indices = np.flatnonzero(
        _lookup_frequent_indices(frequent_keys, words).values.to_numpy() < 0
    )
    doc_offsets = words.offsets.to_numpy()
    rare_offsets = np.searchsorted(rare_indices, doc_offsets).astype(np.int32)
    positions = (
        rare_indices - np.repeat(doc_offsets[:-1], np.diff(rare_offsets))
    ).astype(np.int32)
    rare_words = pa.StructArray.from_arrays(
        [positions, words.values.take(rare_indices)], ["position", "key"]
    )
    return pa.ListArray.from_arrays(rare_offsets, rare_words)


def _compress_indices(indices: pa.ListArray) -> Iterator[bytes]:
    """Compress each text's indices for the shuffle. Most are small, so their bytes are grouped by significance."""
    compressor = zstandard.ZstdCompressor(level=1)
    for doc_indices in np.split(
        indices.values.to_numpy(), indices.offsets.to_numpy()[1:-1]
    ):
        yield compressor.compress(doc_indices.view(np.uint8).reshape(-1, 4).T.tobytes())


def _reassemble_token_ids(
    frequent_ids: pa.ListArray, compressed_indices: pa.Array, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Rebuild each text's token ids from indices into ``frequent_ids``, filling each -1 from ``rare_ids`` in order."""
    byte_planes = map(
        zstandard.ZstdDecompressor().decompress, compressed_indices.to_pylist()
    )
    indices_by_doc = [
        np.frombuffer(buffer, np.uint8).reshape(4, -1).T.ravel().view(np.int32)
        for buffer in byte_planes
    ]
    indices = np.concatenate(indices_by_doc)
    flat_rare_ids = rare_ids.flatten()
    indices[indices < 0] = len(frequent_ids) + np.arange(len(flat_rare_ids))
    ids_by_word = pa.concat_arrays(
        [frequent_ids, flat_rare_ids.cast(frequent_ids.type)]
    ).take(indices)
    ids = pc.add(ids_by_word.values, pa.scalar(_ID_OFFSET, pa.int32()))
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(np.cumsum([0, *map(len, indices_by_doc)])), ids
    )


def decode_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column using a map-side join with the broadcast token bytes.

    The result is null if the array is null or contains a null or unknown id. An existing ``decoded`` is overwritten.
    """
    token_bytes_bc = docs.sparkSession.sparkContext.broadcast(tokenizer.token_bytes)

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = token_bytes_bc.value.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes_bc.value)))
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    decoded = map_batches(
        lambda ids: _map_slices(decode_slice, ids), "binary", col("token_ids")
    )
    return docs.withColumn("decoded", decoded)


def _map_slices(func, *columns: pa.Array) -> pa.Array:
    """Apply ``func`` to ``_ROWS_PER_SLICE`` rows at a time to keep intermediate arrays small."""
    starts = range(0, len(columns[0]), _ROWS_PER_SLICE)
    return pa.concat_arrays(
        [
            func(*(column.slice(start, _ROWS_PER_SLICE) for column in columns))
            for start in starts
        ]
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of both results."""
    tokenizer = Tokenizer.from_file()
    return decode_tokens(
        encode_texts(read_corpus(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256(col("decoded")).alias("decoded_sha256"),
    )
