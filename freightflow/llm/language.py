"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and are stored with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all
languages that contain it. The predicted language is the one that matches the largest fraction of the
text's n-grams, after correcting for the expected false positive rate of that language's filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, struct

from freightflow.llm.batches import decoded, map_chunks, text_bytes
from freightflow.llm.corpus import in_fold, keep, read_corpus
from freightflow.llm.counts import count_keys
from freightflow.llm.letters import LETTERS, SPACE, normalize_code_points, mix_hash64

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 48
N_HASHES = 3
N_SLOTS = 1 << 22
MAX_LANGUAGES = 256

# An n-gram is characteristic of a language if its relative frequency there is at least MIN_SHARE, which prevents
# filter saturation, and its relative frequency in any other language is at most MAX_PREFERENCE times as high.
MIN_SHARE = 1e-6
MAX_PREFERENCE = 4

MIN_SCORE = 0.2
_SLICE_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_LETTER = regex.compile(r"\p{L}")


def _iter_ngram_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, hashes) for the character n-grams of each word and its surrounding spaces."""
    code_points = normalize_code_points(
        f" {' '.join(texts)}{' ' * MAX_NGRAM_LENGTH}", LETTERS
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 1 for text in texts]
    )
    for start in range(0, len(text_indices), _SLICE_SIZE):
        batch_indices = text_indices[start : start + _SLICE_SIZE]
        first, second, *rest = (
            code_points[start + offset : start + offset + len(batch_indices)]
            for offset in range(MAX_NGRAM_LENGTH)
        )
        hashes = mix_hash64(first.astype(np.uint64))
        is_valid = (first != SPACE) | (second != SPACE)
        in_word = True
        for next_chars in (second, *rest):
            hashes = mix_hash64(hashes + next_chars)
            valid_positions = np.flatnonzero(is_valid)
            yield batch_indices.take(valid_positions), (
                hashes.take(valid_positions) >> np.uint64(64 - NGRAM_HASH_BITS)
            ).view(np.int64)
            is_valid = in_word = in_word & (next_chars != SPACE)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for ``languages``: bit ``i % 8`` of ``planes[i // 8]`` belongs to language ``i``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, raw_texts: list[bytes]) -> Iterator[tuple[str, float]]:
        """Yield the predicted language and score for each text. Ties go to the language that sorts first."""
        texts = list(map(decoded, raw_texts))
        for text, scores in zip(texts, self._corrected_shares(texts)):
            if self.languages and _LETTER.search(text):
                yield self.languages[scores.argmax()], min(max(scores.max(), 0.0), 1.0)
            else:
                yield UNDETERMINED, 0.0

    def _corrected_shares(self, texts: list[str]) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        ngram_counts = np.zeros(len(texts))
        for text_indices, hashes in _iter_ngram_hashes(texts):
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
            stride = hashes >> NGRAM_HASH_BITS // 2
            slots = [
                (hashes + i * stride) & (self.planes.shape[1] - 1)
                for i in range(N_HASHES)
            ]
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    text_indices * 256 + masks, minlength=256 * len(texts)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )


def train_language_filters(docs: DataFrame, n_slots: int = N_SLOTS) -> LanguageFilters:
    """Build Bloom filters with ``n_slots`` slots (a power of two) from all documents with a non-null ``lang``.

    Duplicate rows are counted each time. The model uses ``n_slots`` bits per language, regardless of
    corpus size. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    if n_slots.bit_count() != 1:
        raise ValueError("n_slots must be a power of two")
    labelled_docs = docs.where("lang IS NOT NULL")
    languages = sorted(
        row[0]
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    slots = [
        expr(f"(gram + {i} * (gram >> {NGRAM_HASH_BITS // 2})) & {n_slots - 1}")
        for i in range(N_HASHES)
    ]
    set_bits = _select_characteristic_ngrams(labelled_docs, languages).select(
        "language", explode(array(*slots)).alias("slot")
    )
    bitmap_words = (
        set_bits.groupBy("language", expr("slot >> 6"))
        .agg(expr("bit_or(1L << int(slot & 63))"))
        .toArrow()
    )
    language_indices, word_indices, bits = (
        column.to_numpy() for column in bitmap_words.columns
    )
    filters = np.zeros((len(languages), -(-n_slots // 64)), "<u8")
    filters[language_indices, word_indices] = bits.view(np.uint64)

    planes = np.zeros((-(-len(languages) // 8), n_slots), np.uint8)
    for i, bitmap in enumerate(filters):
        planes[i // 8] |= (
            np.unpackbits(bitmap.view(np.uint8), count=n_slots, bitorder="little")
            << i % 8
        )
    return LanguageFilters(
        languages, planes, (np.bitwise_count(filters).sum(axis=1) / n_slots) ** N_HASHES
    )


def _select_characteristic_ngrams(
    labelled_docs: DataFrame, languages: list[str]
) -> DataFrame:
    """Return each language's characteristic n-grams as rows of ``language`` index and ``gram`` hash."""

    def iter_ngram_keys(texts: list[bytes], labels: list[str]) -> Iterator[pa.Array]:
        language_prefixes = (
            np.array(list(map(languages.index, labels))) << NGRAM_HASH_BITS
        )
        return (
            pa.array(hashes | language_prefixes.take(text_indices))
            for text_indices, hashes in _iter_ngram_hashes(list(map(decoded, texts)))
        )

    counts = keep(
        count_keys(labelled_docs, iter_ngram_keys, "bigint", col("lang"))
    ).frame.selectExpr(
        f"key >> {NGRAM_HASH_BITS} AS language",
        f"key & {2**NGRAM_HASH_BITS - 1} AS gram",
        "count",
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    shares = counts.join(broadcast(totals), "language").selectExpr(
        "language", "gram", "count / total AS share"
    )
    frequent_ngrams = shares.where(col("share") >= MIN_SHARE)
    with_top_share = frequent_ngrams.withColumn(
        "top_share", F.max("share").over(Window.partitionBy("gram"))
    )
    return with_top_share.where(
        col("share") * MAX_PREFERENCE >= col("top_share")
    ).select("language", "gram")


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that match that language (0 to 1).

    Predictions depend only on the text. Null texts and texts without letters get ``und`` and 0, as do all
    texts if the model has no languages. Ties go to the language that sorts first. Rows are classified
    independently, so duplicates are preserved. Existing columns with these two names are overwritten.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    prediction = map_chunks(
        lambda texts: broadcast_filters.value.identify(texts),
        "lang_pred string, score double",
        text_bytes(),
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def drop_unknown_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to documents whose predicted language scores at least ``min_score``, leaving their columns unchanged.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not filters.languages:
        return docs.where(col("text").rlike(_LETTER.pattern))
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), filters
    )
    return predictions.where((col("score") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using filters trained on 75% of the corpus."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    predictions = identify_languages(
        docs, train_language_filters(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")
