"""Deduplicate passages by hashing normalised text segments.

Each text is split into lines or paragraphs, which are grouped by digest across the corpus. The earliest
occurrence of each is kept and the others are removed by their offsets in the original text. The full text
is also a segment, so a duplicate document is removed entirely regardless of its line breaks.

A passage pasted into the middle of a line changes that line's digest. To detect such passages, word
windows selected by winnowing (Schleimer et al., 2003) are added as extra segments. Selection depends
only on nearby words, so every copy of a passage yields the same windows.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    struct,
)
from xxhash import xxh3_128_digest

from freightflow.llm.approximate_match import merged
from freightflow.llm.batches import decoded, map_batches, map_texts
from freightflow.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    doc_key,
    keep,
    read_corpus,
    salted_shuffle_join,
    spans_as_text,
)
from freightflow.llm.letters import SPACE, normalize_code_points, mix_hash64

LINE_BREAK = r"\n"
PARAGRAPH_BREAK = r"\n(?:[^\S\n]*\n)+"
_UNIT_COLUMNS = (
    "digest array<bigint>, check array<int>, start array<int>, end array<int>"
)


@dataclass(frozen=True)
class TextSegmenter:
    """Split text into segments that are compared by their words (lowercased runs of letters and digits).

    A segment ends with a match of ``separator``. Segments with no words are compared by their non-whitespace
    characters, and blank segments are treated as formatting, never as duplicates. Segments of any length are
    deduplicated unless ``min_words`` is set to exclude short lines or paragraphs.

    A duplicate passage of at least ``passage_words`` words is detected at any offset and removed, except for
    up to ``slack`` words at either end. If ``passage_words`` is ``None``, only whole segments are compared.
    """

    separator: str = LINE_BREAK
    min_words: int = 0
    passage_words: int | None = 50
    slack: int = 10

    def __post_init__(self):
        if (
            self.min_words < 0
            or self.slack < 0
            or self.passage_words is not None
            and self.passage_words <= self.slack
        ):
            raise ValueError(
                "min_words must not be negative, and slack must be between 0 and passage_words"
            )

    def of(self, raw_text: bytes) -> tuple[np.ndarray, ...]:
        """Return the segments as parallel arrays: 64-bit digest, 32-bit checksum, and start and end in code points."""
        text = decoded(raw_text)
        starts, ends, word_hashes = _hash_words(text)
        hash_view = memoryview(word_hashes)

        def hash_segments(
            boundaries: list[int], min_words: int, seed: int
        ) -> tuple[np.ndarray, ...]:
            word_indices = np.searchsorted(starts, boundaries).tolist()
            contents = {
                (start, end): content
                for (start, end), (first, last) in zip(
                    pairwise(boundaries), pairwise(word_indices)
                )
                if last - first >= min_words
                and (
                    content := hash_view[first:last]
                    or "".join(text[start:end].split()).encode()
                )
            }
            return (
                *_digests(contents.values(), seed),
                *np.array(list(contents), np.int32).reshape(-1, 2).T,
            )

        breaks = (match.end() for match in re.finditer(self.separator, text))
        segments = [
            hash_segments([0, *breaks, len(text)], self.min_words, seed=0),
            hash_segments([0, len(text)], 0, seed=2),
        ]
        if self.passage_words is not None and len(word_hashes) >= self.passage_words:
            width = self.passage_words - self.slack
            window_starts = _winnow(word_hashes, width, self.slack + 1)
            windows = (
                hash_view[first : first + width] for first in window_starts.tolist()
            )
            segments.append(
                (
                    *_digests(windows, seed=1),
                    starts[window_starts],
                    ends[window_starts + width - 1],
                )
            )
        return tuple(map(np.concatenate, zip(*segments)))


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and hash of each word."""
    code_points = normalize_code_points(f" {text} ")
    in_word = code_points != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]).astype(np.int32)
    starts, ends = boundaries[::2], boundaries[1::2]
    chars = code_points[in_word]
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(len(chars)) - np.repeat(offsets, lengths)
    return (
        starts,
        ends,
        mix_hash64(
            np.add.reduceat(
                mix_hash64((positions << 21 | chars).view(np.uint64)), offsets
            )
        ),
    )


def _winnow(word_hashes: np.ndarray, width: int, n_windows: int) -> np.ndarray:
    """Return the starts of the ``width``-word windows with the minimum hash among ``n_windows`` consecutive windows."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes))
    min_offsets = sliding_window_view(
        prefix_sums[width:] - prefix_sums[:-width], n_windows
    ).argmin(axis=1)
    return np.unique(min_offsets + np.arange(len(min_offsets)))


def _digests(
    contents: Iterable[memoryview | bytes], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    digests = b"".join([xxh3_128_digest(content, seed) for content in contents])
    return np.frombuffer(digests, np.int64)[::2], np.frombuffer(digests, np.int32)[2::4]


def dedup_substrings(
    docs: DataFrame, units: TextSegmenter = TextSegmenter()
) -> DataFrame:
    """Remove every previously seen segment from ``text`` and add a ``removed_spans`` column.

    Spans have ``start`` and ``end`` (exclusive) offsets in code points of the original text; they are sorted,
    and merged when adjacent or overlapping. A line or paragraph is removed with its trailing separator. The
    earlier occurrence may be in the same document; a duplicate that overlaps it is removed only past the overlap.

    Null and empty texts are returned unchanged. Documents are ordered by id, nulls last, then by text
    hash; rows that tie on both get the same result. No rows are dropped, and an existing
    ``removed_spans`` column is overwritten.
    """
    segmented = keep(
        docs.select(*doc_key(), map_texts(units.of, _UNIT_COLUMNS).alias("units"))
    ).frame

    # Most digests are unique, so filter them out before grouping the wider rows that include positions.
    digests = segmented.select(explode("units.digest").alias("digest"))
    duplicate_digests = keep(
        digests.groupBy("digest").count().where("count > 1").select("digest")
    )
    zipped = arrays_zip("digest", "check", "start", "end")
    segments = segmented.select(*DOC_KEY, "units.*").select(*DOC_KEY, inline(zipped))
    matched = keep(
        salted_shuffle_join(
            segments,
            duplicate_digests,
            ["digest"],
            spread_by=[*DOC_KEY, "start"],
            how="semi",
        )
    ).frame
    candidates = matched.select(
        "digest", "check", struct(*DOC_KEY, "start", "end").alias("place")
    )

    first_seen = keep(
        candidates.groupBy("digest", "check").agg(F.min("place").alias("first"))
    )
    duplicates = salted_shuffle_join(
        candidates, first_seen, ["digest", "check"], spread_by=["place"]
    ).where("place > first")

    def build_output_columns(row: Column) -> dict[str, Column]:
        text = coalesce(map_texts(_remove_spans, "string", row["spans"]), col("text"))
        return {"text": text, "removed_spans": coalesce(row["spans"], array())}

    return join_on_doc_key(
        docs, keep(_spans_to_remove(duplicates)), build_output_columns
    )


def _spans_to_remove(duplicates: DataFrame) -> DataFrame:
    """Return each document's merged ``spans``, given each duplicate segment's ``place`` and ``first`` occurrence."""

    def merge_spans(span_lists: pa.Array) -> pa.Array:
        merged_spans = [
            merged((span["start"], span["end"]) for span in spans.as_py())
            for spans in span_lists
        ]
        return pa.array(
            merged_spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    same_document = " AND ".join(f"place.{name} = first.{name}" for name in DOC_KEY)
    span = expr(
        f"struct(if({same_document}, greatest(place.start, first.end), place.start) AS start, place.end)"
    )
    doc_spans = duplicates.groupBy(*(f"place.{name}" for name in DOC_KEY)).agg(
        collect_set(span).alias("spans")
    )
    return doc_spans.withColumn(
        "spans",
        map_batches(merge_spans, "array<struct<start: int, end: int>>", col("spans")),
    )


def _remove_spans(raw_text: bytes, spans: list[dict] | None) -> str | None:
    """Return the text with the merged ``spans`` removed, or None if there are no spans."""
    if not spans:
        return None
    text = decoded(raw_text)
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines and passages that occur earlier in the corpus."""
    return dedup_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars"
        ),
        spans_as_text(col("removed_spans"), "start", "end").alias("removed_spans"),
        "text",
    )
