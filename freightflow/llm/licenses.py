"""Detection of short license notices, with fuzzy matching to tolerate typos.

Texts are normalized to lowercase words separated by single spaces. Each notice is split into
``max_edits + 1`` segments. Exact segment matches locate the candidates, which are then verified with the
``regex`` library's bounded edit distance matching.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    lit,
    size,
    transform,
)

from freightflow.llm.approximate_match import (
    AhoCorasickMatcher,
    merged,
    split_into_segments,
)
from freightflow.llm.batches import decoded, map_texts
from freightflow.llm.corpus import read_corpus

# Words are runs of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_FINDINGS_TYPE = "array<struct<label: string, phrase: string, edits: int, word: int, start: int, end: int>>"


def _normalize_text(text: bytes) -> str:
    """Return the lowercased words of a text, separated by single spaces and padded with one at each end."""
    return decoded(b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]))


@dataclass(frozen=True)
class Notice:
    """A lowercase ``phrase`` that identifies the license ``label``, with the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if _normalize_text(
            self.phrase.encode()
        ) != f" {self.phrase} " or not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} must be lowercase words with single spaces, and longer than its edits"
            )


# Common license notice phrases. Each max_edits stays below the edit distance to other licenses' names.
BASE_NOTICES = (
    Notice("mit", "under the mit license", 1),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mit", "spdx license identifier mit", 1),
    Notice("apache-2", "spdx license identifier apache 2", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0"),
    Notice("public-domain", "released into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class _Match(NamedTuple):
    """A matched span of the normalized text, with the notice's index and the edit distance."""

    start: int
    end: int
    notice: int
    edits: int


@dataclass(frozen=True)
class NoticeMatcher:
    """Searches texts for ``notices``."""

    notices: Sequence[Notice]

    def findings(self, text: bytes) -> list[tuple]:
        """Return (label, phrase, edits, first word index, start, end) for each matched notice, ordered by position."""
        normalized = _normalize_text(text)
        windows = defaultdict(set)
        for pos, (notice_idx, offset) in self._seeds.hits(normalized):
            notice = self.notices[notice_idx]
            margin = notice.max_edits + 1
            windows[notice_idx].add(
                (
                    max(pos - offset - margin, 0),
                    pos - offset + len(notice.phrase) + margin,
                )
            )
        candidates = (
            (notice_idx, *window)
            for notice_idx in windows
            for window in merged(windows[notice_idx])
        )
        matches = [
            match
            for candidate in candidates
            for match in self._verify(normalized, *candidate)
        ]
        if not matches:
            return []
        space_offsets = [space.start() for space in re.finditer(" ", normalized)]
        word_spans = [word.span() for word in _WORD.finditer(decoded(text))]
        best_matches = _resolve_overlaps(matches, len(normalized))
        word_ranges = (
            np.searchsorted(
                space_offsets, [(match.start, match.end) for match in best_matches]
            )
            - 1
        )
        notices = (self.notices[match.notice] for match in best_matches)
        return [
            (
                notice.label,
                notice.phrase,
                match.edits,
                first_word,
                word_spans[first_word][0],
                word_spans[last_word][1],
            )
            for match, notice, (first_word, last_word) in zip(
                best_matches, notices, word_ranges.tolist()
            )
        ]

    def _verify(
        self, normalized: str, notice_idx: int, start: int, end: int
    ) -> Iterator[_Match]:
        """Yield a window's whole-word spans that are within the notice's ``max_edits`` and contain its numeric tokens."""
        notice = self.notices[notice_idx]
        numeric_tokens = set(filter(str.isdigit, notice.phrase.split()))
        lengths = range(
            len(notice.phrase) - notice.max_edits,
            len(notice.phrase) + notice.max_edits + 1,
        )
        space_offsets = {
            start + space.start() for space in re.finditer(" ", normalized[start:end])
        }
        spans = (
            (pos + 1, pos + 1 + length)
            for pos in space_offsets
            for length in lengths
            if pos + 1 + length in space_offsets
        )
        for span_start, span_end in spans:
            candidate = normalized[span_start:span_end]
            if self._patterns[notice_idx][-1].fullmatch(
                candidate
            ) and numeric_tokens <= set(candidate.split(" ")):
                edits = next(
                    edits
                    for edits, pattern in enumerate(self._patterns[notice_idx])
                    if pattern.fullmatch(candidate)
                )
                yield _Match(span_start, span_end, notice_idx, edits)

    @cached_property
    def _patterns(self) -> list[list[regex.Pattern]]:
        """Compiled fuzzy patterns for each notice, indexed by the number of edits allowed (0 to ``max_edits``)."""
        return [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self.notices
        ]

    @cached_property
    def _seeds(self) -> AhoCorasickMatcher:
        return AhoCorasickMatcher(
            (notice.phrase[start:end], (notice_idx, start))
            for notice_idx, notice in enumerate(self.notices)
            for start, end in split_into_segments(len(notice.phrase), notice.max_edits)
        )


def _resolve_overlaps(matches: list[_Match], text_length: int) -> list[_Match]:
    """Keep all exact matches, then greedily select non-overlapping fuzzy matches by edit distance and position."""
    covered = np.zeros(text_length, bool)
    selected = []
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        if match.edits == 0 or not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected)


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the notices found in the text, ordered by position.

    Each match has a ``label``, a ``phrase``, the edit distance ``edits``, the index of its first ``word``, and ``start``
    and exclusive ``end`` code point offsets into the original text. Matches span whole words, and numbers must match
    exactly. All exact matches are reported; a fuzzy match is dropped in favor of an overlapping closer or earlier one.

    Null and empty texts have no words and no matches. Rows are searched independently, so duplicates are
    preserved. Existing columns with these two names are overwritten.
    """
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        NoticeMatcher(tuple(notices))
    )

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        return len(
            text.translate(_NORMALIZATION_TABLE).split()
        ), broadcast_matcher.value.findings(text)

    result = map_texts(scan_text, f"n_words bigint, licenses {_FINDINGS_TYPE}")
    return docs.withColumns({name: result[name] for name in ("n_words", "licenses")})


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, the positions of exact base notice matches, and the best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "licenses",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(base_phrases),
    )
    similarities = transform(
        "licenses", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).cast("bigint").alias("first_word"),
        array_max(base_matches["word"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )
