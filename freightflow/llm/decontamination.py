"""Detect benchmark contamination in documents using word-level approximate matching.

An item that allows k edits is split into k + 1 segments. Exact segment matches identify candidates, which
are verified with Myers's bit-parallel edit distance. The search runs map-side: the benchmark is broadcast
in blocks of bounded size, with one pass over the documents per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    expr,
    pmod,
    size,
    struct,
    xxhash64,
)

from freightflow.llm.approximate_match import (
    AhoCorasickMatcher,
    best_match,
    merged,
    split_into_segments,
)
from freightflow.llm.batches import decoded, map_texts
from freightflow.llm.corpus import DOC_KEY, join_on_doc_key, doc_key, keep, read_corpus
from freightflow.llm.letters import normalize_words

BLOCK_BYTES = 8 << 20
_MATCHES_TYPE = (
    "array<struct<item_id: bigint, distance: int, first_word: int, end_word: int>>"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds: one word insertion, deletion or substitution is allowed per ``words_per_edit`` words.

    Item lines with at least ``min_line_words`` words are also matched individually, because line-level
    cleaning can break up a passage. Set it to ``None`` to match only whole items.
    """

    words_per_edit: int = 5
    min_line_words: int | None = 8

    def __post_init__(self):
        if self.words_per_edit < 2:
            raise ValueError("with one edit per word every item would match every text")


@dataclass(frozen=True)
class ItemMatcher:
    """Matcher for one block of ``(item_id, text)`` benchmark items."""

    items: list[tuple[int | None, str]]
    tolerance: MatchTolerance

    def matches(self, text: bytes) -> list[tuple]:
        """Return ``(item_id, distance, first_word, end_word)`` for the best match of each item found."""
        normalized = normalize_words(decoded(text))
        if not (hits := list(self._seeds.hits(normalized))):
            return []
        words = normalized.split(" ")[1:-1]
        space_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
        windows = defaultdict(set)
        for word_index, (_, (pattern_index, offset)) in zip(
            np.searchsorted(space_offsets, [hit[0] for hit in hits]).tolist(), hits
        ):
            _, pattern, max_edits = self._patterns[pattern_index]
            windows[pattern_index].add(
                (
                    max(word_index - offset - max_edits, 0),
                    word_index - offset + len(pattern) + max_edits,
                )
            )

        matches_by_item = {}
        for pattern_index in sorted(windows):
            item_id, pattern, max_edits = self._patterns[pattern_index]
            if item_id not in matches_by_item:
                closest = min(
                    _verify_match(pattern, words, *window)
                    for window in merged(windows[pattern_index])
                )
                if closest[0] <= max_edits:
                    matches_by_item[item_id] = item_id, *closest
        return list(matches_by_item.values())

    @cached_property
    def _patterns(self) -> list[tuple[int | None, list[str], int]]:
        """``(item_id, words, max_edits)`` for each whole item, followed by its individually matched lines."""
        return [
            (item_id, words, len(words) // self.tolerance.words_per_edit)
            for item_id, text in self.items
            for words in self._parts(text)
        ]

    def _parts(self, text: str) -> Iterator[list[str]]:
        item_words, *lines = (
            normalize_words(part).split(" ")[1:-1] for part in (text, *text.split("\n"))
        )
        if item_words:
            yield item_words
        if self.tolerance.min_line_words:
            yield from (
                line
                for line in lines
                if self.tolerance.min_line_words <= len(line) < len(item_words)
            )

    @cached_property
    def _seeds(self) -> AhoCorasickMatcher:
        return AhoCorasickMatcher(
            (f" {' '.join(words[start:end])} ", (pattern_index, start))
            for pattern_index, (_, words, max_edits) in enumerate(self._patterns)
            for start, end in split_into_segments(len(words), max_edits)
        )


def _verify_match(
    pattern: list[str], words: list[str], start: int, end: int
) -> tuple[int, int, int]:
    distance, match_start, match_end = best_match(pattern, words[start:end])
    return distance, start + match_start, start + match_end


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``benchmark_matches``, with one entry per ``benchmark`` item found in the text, sorted by ``item_id``.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing. Each
    entry has the word-level edit ``distance``, ``first_word`` and exclusive ``end_word`` of the item's best match
    (the earliest on a tie). If only individual lines of the item match, the entry describes the first such line.

    Texts and items that are null or contain no words never match, and items are deduplicated. The result
    depends only on the text, so it is unaffected by null or duplicate ids and duplicate rows. An existing
    ``benchmark_matches`` column is overwritten.
    """
    items = keep(
        benchmark.where("text IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    n_blocks = items.n_bytes // block_bytes + 1
    block_matches = []
    for block in range(n_blocks):
        rows = items.frame.where(pmod(xxhash64("item_id"), n_blocks) == block).collect()
        block_matches.append(
            _search_benchmark_block(
                docs,
                ItemMatcher(
                    sorted(map(tuple, rows), key=lambda item: item[1]), tolerance
                ),
            )
        )
    sorted_matches = expr("sort_array(collect_set(match)) AS matches")
    doc_matches = keep(
        reduce(DataFrame.unionByName, block_matches)
        .groupBy(*DOC_KEY)
        .agg(sorted_matches)
    )
    return join_on_doc_key(
        docs,
        doc_matches,
        lambda row: {"benchmark_matches": coalesce(row["matches"], array())},
    )


def _search_benchmark_block(docs: DataFrame, matcher: ItemMatcher) -> DataFrame:
    """Scan the documents for one benchmark block, materializing the matches so the broadcast can be destroyed."""
    matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)
    with_matches = docs.select(
        *doc_key(),
        map_texts(lambda text: matcher_bc.value.matches(text), _MATCHES_TYPE).alias(
            "matches"
        ),
    )
    matches = keep(
        with_matches.select(*DOC_KEY, explode_outer("matches").alias("match")).where(
            "match IS NOT NULL"
        )
    )
    matcher_bc.destroy()
    return matches.frame


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows for which ``find_contamination`` finds a match, leaving the rest unchanged."""
    with_matches = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, tolerance
    )
    return with_matches.where(size("benchmark_matches") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and ids, and minimum edit distance."""
    with_matches = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return with_matches.selectExpr(
        "doc_id",
        "size(benchmark_matches) > 0 AS contaminated",
        "bigint(size(benchmark_matches)) AS n_items",
        "array_join(benchmark_matches.item_id, ',') AS item_ids",
        "bigint(array_min(benchmark_matches.distance)) AS min_distance",
    )
