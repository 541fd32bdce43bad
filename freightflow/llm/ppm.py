"""Text scoring with a pretrained prediction by partial matching (PPM) model (Cleary and Witten, 1984).

A text is encoded as its bytes plus an end symbol. Each symbol is predicted from the preceding ``order``
symbols. If it never followed that context in training, the model *escapes* to the next shorter context,
*excluding* the symbols already ruled out; after the empty context, it falls back to a uniform distribution
over the remaining symbols. Escape probabilities use method C (Moffat, 1990): one count per distinct symbol.

The context trie is stored as two tables and is never pruned. A symbol sequence is packed into one integer:
a leading 1 bit, then nine bits per symbol. Frequent n-grams are scored map-side from a size-limited
broadcast table; only the remaining n-grams are joined with the trie.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, log10, sequence, shiftright

from freightflow.llm.batches import map_texts
from freightflow.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    doc_key,
    in_fold,
    keep,
    read_corpus,
)
from freightflow.llm.counts import broadcast_frequent, count_keys
from freightflow.llm.unigram import score_unigrams, train_unigrams
from freightflow.operators.joins import join_lookup
from freightflow.sources.scratch import Saved

ORDER = 4
MAX_ORDER = 5
MAX_FREQUENT_NGRAMS = 1 << 20
BITS_PER_SYMBOL = 9
# Marks the end of a text and pads the context before its first byte.
BOUNDARY_SYMBOL = 256
N_SYMBOLS = 257
_SLICE_SIZE = 1 << 18


def _suffix_sql(ngram_expr: str, length: str | int) -> str:
    """Build a SQL expression for the last ``length`` symbols of a packed n-gram."""
    return f"({ngram_expr} & ((1L << {BITS_PER_SYMBOL} * ({length})) - 1) | (1L << {BITS_PER_SYMBOL} * ({length})))"


def _iter_ngrams(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield batches of packed n-grams, each holding one symbol of the text and its context."""
    symbols = np.full(order + len(text) + 1, BOUNDARY_SYMBOL, np.uint16)
    symbols[order:-1] = np.frombuffer(text, np.uint8)
    for start in range(0, len(text) + 1, _SLICE_SIZE):
        ngrams = np.ones(min(_SLICE_SIZE, len(text) + 1 - start), np.int64)
        for offset in range(start, start + order + 1):
            ngrams <<= BITS_PER_SYMBOL
            ngrams |= symbols[offset : offset + len(ngrams)]
        yield ngrams


@dataclass(frozen=True)
class ContextTrie:
    """A trie of all contexts of up to ``order`` symbols seen in training.

    ``edges`` stores the ``count`` of each ``gram`` (a context plus the next symbol). For each ``context``,
    ``nodes`` stores the sum of its edge counts (``total``), its number of edges (``n_symbols``), and the total
    count of the same symbols in the next shorter context (``excluded``).
    """

    order: int
    edges: Saved
    nodes: Saved

    def first_guesses(self) -> DataFrame:
        """Return the ``count`` and log10 probability ``score`` of each n-gram (``key``) that needs no escape."""
        max_order_ngrams = self.edges.frame.where(
            col("gram") >= 1 << BITS_PER_SYMBOL * (self.order + 1)
        )
        context_window = Window.partitionBy(shiftright("gram", BITS_PER_SYMBOL))
        score = log10(col("count") / F.sum(col("count") + 1).over(context_window))
        return max_order_ngrams.select(
            col("gram").alias("key"), "count", score.alias("score")
        )

    def scores(self, keys: DataFrame) -> DataFrame:
        """Return the log10 probability ``score`` of the last symbol of each distinct n-gram ``key``, even if unseen."""
        context_lengths = keys.select(
            "key", explode(sequence(lit(0), lit(self.order))).alias("length")
        )
        suffixes = context_lengths.selectExpr(
            "*",
            f"{_suffix_sql('key', 'length + 1')} AS gram",
            f"gram >> {BITS_PER_SYMBOL} AS context",
        )
        matched_contexts = join_lookup(
            suffixes, self.nodes, ["context"], spread_by=["key"]
        )
        with_counts = join_lookup(
            matched_contexts,
            self.edges,
            ["gram"],
            spread_by=["key"],
            how="left",
            keys_like=suffixes,
        )
        uniform_fallback = keys.selectExpr("key", "-1 AS length")

        # A context's symbols include those of all longer contexts, so exclusion only needs the next longer one.
        window_sql = "OVER (PARTITION BY key ORDER BY length DESC)"
        backoff_steps = with_counts.unionByName(
            uniform_fallback, allowMissingColumns=True
        ).selectExpr(
            "key",
            "length",
            "count",
            f"lag(count) {window_sql} IS NULL AS is_reached",
            f"total - lag(excluded, 1, 0) {window_sql} AS mass",
            f"coalesce(n_symbols, {N_SYMBOLS}) - lag(n_symbols, 1, 0) {window_sql} AS choices",
        )
        probability_sql = (
            "if(length < 0, 1 / choices, coalesce(count, choices) / (mass + choices))"
        )
        reached_steps = backoff_steps.where("is_reached AND choices > 0")
        return reached_steps.groupBy("key").agg(
            expr(f"sum(log10({probability_sql})) AS score")
        )


def train_ppm(docs: DataFrame, order: int = ORDER) -> ContextTrie:
    """Build the context trie from all documents. A null text has only the end symbol; duplicate rows count each time."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")

    def iter_ngram_batches(texts: list[bytes]) -> Iterator[pa.Array]:
        buffer, n_buffered = [], 0
        for ngrams in (
            ngrams for text in texts for ngrams in _iter_ngrams(text, order)
        ):
            if n_buffered >= _SLICE_SIZE:
                yield pa.array(np.concatenate(buffer))
                buffer, n_buffered = [], 0
            buffer.append(ngrams)
            n_buffered += len(ngrams)
        yield pa.array(np.concatenate(buffer))

    max_order_counts = count_keys(docs, iter_ngram_batches, "bigint").selectExpr(
        "*", f"explode(sequence(0, {order})) AS length"
    )
    suffix_groups = max_order_counts.groupBy(
        "length", expr(f"{_suffix_sql('key', 'length + 1')} AS gram")
    )
    edges = keep(suffix_groups.agg(F.sum("count").alias("count")))

    # An n-gram's count is the sum over its left extensions, so each window partition has at most N_SYMBOLS rows.
    suffix_window = Window.partitionBy(expr(_suffix_sql("gram", "length")))
    with_suffix_counts = edges.frame.withColumn(
        "shorter_count", F.sum("count").over(suffix_window)
    )
    nodes = with_suffix_counts.groupBy(
        expr(f"gram >> {BITS_PER_SYMBOL} AS context")
    ).agg(
        expr("sum(count) AS total"),
        expr("count(*) AS n_symbols"),
        expr("sum(shorter_count) AS excluded"),
    )
    return ContextTrie(order, edges.select("gram", "count"), keep(nodes))


def score_ppm(
    docs: DataFrame, trie: ContextTrie, max_broadcast_ngrams: int = MAX_FREQUENT_NGRAMS
) -> DataFrame:
    """Add ``ppm_score``, the log10 probability of the text and end symbol, and the code length ``bits_per_symbol``.

    A null or empty text has only the end symbol. An empty trie gives a uniform distribution over all 257 symbols.
    Scores depend only on the text, so they are unaffected by null or duplicate ids, duplicate rows, or the
    broadcast size limit ``max_broadcast_ngrams``. Existing columns with the two output names are overwritten.
    """
    broadcast_ngrams = broadcast_frequent(
        keep(trie.first_guesses()).frame, max_broadcast_ngrams
    )
    order = trie.order

    def score_frequent_ngrams(text: bytes) -> tuple[int, float, np.ndarray]:
        scores = broadcast_ngrams.value.column("score").to_numpy()
        total = 0.0
        unmatched = []
        for ngrams in _iter_ngrams(text, order):
            row_indices = broadcast_ngrams.value.rows_of_numbers(ngrams)
            total += scores.take(row_indices[row_indices >= 0]).sum()
            unmatched.append(ngrams[row_indices < 0])
        return len(text) + 1, total, np.concatenate(unmatched)

    partial_result = map_texts(
        score_frequent_ngrams, "n_symbols bigint, score double, rare array<bigint>"
    )
    partial_scores = keep(
        docs.select(*doc_key(), partial_result.alias("begun"))
        .select(*DOC_KEY, "begun.*")
        .distinct()
    ).frame
    rare_ngrams = partial_scores.select(*DOC_KEY, explode("rare").alias("key"))
    rare_scores = join_lookup(
        rare_ngrams,
        keep(trie.scores(keep(rare_ngrams.select("key").distinct()).frame)),
        ["key"],
        spread_by=DOC_KEY,
    )
    all_scores = partial_scores.drop("rare").unionByName(
        rare_scores.drop("key"), allowMissingColumns=True
    )
    doc_scores = all_scores.groupBy(*DOC_KEY).agg(
        expr("sum(score) AS ppm_score"),
        expr("-sum(score) * log2(10) / sum(n_symbols) AS bits_per_symbol"),
    )
    return join_on_doc_key(
        docs,
        keep(doc_scores),
        lambda row: {name: row[name] for name in ("ppm_score", "bits_per_symbol")},
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and a word unigram baseline, both trained on 90% of the corpus."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", in_fold(0, 10).alias("held_out")
    )
    train_docs = docs.where("NOT held_out")
    unigram_model = train_unigrams(train_docs)
    baseline_scores = (
        score_unigrams(docs, unigram_model)
        .select(*doc_key(), "n_tokens", "n_known", "unigram_score")
        .distinct()
    )
    ppm_scores = score_ppm(docs, train_ppm(train_docs)).select("*", *doc_key())
    return ppm_scores.join(baseline_scores, list(DOC_KEY)).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{unigram_model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "ppm_score AS score",
        "bits_per_symbol",
    )
