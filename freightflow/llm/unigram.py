"""Word unigram model with additive smoothing, used as a baseline for evaluating other language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log10, zeroifnull

from freightflow.llm.batches import map_texts
from freightflow.llm.corpus import DOC_KEY, join_on_doc_key, doc_key, keep
from freightflow.llm.counts import MAX_FREQUENT_WORDS, broadcast_frequent, count_keys
from freightflow.operators.joins import join_lookup
from freightflow.sources.scratch import Saved

SMOOTHING = 0.1
END_TOKEN = b""


def tokens(text: bytes) -> list[bytes]:
    """Lowercase A-Z, split on ASCII whitespace and append an end token that cannot collide with any word."""
    return [*text.lower().split(), END_TOKEN]


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model holding the ``count`` of each training token (``key``) and the total token count."""

    counts: Saved
    n_tokens: int

    def log_probability(self, count: Column) -> Column:
        """Return the smoothed log10 probability for a token count. Out-of-vocabulary tokens share one extra entry."""
        return log10(
            (count + SMOOTHING) / (self.n_tokens + SMOOTHING * (self.counts.n_rows + 1))
        )


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Count tokens across all documents. A null text yields only the end token, and duplicate rows are each counted."""

    def tokenize_batch(texts: list[bytes]) -> Iterator[pa.Array]:
        yield pa.array(
            [*b" ".join(texts).lower().split(), *[END_TOKEN] * len(texts)], pa.binary()
        )

    counts = keep(count_keys(docs, tokenize_batch, "binary"), total=F.sum("count"))
    return UnigramModel(counts, counts.measures["total"] or 0)


def score_unigrams(
    docs: DataFrame, model: UnigramModel, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Add ``n_tokens``, the in-vocabulary token count ``n_known`` and the total log10 probability ``unigram_score``.

    A null or empty text yields only the end token. The result depends only on the text, so it is unaffected by
    null or duplicate ids, duplicate rows and ``frequent_words``, the maximum number of tokens to broadcast.
    Existing columns with these three names are overwritten.
    """
    scored_words = model.counts.frame.withColumn(
        "score", model.log_probability(col("count"))
    )
    broadcast_vocab = broadcast_frequent(scored_words, frequent_words)

    def score_frequent_tokens(text: bytes) -> tuple[int, int, float, list[bytes]]:
        words = tokens(text)
        row_indices = broadcast_vocab.value.rows_of_words(words)
        scores = broadcast_vocab.value.column("score").to_numpy()[
            row_indices[row_indices >= 0]
        ]
        return (
            len(words),
            len(scores),
            scores.sum(),
            [words[i] for i in np.flatnonzero(row_indices < 0).tolist()],
        )

    output_columns = ("n_tokens", "n_known", "unigram_score")
    scores_col = map_texts(
        score_frequent_tokens,
        "n_tokens bigint, n_known bigint, unigram_score double, rare array<binary>",
    )
    partial_scores = keep(
        docs.select(*doc_key(), scores_col.alias("begun"))
        .select(*DOC_KEY, "begun.*")
        .distinct()
    ).frame
    rare_tokens = partial_scores.select(*DOC_KEY, explode("rare").alias("key"))
    rare_scores = join_lookup(
        rare_tokens, model.counts, ["key"], spread_by=DOC_KEY, how="left"
    ).select(
        *DOC_KEY,
        col("count").isNotNull().cast("bigint").alias("n_known"),
        model.log_probability(zeroifnull("count")).alias("unigram_score"),
    )
    all_scores = partial_scores.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    doc_scores = all_scores.groupBy(*DOC_KEY).agg(
        *(F.sum(name).alias(name) for name in output_columns)
    )
    return join_on_doc_key(
        docs, keep(doc_scores), lambda row: {name: row[name] for name in output_columns}
    )
