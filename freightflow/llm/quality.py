"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate.

Each rule sets an upper limit on a ratio of text signals. A stratum's cutoffs are the nominal cutoffs times
a *tolerance*, which is calibrated on labelled documents following Learn then Test (Angelopoulos et
al., 2021): a tolerance is admissible if an exact binomial test shows that it rejects no more than the
allowed fraction of good documents. Tests within a stratum are nested, so they need no multiple testing
correction; a Bonferroni correction is applied across strata.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    row_number,
    struct,
)

from freightflow.llm.batches import map_batches, map_texts
from freightflow.llm.corpus import keep, read_corpus
from freightflow.operators.joins import join_lookup

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SIGNALS = (*BASE_SIGNALS, "n_lines", "n_capitals", "n_bare_words")

# Maps each rule to its SQL ratio expression and its nominal cutoff (the cutoff at a tolerance of 1).
RULES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.1),
    "duplicate_line_share": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeated_word_share": ("try_divide(n_repeat_words, n_words)", 0.15),
    "capital_share": ("try_divide(n_capitals, word_chars)", 0.2),
    "bare_word_share": ("try_divide(n_bare_words, n_words)", 0.2),
}
# Candidate tolerances are 2 ** (level / LEVELS_PER_DOUBLING), from 1/16 to 16.
LEVELS_PER_DOUBLING = 8
MAX_LEVEL = 32

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_ALPHA_WORD = re.compile(rb" [^ A-Za-z\x80-\xff]+(?= )")


@dataclass(frozen=True)
class RiskTolerance:
    """Calibration target: with probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the share and the confidence must lie strictly between 0 and 1"
            )


def text_signals(text: bytes) -> tuple[int, ...]:
    """Compute the quality signals of a text, in ``SIGNALS`` order."""
    words = text.split()
    normalized = b" ".join([b"", *words, b""])
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(normalized.translate(None, b" " + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(_NON_ALPHA_WORD.findall(normalized)),
    )


def _count_words_in_repeats(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return WINDOW_WORDS + int(np.minimum(np.diff(repeat_starts), WINDOW_WORDS).sum())


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns and ``base_failed`` (fewer than 10 words, or over 20% of words in repeated 5-grams).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    5-grams that occur more than once. ``n_capitals`` counts A-Z, and ``n_bare_words`` counts ASCII words with no letters.

    All signals are 0 for a null text. Rows are measured independently; existing columns with these names are overwritten.
    """
    signals = map_texts(text_signals, ", ".join(f"{name} bigint" for name in SIGNALS))
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return docs.withColumns({name: signals[name] for name in SIGNALS}).withColumn(
        "base_failed", expr(base_failed_sql)
    )


def _min_passing_level() -> Column:
    """Return the lowest level at which a document's signals pass all rules, or ``MAX_LEVEL + 1`` if there is none."""
    required_tolerance = greatest(
        *(
            expr(ratio_sql) / nominal_cutoff
            for ratio_sql, nominal_cutoff in RULES.values()
        )
    )
    return least(
        greatest(ceil(LEVELS_PER_DOUBLING * log2(required_tolerance)), lit(-MAX_LEVEL)),
        lit(MAX_LEVEL + 1),
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial cumulative probability ``P(X <= successes)``."""
    k = np.arange(successes)
    log_ratios = np.log((trials - k) / (k + 1)) + np.log(
        probability / (1 - probability)
    )
    return float(
        np.exp(
            trials * np.log1p(-probability) + np.append(0, np.cumsum(log_ratios))
        ).sum()
    )


def calibrate_cutoffs(
    doc_signals: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Return the calibrated ``level`` and rule cutoffs for each stratum, with the supporting counts and p-value.

    The holdout set is all documents that have a ``quality`` label (1 for good) and pass the base rules; nothing
    else is fitted on it. Null labels and ids are ignored, ids are deduplicated, and conflicting labels resolve
    to good. Null is treated as its own stratum. The admissible level that best separates bad documents from
    good ones is selected, with ties going to the highest tolerance. Strata with no admissible level are omitted.
    """
    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(quality)) > 0 AS is_good"))
    )
    columns = (
        "doc_id",
        col(stratum_col).alias("stratum"),
        _min_passing_level().alias("level"),
    )
    eligible_docs = doc_signals.where("NOT base_failed").select(*columns)
    holdout = (
        eligible_docs.groupBy("doc_id", "stratum")
        .agg(F.max("level").alias("level"))
        .join(doc_labels, "doc_id")
    )
    histogram = keep(holdout.groupBy("stratum", "level", "is_good").count()).frame
    n_strata = histogram.select("stratum").distinct().count()

    candidates = histogram.selectExpr(
        "*", f"explode(sequence({-MAX_LEVEL}, {MAX_LEVEL})) AS tried"
    )
    rejection_counts = candidates.groupBy("stratum", "tried").agg(
        expr("sum(if(is_good, count, 0)) AS n_good"),
        expr("sum(if(is_good AND level > tried, count, 0)) AS n_good_rejected"),
        expr("sum(if(is_good, 0, count)) AS n_bad"),
        expr("sum(if(NOT is_good AND level > tried, count, 0)) AS n_bad_rejected"),
    )

    def compute_p_values(n_good_rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        counts = zip(n_good_rejected.to_pylist(), n_good.to_pylist())
        return pa.array(
            [binomial_cdf(*pair, risk.false_rejection) for pair in counts], pa.float64()
        )

    with_p_values = rejection_counts.withColumn(
        "p_value",
        map_batches(compute_p_values, "double", col("n_good_rejected"), col("n_good")),
    )
    admissible = keep(with_p_values).frame.where(
        col("p_value") * n_strata <= 1 - risk.confidence
    )
    youden_index = expr(
        "n_bad_rejected / greatest(n_bad, 1) - n_good_rejected / greatest(n_good, 1)"
    )
    rank = row_number().over(
        Window.partitionBy("stratum").orderBy(youden_index.desc(), desc("tried"))
    )
    best_levels = (
        admissible.withColumn("place", rank)
        .where("place = 1")
        .drop("place")
        .withColumnRenamed("tried", "level")
    )
    tolerance = F.pow(2, col("level") / LEVELS_PER_DOUBLING)
    return best_levels.withColumns(
        {
            f"max_{name}": tolerance * nominal_cutoff
            for name, (_, nominal_cutoff) in RULES.items()
        }
    )


def apply_cutoffs(
    doc_signals: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``kept``, which is true if the document passes the base rules and exceeds none of its stratum's cutoffs.

    Cutoffs are inclusive. Only the base rules apply in a stratum without cutoffs. Rows are evaluated
    independently, so duplicates are preserved. An existing ``kept`` column is overwritten.
    """
    join_key = struct(col(stratum_col).alias("stratum"))
    keyed_docs = doc_signals.select(
        struct("*").alias("row"),
        join_key.alias("key"),
        "doc_id",
        _min_passing_level().alias("needed"),
    )
    stratum_levels = keep(cutoffs.selectExpr("struct(stratum) AS key", "level"))
    joined = join_lookup(
        keyed_docs, stratum_levels, ["key"], spread_by=["doc_id"], how="left"
    )
    passes_rules = expr("NOT row.base_failed AND coalesce(needed <= level, true)")
    return joined.select(
        col("row").withField("kept", passes_rules).alias("row")
    ).select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept under the cutoffs calibrated for its language."""
    docs = read_corpus(spark, data_dir).select("doc_id", "lang", "text")
    doc_signals = keep(measure_quality(docs).drop("text")).frame
    cutoffs = calibrate_cutoffs(doc_signals, read_corpus(spark, data_dir, "labels"))
    return apply_cutoffs(doc_signals, cutoffs).select(
        "doc_id", *BASE_SIGNALS, "base_failed", "kept"
    )
