"""Exact Jaccard similarity self-join that checks only whether each token set has an earlier match.

Tokens are sorted by ascending frequency, so two similar sets must share a token within a short prefix of
each. Only prefix tokens are joined, using the PPJoin length and positional filters (Xiao et al., 2008) and
a bitmap filter (Sandes et al., 2020). The join key includes the size class of the larger set, so sets of
very different sizes are never paired. None of the filters produces false negatives.

Exact duplicates are separated first. A semi-join over narrow rows then prunes most of the other sets.
The remaining candidates are verified on their full token sets, pairwise when only a few share a token. Large
clusters of similar sets are never expanded into all pairs. Only built-in Spark SQL functions are used.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    log2,
    posexplode_outer,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from freightflow.llm import unrolled
from freightflow.llm.corpus import keep, salted_shuffle_join
from freightflow.operators.joins import join_lookup, join_many_to_many
from freightflow.session import SHUFFLE_PARTITIONS_KEY, setting, get_shuffle_partitions
from freightflow.sources.scratch import WORD_BYTES, Saved, temporary_folder

RARITY_BITS = 18
ROUND_BITS = 4
TOKENS_PER_TASK = 600_000
# Each token-counting task emits one row per hash slot, so it should read many more tokens than there are slots.
TOKENS_PER_SLOT = 64
# Up to this set size, a 64-bit bitmap is enough to distinguish dissimilar sets.
SMALL_SET = 64
# Shuffle full token sets with their index entries only if candidate tokens are replicated at most this many times.
MAX_TOKEN_COPIES = 4
# A token is hot if its count reaches this fraction of the tokens in a shuffle partition.
HOT_SHARE = 1 / 64
# Size classes get wider as sets grow: 7 to 15, 16 to 33, 34 to 61, and so on.
_SIZE_CLASS_SQL = "int(2.5D * sqrt(sqrt({})))".format
_DICTIONARY_BYTES = 2 * 1024 * 1024
_SET_KEY = ["set_id", "set_check"]
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class JaccardThreshold:
    """Bounds and predicates derived from a Jaccard similarity threshold, using exact integer arithmetic."""

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    def prefix_length(self) -> Column:
        """Return the prefix length: one more than the number of a set's ``tokens`` that a match may be missing."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return expr(
            f"int(size(tokens) * {denominator - numerator}L DIV {denominator}) + 1"
        )

    def size_classes(self) -> Column:
        """Return the size classes from an entry's ``size`` to the largest set that can first match at ``position``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_size = f"greatest(size, (size - position) * {numerator + denominator}L DIV {numerator} - size)"
        return expr(f"sequence({_SIZE_CLASS_SQL('size')}, {_SIZE_CLASS_SQL(max_size)})")

    def may_match(self) -> Column:
        """Return a predicate applying the bitmap, positional and length filters to entries ``own`` and ``other``.

        A true match always passes at its first common token.
        """
        size_sum = expr("own.size + other.size")
        folded_xor = "own.low_bits ^ other.low_bits"
        high_xor = f"if(least(own.size, other.size) > {SMALL_SET}, own.high_bits ^ other.high_bits, 0L)"
        hamming_distance = expr(
            f"bit_count({folded_xor} ^ {high_xor}) + bit_count({high_xor})"
        )
        # The first check rejects nearly all pairs. Doubles avoid overflow checks; the margin covers rounding error.
        max_diff_ratio = float((1 - self.threshold) / (1 + self.threshold))
        return (
            expr(
                f"bit_count({folded_xor}) <= (double(own.size) + other.size) * {max_diff_ratio}D + 0.001D"
            )
            & self._is_enough(shiftright(size_sum - hamming_distance, 1), size_sum)
            & self._is_enough(
                expr("least(own.size - own.position, other.size - other.position)"),
                size_sum,
            )
            & self._is_enough(least("own.size", "other.size"), size_sum)
        )

    def matches(self, first: str, second: str) -> Column:
        """Return whether the Jaccard similarity of two full token sets meets the threshold."""
        # array_except builds one hash table, whereas array_intersect builds two.
        overlap = size(first) - size(array_except(first, second))
        return self._is_enough(overlap, size(first) + size(second))

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator)
            >= size_sum.cast("bigint") * numerator
        )


def find_near_duplicate_sets(
    sets: DataFrame, jaccard: JaccardThreshold, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Return the ``place`` of every set that is similar to a set with an earlier ``place``.

    ``sets`` must have a sort key ``place`` and ``tokens``, a non-empty array of distinct 64-bit hashes.
    """
    spark = sets.sparkSession
    hashes = {"set_id": xxhash64("tokens"), "set_check": xxhash64(lit(1), "tokens")}
    with temporary_folder(spark) as temp_dir:
        # The vocabulary overflows Parquet's default dictionary, which would force plain encoding of every token,
        # but a much larger dictionary slows lookups. The legacy format avoids wrapping each token in a group.
        with (
            setting(spark, "parquet.dictionary.page.size", str(_DICTIONARY_BYTES)),
            setting(spark, "spark.sql.parquet.writeLegacyFormat", "true"),
            setting(spark, "parquet.column.statistics.enabled", "false"),
            setting(spark, "parquet.size.statistics.enabled", "false"),
        ):
            saved = keep(
                sets.withColumns(hashes), temp_dir, n_tokens=F.sum(size("tokens"))
            )
        hashed_sets = saved.frame
        n_tokens = saved.measures["n_tokens"] or 1
        set_counts = hashed_sets.groupBy(*_SET_KEY).agg(
            F.min("place").alias("first"), F.count("*").alias("count")
        )
        duplicate_keys = keep(set_counts.where("count > 1").drop("count"), temp_dir)
        with_first = join_lookup(
            hashed_sets, duplicate_keys, _SET_KEY, spread_by=["place"], how="left"
        )
        exact_duplicates = keep(with_first.where("place > first").select("place")).frame

        distinct_sets = with_first.where("first IS NULL OR place = first")
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            n_tokens // (TOKENS_PER_SLOT << rarity_bits),
        )
        # By default, the fast aggregation hash map fits only a quarter of the slots and uses a bulkier row format.
        with (
            setting(
                spark,
                "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
                str(RARITY_BITS),
            ),
            setting(spark, "spark.sql.codegen.aggregate.map.vectorized.enable", "true"),
        ):
            rarity_table = keep(
                _build_rarity_table(hashed_sets.coalesce(n_partitions), rarity_bits),
                temp_dir,
            ).frame
        entries = _build_prefix_index(distinct_sets, jaccard, rarity_table, rarity_bits)
        # Slot counts include colliding tokens, so only a count well above the mean indicates a hot token.
        hot_threshold = 2 + n_tokens * max(
            HOT_SHARE / get_shuffle_partitions(spark), 4 / 2**rarity_bits
        )
        candidate_entries = _filter_candidate_entries(
            entries, n_tokens, hot_threshold, jaccard
        )
        candidate_sets = _get_candidate_sets(hashed_sets, candidate_entries)
    return exact_duplicates.unionByName(
        _verify(candidate_entries, candidate_sets, jaccard)
    )


def _frequency_level(count: Column) -> Column:
    """Encode a token's log-scaled frequency in the top byte of a 64-bit integer."""
    return shiftleft(least(floor(3 * log2(count)), lit(127)), 56)


def _build_rarity_table(sets: DataFrame, n_bits: int) -> DataFrame:
    """Build a single-row table whose ``levels`` array holds the ``_frequency_level`` of each token hash slot.

    Its fixed size lets every set be sorted without a shuffle. Hash collisions only overestimate a token's
    frequency, and any ordering that is consistent across sets yields the same matches.
    """
    slots = sets.selectExpr("explode_outer(tokens) AS token").selectExpr(
        f"int(token & {2**n_bits - 1}) AS id"
    )
    # Add empty slots after aggregating so that the explode and the count run in a single codegen stage.
    counts = sets.sparkSession.range(2**n_bits).join(
        slots.groupBy("id").count().hint("shuffle_hash"), "id", "left"
    )
    levels = counts.select(
        struct("id", _frequency_level(zeroifnull("count") + 1).alias("level")).alias(
            "slot"
        )
    )
    return levels.selectExpr("sort_array(collect_list(slot)).level AS levels")


def _build_prefix_index(
    sets: DataFrame, jaccard: JaccardThreshold, rarity_table: DataFrame, n_bits: int
) -> DataFrame:
    """Build one entry per prefix ``token``, with its ``position`` and the set's ``size`` and parity bitmap.

    Each entry is replicated per size class, and the class is XORed into the token's lowest bits. ``low_bits``
    is the XOR of both bitmap halves; ``high_bits`` is the upper half, or 0 for a small set.
    """
    # Spark uses a primitive sort rather than an object sort only if the array elements are non-nullable.
    rank_sql = f"coalesce(levels[token & {2**n_bits - 1}] | token >>> 8, 0L)"
    sorted_tokens = expr(f"sort_array(transform(tokens, token -> {rank_sql}))")
    # Lambdas cannot reference a subquery. As the only new column, used once, it is inlined rather than copied per row.
    sketches = sets.withColumn("levels", rarity_table.scalar()).select(
        "set_id",
        size("tokens").alias("size"),
        *_build_parity_bitmap(),
        F.slice(sorted_tokens, 1, jaccard.prefix_length()).alias("prefix"),
    )
    prefix_tokens = sketches.select(
        "*", posexplode_outer("prefix").alias("position", "token")
    )
    return prefix_tokens.withColumn(
        "size_class", explode_outer(jaccard.size_classes())
    ).selectExpr(
        "size",
        "position",
        "set_id",
        "low_bits",
        "high_bits",
        "token ^ size_class AS token",
    )


def _build_parity_bitmap() -> tuple[Column, Column]:
    """Build ``low_bits`` and ``high_bits`` from ``tokens``. Only a long set's tail needs a higher-order function."""
    tail = unrolled.tail_sql("tokens")
    low = unrolled.unrolled_xor("tokens", "shiftleft(1L, int({} & 63))".format)
    high = unrolled.unrolled_xor(
        "tokens", "shiftleft(shiftright({0}, 6) & 1, int({0} & 63))".format
    )
    low = low.bitwiseXOR(_parity_bits(0, 1, tokens=tail))
    high = high.bitwiseXOR(_parity_bits(1, tokens=tail))
    return low.alias("low_bits"), zeroifnull(
        when(size("tokens") > SMALL_SET, high)
    ).alias("high_bits")


def _parity_bits(*halves: int, tokens: str = "tokens") -> Column:
    """XOR the given halves of a 128-bit bitmap in which each token flips the bit indexed by its lowest seven bits."""
    bit_masks = ", ".join(
        f"1L << {bit % 64}" if bit // 64 in halves else "0L" for bit in range(128)
    )
    return expr(
        f"aggregate({tokens}, 0L, (bits, token) -> bits ^ array({bit_masks})[token & 127])"
    )


def _filter_candidate_entries(
    entries: DataFrame, n_tokens: int, hot_threshold: float, jaccard: JaccardThreshold
) -> DataFrame:
    """Return entries that pass the filters against another set's entry, or whose token is too hot for a single task.

    The join ``key`` is the low 32 bits of the token; collisions only add extra candidates. Hot keys are
    salted with the set id, so their entries are distributed across partitions and pass unconditionally.
    """
    spark = entries.sparkSession
    is_hot = col("token") >= _frequency_level(lit(hot_threshold))
    join_key = (
        col("token")
        .bitwiseAND(_LOW_32_BITS_MASK)
        .bitwiseOR(when(is_hot, expr("(set_id | 1) << 32")).otherwise(0))
    )
    # Spark does not push joins below a generator, so both sides keep the same plan and reuse one shuffle exchange.
    keyed_entries = entries.withColumn("key", explode(array(join_key))).drop("token")
    is_candidate = jaccard.may_match() & expr("own.set_id <> other.set_id") | expr(
        "own.key >> 32 <> 0"
    )
    other_entries = keyed_entries.alias("other").hint("merge")
    candidates = keyed_entries.alias("own").join(
        other_entries, expr("own.key = other.key") & is_candidate, "semi"
    )
    n_partitions = max(get_shuffle_partitions(spark), n_tokens // TOKENS_PER_TASK)
    # Few entries pass, so using as many partitions for the second shuffle would produce tiny shuffle blocks.
    repartitioned = candidates.repartition(
        max(spark.sparkContext.defaultParallelism, n_partitions // 16), "set_id"
    )
    with setting(spark, SHUFFLE_PARTITIONS_KEY, str(n_partitions)):
        return keep(
            repartitioned.withColumn(
                "key", col("key").bitwiseAND(_LOW_32_BITS_MASK)
            ).distinct()
        ).frame


def _get_candidate_sets(sets: DataFrame, entries: DataFrame) -> Saved:
    """Return the earliest ``place`` and the ``tokens`` of each distinct set referenced by ``entries``."""
    candidates = join_lookup(
        sets,
        keep(entries.select("set_id").distinct()),
        ["set_id"],
        spread_by=["place"],
        how="semi",
    )
    return keep(
        candidates.groupBy("set_id", "tokens").agg(F.min("place").alias("place"))
    )


def _verify(
    candidate_entries: DataFrame, candidate_sets: Saved, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the ``place`` of each candidate set that has an earlier match.

    Most keys have few enough entries to compare all pairs. Skewed keys use a single semi-join, falling back
    to multiple rounds only if their token sets are too large, either in total or for any one key.
    """
    key_stats = candidate_entries.groupBy("key").agg(
        F.count("*").alias("count"), F.sum("size").alias("n_tokens")
    )
    metrics = {
        "most_sets": F.max("count"),
        "most_tokens": F.max("n_tokens"),
        "all_tokens": F.sum("n_tokens"),
    }
    skewed_keys = keep(key_stats.where(col("count") > 2**ROUND_BITS), **metrics)
    unskewed_entries = join_lookup(
        candidate_entries, skewed_keys, ["key"], spread_by=["set_id"], how="anti"
    )
    joined = unskewed_entries.alias("own").join(
        unskewed_entries.alias("other").hint("merge"), "key"
    )
    pairs = joined.where(expr("own.set_id < other.set_id") & jaccard.may_match())
    matches = [_verify_candidate_pairs(pairs, candidate_sets, jaccard)]
    if skewed_keys.n_rows:
        skewed_entries = join_lookup(
            candidate_entries, skewed_keys, ["key"], spread_by=["set_id"], how="semi"
        )
        max_sets, max_tokens, total_tokens = (
            skewed_keys.measures[name] for name in metrics
        )
        if (
            max_tokens <= TOKENS_PER_TASK
            and total_tokens * WORD_BYTES <= MAX_TOKEN_COPIES * candidate_sets.n_bytes
        ):
            matches.append(
                _verify_in_single_pass(skewed_entries, candidate_sets, jaccard)
            )
        else:
            skewed_entries = keep(skewed_entries).frame
            n_rounds = math.ceil(math.log2(max_sets) / ROUND_BITS)
            matches += _verify_in_rounds(
                skewed_entries,
                _get_candidate_sets(candidate_sets.frame, skewed_entries),
                n_rounds,
                jaccard,
            )
    return reduce(
        DataFrame.unionByName, (result.frame for result in matches)
    ).distinct()


def _verify_in_single_pass(
    candidate_entries: DataFrame, candidate_sets: Saved, jaccard: JaccardThreshold
) -> Saved:
    """Return the ``place`` of each candidate with an earlier match, using a semi-join that stops at the first match."""
    entries = candidate_entries.join(candidate_sets.frame.hint("merge"), "set_id").drop(
        "set_id"
    )
    is_candidate = (
        expr("own.key = other.key")
        & jaccard.may_match()
        & expr("other.place < own.place")
    )
    is_match = is_candidate & jaccard.matches("own.tokens", "other.tokens")
    matches = entries.alias("own").join(
        entries.alias("other").hint("merge"), is_match, "semi"
    )
    return keep(matches.select("place").distinct())


def _verify_in_rounds(
    candidate_entries: DataFrame,
    candidate_sets: Saved,
    n_rounds: int,
    jaccard: JaccardThreshold,
) -> list[Saved]:
    """Return, for each round, the ``place`` of the candidates matched to an earlier set in that round.

    Each candidate is assigned by hash to one round in which it acts as the earlier set, and each round is
    sixteen times larger than the last. Matched sets stop probing, so they generate few pairs however
    many matches they have, while an unmatched set is compared with all of its candidates.
    """
    entries = join_lookup(
        candidate_entries,
        keep(candidate_sets.frame.drop("tokens")),
        ["set_id"],
        spread_by=["key"],
    )
    trailing_zeros = expr(f"bit_count(~set_id & ((set_id & {2**63 - 1}) - 1))")
    assigned_round = least(floor(trailing_zeros / ROUND_BITS), lit(n_rounds - 1))

    unmatched, matches = entries, []
    for rounds_remaining in reversed(range(n_rounds)):
        own, other = (
            df.select("key", struct("*").alias(name))
            for name, df in (
                ("own", unmatched),
                ("other", entries.where(assigned_round == rounds_remaining)),
            )
        )
        joined = join_many_to_many(
            own, other, ["key"], left_id="own.set_id", right_id="other.set_id"
        )
        pairs = joined.where(jaccard.may_match() & expr("other.place < own.place"))
        matches.append(_verify_candidate_pairs(pairs, candidate_sets, jaccard))
        if rounds_remaining:
            unmatched = join_lookup(
                unmatched, matches[-1], ["place"], spread_by=["key"], how="anti"
            )
    return matches


def _verify_candidate_pairs(
    pairs: DataFrame, candidate_sets: Saved, jaccard: JaccardThreshold
) -> Saved:
    """Return the later ``place`` of each (``own``, ``other``) entry pair whose full token sets meet the threshold."""
    set_pairs = keep(
        pairs.selectExpr("own.set_id AS own", "other.set_id AS other").distinct()
    ).frame
    for side, opposite_side in (("other", "own"), ("own", "other")):
        token_sets = candidate_sets.select(
            f"set_id AS {side}", f"place AS {side}_place", f"tokens AS {side}_tokens"
        )
        set_pairs = salted_shuffle_join(
            set_pairs, token_sets, [side], spread_by=[opposite_side]
        )
    verified = set_pairs.where(jaccard.matches("own_tokens", "other_tokens"))
    return keep(
        verified.selectExpr("greatest(own_place, other_place) AS place").distinct()
    )
