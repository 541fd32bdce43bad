"""Find senders with similar destination sets using a similarity join with prefix filtering.

With every set sorted by ascending destination frequency, two similar sets must share a member of their
prefixes, so no pair is missed. Frequent destinations sort last and generate no candidate pairs.
Identical sets are deduplicated by a 128-bit fingerprint and compared once, through a representative (``leader``).
A bitmap per set prunes most remaining pairs, with no false negatives, before members are compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bit_xor, col, explode, expr, lit, xxhash64

from freightflow.operators.joins import (
    join_on_endpoints,
    join_lookup,
    join_many_to_many,
)
from freightflow.operators.ordering import with_rank
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.scratch import Saved, save, save_as_table
from freightflow.sources.tables import read_table

HASH_COLUMNS = ["hash_1", "hash_2"]
SET_KEY_COLUMNS = ["size", *HASH_COLUMNS]
BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]
PAIR_SIDES = ("small", "large")


def find_similar_senders(
    shipments: DataFrame, min_similarity: float = 0.6, min_size: int = 3
) -> DataFrame:
    """Return all origin pairs whose destination sets have a Jaccard ``similarity`` of at least ``min_similarity``."""
    origin_destinations = save_as_table(
        shipments.select(*ENDPOINTS).dropna().distinct()
    ).frame
    hashes = [
        bit_xor(xxhash64(lit(name), "destination")).alias(name) for name in HASH_COLUMNS
    ]
    set_summaries = origin_destinations.groupBy("origin").agg(
        expr("count(*) AS size"), *hashes, *_parity_bitmap()
    )
    sketches = save_as_table(set_summaries.where(col("size") >= min_size))
    fingerprints = sketches.frame.drop(*BITMAP_COLUMNS)
    leaders = save(
        fingerprints.groupBy(*SET_KEY_COLUMNS).agg(
            expr("min(origin) AS leader"), expr("count(*) AS n_origins")
        )
    )
    members = save_as_table(
        join_lookup(
            origin_destinations,
            leaders.select("leader AS origin", "size"),
            ["origin"],
            spread_by=ENDPOINTS,
        )
    )

    threshold = Fraction(str(min_similarity))
    candidates = _find_candidate_pairs(
        _build_prefixes(members.frame, threshold), threshold
    )
    scored_pairs = _overlaps(
        _filter_by_bitmap(candidates, sketches, threshold), members.frame
    )
    self_matches = leaders.frame.where("n_origins > 1").selectExpr(
        "leader", "leader", "size", "1D"
    )
    matches = save(
        scored_pairs.where(col("similarity") >= min_similarity).union(self_matches)
    )
    return _expand_to_origin_pairs(
        matches,
        join_lookup(fingerprints, leaders, SET_KEY_COLUMNS, spread_by=["origin"]),
    )


def _meets_threshold_sql(count: str, ratio: Fraction, size: str) -> str:
    """Return SQL for ``count >= ratio * size`` in exact integer arithmetic."""
    return f"{ratio.denominator} * {count} >= {ratio.numerator} * {size}"


def _parity_bitmap() -> list[Column]:
    """Return the aggregates for a set's ``BITMAP_COLUMNS``. Each destination flips the bit selected by its hash."""
    word_index = f"pmod(hash(destination) >> 6, {len(BITMAP_COLUMNS)})"
    bit_mask = "shiftleft(1L, hash(destination) & 63)"
    return [
        expr(f"bit_xor(if({word_index} = {index}, {bit_mask}, 0L)) AS {name}")
        for index, name in enumerate(BITMAP_COLUMNS)
    ]


def _build_prefixes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members that could be a similar pair's first overlap. ``n_left`` counts that member and all later ones."""
    frequencies = save(members.groupBy("destination").count())
    with_frequency = save_as_table(
        join_lookup(members, frequencies, ["destination"], spread_by=["origin"])
    )
    ranked = with_rank(
        with_frequency, order=["count", "destination"], within=["origin"]
    ).where("count > 1")
    with_remaining = ranked.selectExpr(
        "destination", "origin", "size", "size - rank + 1 AS n_left"
    )
    return save_as_table(
        with_remaining.where(_meets_threshold_sql("n_left", threshold, "size"))
    ).frame


def _find_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that share a destination early enough in both to still reach the threshold."""
    min_overlap_ratio = threshold / (1 + threshold)
    small_prefixes = prefixes.where(
        _meets_threshold_sql("n_left", 2 * min_overlap_ratio, "size")
    )
    prefix_matches = join_many_to_many(
        small_prefixes.toDF("destination", "small", "small_size", "small_left"),
        prefixes.toDF("destination", "large", "large_size", "large_left"),
        ["destination"],
        left_id="small",
        right_id="large",
    )
    return (
        prefix_matches.where(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .where(
            _meets_threshold_sql(
                "least(small_left, large_left)",
                min_overlap_ratio,
                "(small_size + large_size)",
            )
        )
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )


def _filter_by_bitmap(
    candidates: DataFrame, sketches: Saved, threshold: Fraction
) -> Saved:
    """Keep the pairs that can still reach the threshold, given that each differing bit implies an unshared member."""
    with_bitmaps = join_on_endpoints(
        save_as_table(candidates).frame,
        sketches.select("origin", *BITMAP_COLUMNS),
        "origin",
        PAIR_SIDES,
    )
    hamming_distance = " + ".join(
        f"bit_count(small_{name} ^ large_{name})" for name in BITMAP_COLUMNS
    )
    total_size = "(small_size + large_size)"
    can_match = _meets_threshold_sql(
        f"({total_size} - ({hamming_distance}))",
        2 * threshold / (1 + threshold),
        total_size,
    )
    return save(with_bitmaps.where(can_match).select(*candidates.columns))


def _overlaps(candidates: Saved, members: DataFrame) -> DataFrame:
    """Count shared destinations with row-level joins, so that even a hub's set is never collected in one task."""
    candidate_origins = save(
        candidates.frame.select(explode(array(*PAIR_SIDES)).alias("origin")).distinct()
    )
    candidate_members = save_as_table(
        join_lookup(
            members,
            candidate_origins,
            ["origin"],
            how="left_semi",
            spread_by=["destination"],
        )
    )
    small_members, large_members = (
        candidate_members.select(f"origin AS {side}", "destination")
        for side in PAIR_SIDES
    )
    probes = join_lookup(
        small_members.frame, candidates, ["small"], spread_by=["destination"]
    )
    return (
        join_lookup(
            probes,
            large_members,
            ["large", "destination"],
            how="left_semi",
            spread_by=["small"],
        )
        .groupBy(*candidates.frame.columns)
        .agg(expr("count(*) AS n_shared"))
        .selectExpr(
            "small",
            "large",
            "n_shared",
            "n_shared / (small_size + large_size - n_shared) AS similarity",
        )
    )


def _expand_to_origin_pairs(matches: Saved, origin_leaders: DataFrame) -> DataFrame:
    """Expand each match between two leaders into all pairs of the origins they represent."""
    left_matches = join_lookup(
        origin_leaders.selectExpr("leader AS small", "origin AS one"),
        matches,
        ["small"],
        spread_by=["one"],
    )
    right_origins = origin_leaders.selectExpr("leader AS large", "origin AS other")
    pairs = join_many_to_many(
        left_matches, right_origins, ["large"], left_id="one", right_id="other"
    )
    return pairs.where("small <> large OR one < other").selectExpr(
        "least(one, other) AS origin_a",
        "greatest(one, other) AS origin_b",
        "n_shared",
        "similarity",
    )


def similar_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of senders that serve nearly the same destinations and could share vehicles."""
    return find_similar_senders(read_table(spark, data_dir, "shipments"))
