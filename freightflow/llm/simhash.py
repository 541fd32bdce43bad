"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first, then bucketed by blocks of bits so that any two within the Hamming
distance threshold share a bucket (Manku et al., 2007). Each bucket is split into shards of bounded size,
each shard is indexed in a BK-tree, and the trees are probed with the bucket's fingerprints. The trees
are broadcast if their measured size allows, and shuffled otherwise.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    nullif,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from freightflow.graph.connectivity import find_component_roots
from freightflow.llm.batches import map_batches, map_texts
from freightflow.llm.bk_tree import build_tree, search_tree, build_spanning_links
from freightflow.llm.corpus import (
    DOC_KEY,
    NULL_ID_RANK,
    join_on_doc_key,
    doc_key,
    keep,
    read_corpus,
)
from freightflow.operators.joins import join_lookup
from freightflow.session import get_shuffle_partitions
from freightflow.sources.scratch import Saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHARD_SIZE = 2048
KEY_BLOCKS = 2
_BUCKET_KEY = ["mask", "bits"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle; a null text or one with no words has fingerprint 0 and is matched like any other. Documents are
    connected if their fingerprints differ in at most ``max_distance`` bits. Duplicate rows are preserved and
    share a component. A component's id is null only if all of its document ids are null. Existing columns
    with either name are overwritten.
    """
    return join_on_doc_key(
        docs,
        keep(_assign_representatives(docs, shingle_words, max_distance, shard_size)),
        lambda row: {
            "fingerprint": row["fingerprint"],
            "component_id": nullif(row["leader"]["doc_rank"], lit(NULL_ID_RANK)),
        },
        may_broadcast=False,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return exactly one unmodified row per ``group_near_duplicates`` component.

    Keeps the row with the smallest id, nulls last. Ties are broken by hashes of the text and of the row.
    """
    members = _assign_representatives(docs, shingle_words, max_distance, shard_size)
    representatives = keep(
        members.where(struct(*DOC_KEY) == col("leader")).select(*DOC_KEY)
    )
    rows = docs.select(*doc_key(), struct("*").alias("row")).join(
        representatives.for_join, list(DOC_KEY), "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(xxhash64(col("row").cast("string")))
    )
    return rows.withColumn("listing", row_number).where("listing = 1").select("row.*")


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct document key with its ``fingerprint`` and the smallest key in its component (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance <= 64 - KEY_BLOCKS:
        raise ValueError(
            "shingles need a word, and the distance must leave some bits to agree"
        )
    fingerprint_col = map_texts(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = keep(
        docs.select(*doc_key(), fingerprint_col.alias("fingerprint")).distinct()
    ).frame
    roots = find_component_roots(
        _find_spanning_edges(
            _build_shard_trees(fingerprints, max_distance, shard_size), max_distance
        )
    )

    with_roots = join_lookup(
        fingerprints,
        roots.renamed(node="fingerprint"),
        ["fingerprint"],
        spread_by=DOC_KEY,
        how="left",
    )
    members = keep(with_roots.withColumn("root", coalesce("root", "fingerprint"))).frame
    components = members.groupBy("root").agg(
        F.min(struct(*DOC_KEY)).alias("leader"), count("*").alias("count")
    )
    assignments = join_lookup(
        members,
        keep(components.where("count > 1")),
        ["root"],
        spread_by=DOC_KEY,
        how="left",
    )
    return assignments.select(
        *DOC_KEY, "fingerprint", coalesce("leader", struct(*DOC_KEY)).alias("leader")
    )


def _band_masks(max_distance: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` are equal under at least one mask."""
    n_blocks = max_distance + KEY_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, KEY_BLOCKS)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> Saved:
    """Build one BK-tree per ``shard`` of up to roughly ``shard_size`` values, skipping single-fingerprint buckets."""
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    with_masks = distinct_fingerprints.select(
        "*", explode(lit(_band_masks(max_distance))).alias("mask")
    )
    bucketed = with_masks.withColumn("bits", expr("fingerprint & mask"))
    bucket_sizes = bucketed.groupBy(*_BUCKET_KEY).count().where("count > 1")
    shard_counts = keep(
        bucket_sizes.select(
            *_BUCKET_KEY, ceil(col("count") / shard_size).alias("n_shards")
        )
    )
    shards = (
        join_lookup(bucketed, shard_counts, _BUCKET_KEY, spread_by=["fingerprint"])
        .groupBy(
            *_BUCKET_KEY,
            "n_shards",
            expr("pmod(xxhash64(fingerprint), n_shards) AS shard")
        )
        .agg(expr("sort_array(collect_list(fingerprint)) AS values"))
    )

    def build_trees(values: pa.Array) -> pa.Array:
        list_type = pa.list_(pa.int32())
        return pa.array(
            map(build_tree, values.to_pylist()),
            pa.struct({"parents": list_type, "distances": list_type}),
        )

    tree = map_batches(
        build_trees, "parents array<int>, distances array<int>", col("values")
    )
    return keep(shards.withColumn("tree", tree).select(*shards.columns, "tree.*"))


def _find_spanning_edges(trees: Saved, radius: int) -> DataFrame:
    """Return edges spanning the components. Each shard probes its own tree and those of later shards in its bucket."""

    def search_trees(
        values: pa.Array, parents: pa.Array, distances: pa.Array, probes: pa.Array
    ) -> pa.Array:
        search_args = (
            [column.as_py() for column in row]
            for row in zip(values, parents, distances, probes)
        )
        edges = [
            build_spanning_links(search_tree(*args, radius), args[-1])
            for args in search_args
        ]
        return pa.array(
            edges, pa.list_(pa.struct({"src": pa.int64(), "dst": pa.int64()}))
        )

    shard_probes = trees.frame.selectExpr(
        *_BUCKET_KEY,
        "values AS probes",
        "explode(sequence(shard, n_shards - 1)) AS shard"
    )
    repartitioned = shard_probes.repartition(
        get_shuffle_partitions(shard_probes.sparkSession), *_BUCKET_KEY, "shard"
    )
    edges_col = map_batches(
        search_trees,
        "array<struct<src: bigint, dst: bigint>>",
        *map(col, ("values", "parents", "distances", "probes"))
    )
    return (
        repartitioned.join(trees.for_join, [*_BUCKET_KEY, "shard"])
        .select(inline(edges_col))
        .distinct()
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_corpus(spark, data_dir))
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
