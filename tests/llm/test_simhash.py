"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison of fingerprints."""

from random import Random

import pytest
from xxhash import xxh64_intdigest

from freightflow.llm.bk_tree import build_tree, search_tree, build_spanning_links
from freightflow.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import sort_nulls_last, rows
from tests.llm.corpora import (
    ASCII_WORD,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_text,
    words,
)


def reference_fingerprint(text):
    tokens = ASCII_WORD.findall(ascii_lower(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_groups(records, radius=3):
    nodes = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in records]
    edges = [
        (src, dst)
        for src in nodes
        for dst in nodes
        if hamming_distance(src[1], dst[1]) <= radius
    ]
    components = find_connected_components(nodes, edges)
    return [
        (
            *node,
            min(
                (doc_id for doc_id, _ in components[node] if doc_id is not None),
                default=None,
            ),
        )
        for node in nodes
    ]


def generate_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous text by one word."""
    rng, tokens = Random(seed), words(seed, 200)
    for step in range(count):
        tokens[rng.randrange(len(tokens))] = f"edit{step}"
        yield " ".join(tokens)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bk_tree_search_matches_brute_force(radius):
    rng = Random(radius)
    values, probes = (
        list({rng.getrandbits(14) - 2**13 << 50 for _ in range(200)}) for _ in range(2)
    )
    expected_pairs = {
        (value, probe)
        for value in values
        for probe in probes
        if hamming_distance(value, probe) <= radius
    }
    matches = list(search_tree(values, *build_tree(values), probes, radius))
    assert {
        (value, probes[i]) for value, probe_indices in matches for i in probe_indices
    } == expected_pairs

    edges = build_spanning_links(matches, probes)
    assert len(edges) <= len(values) + len(probes)
    assert find_connected_components(
        values + probes, edges
    ) == find_connected_components(values + probes, expected_pairs)


def test_near_duplicate_groups_match_brute_force(spark, corpus_with, sample):
    records = [*sample, *EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(records)
    ]
    assert rows(near_duplicate_groups(spark, corpus_with(records))) == sort_nulls_last(
        expected
    )


@pytest.mark.parametrize("radius", [3, 5])
def test_groups_transitive_matches_across_shards(spark, as_if_large, radius):
    texts = [
        text for seed in range(3) for text in generate_near_duplicate_chain(seed, 80)
    ]
    Random(0).shuffle(texts)
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in reference_groups(enumerate(texts), radius)
    ]
    assert 3 <= len({component_id for _, component_id in expected}) < 150
    grouped = group_near_duplicates(
        documents(spark, texts), max_distance=radius, shard_size=3
    )
    assert rows(grouped, "doc_id", "component_id") == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("copy")
    records = [
        (None, text),
        (7, text.upper()),
        (5, text),
        (5, text),
        (3, None),
        (4, " "),
        (6, generate_text(6)),
        (6, generate_text(7)),
    ]
    assert rows(drop_near_duplicates(documents(spark, records))) == rows(
        documents(spark, records[3:5] + records[6:])
    )
