"""BK-trees over 64-bit fingerprints using Hamming distance (Burkhard and Keller, 1973).

A tree is stored as three parallel lists so that it can be serialized in a row: the ``values``, each node's
parent index, and its distance to that parent, which labels the edge between them. Node 0 is the root.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_UINT64_MASK = 2**64 - 1


def build_tree(values: Sequence[int]) -> tuple[list[int], list[int]]:
    """Insert distinct ``values`` in order and return the parent indices and edge distances."""
    children = [{} for _ in values]
    parents, distances = [-1], [0]
    for node in range(1, len(values)):
        child = 0
        while child != node:
            parent = child
            distance = ((values[parent] ^ values[node]) & _UINT64_MASK).bit_count()
            child = children[parent].setdefault(distance, node)
        parents.append(parent)
        distances.append(distance)
    return parents, distances


def search_tree(
    values: Sequence[int],
    parents: Sequence[int],
    distances: Sequence[int],
    probes: Sequence[int],
    radius: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each value within ``radius`` of any probe, along with the indices of the matching probes.

    All probes traverse the tree in one batch. By the triangle inequality, a probe at distance d from a node
    only needs to follow edges labeled d - radius through d + radius.
    """
    children = [{} for _ in values]
    for node in range(1, len(values)):
        children[parents[node]][distances[node]] = node
    value_bits, probe_bits = (
        np.array(fingerprints, np.int64).view(np.uint64)
        for fingerprints in (values, probes)
    )
    stack = [(0, np.arange(len(probes)))]
    while stack:
        node, probe_indices = stack.pop()
        probe_distances = np.bitwise_count(
            probe_bits[probe_indices] ^ value_bits[node]
        ).view(np.int8)
        if len(match_indices := probe_indices[probe_distances <= radius]):
            yield values[node], match_indices
        for edge_distance, child in children[node].items():
            if len(
                candidate_indices := probe_indices[
                    np.abs(probe_distances - edge_distance) <= radius
                ]
            ):
                stack.append((child, candidate_indices))


def build_spanning_links(
    matches: Iterator[tuple[int, np.ndarray]], probes: Sequence[int]
) -> list[tuple[int, int]]:
    """Reduce ``matches`` to at most one edge per value and one per probe, preserving connected components."""
    components = np.array(probes, np.int64)
    anchors = []
    for value, match_indices in matches:
        matched_components = components[match_indices]
        if (min_component := matched_components.min()) != matched_components.max():
            components[np.isin(components, matched_components)] = min_component
        anchors.append((value, match_indices[0]))
    representatives = components.tolist()
    edges = {
        *zip(probes, representatives),
        *((value, representatives[probe_index]) for value, probe_index in anchors),
    }
    return [edge for edge in edges if edge[0] != edge[1]]
