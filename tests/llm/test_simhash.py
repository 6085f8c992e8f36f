"""Test SimHash grouping and BK-tree search against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from shelftrace.llm.bk_tree import BKTree
from shelftrace.llm.simhash import (
    drop_near_duplicates,
    find_component_roots,
    near_duplicate_groups,
)
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_component_roots(fingerprints: set[int]) -> dict[int, int]:
    roots = {}
    for root in sorted(fingerprints):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            neighbours = [
                candidate
                for candidate in fingerprints
                if candidate not in roots and hamming_distance(node, candidate) <= 3
            ]
            roots.update(dict.fromkeys(neighbours, root))
            queue += neighbours
    return roots


def make_clustered_fingerprints() -> list[int]:
    """Return signed fingerprints: a cluster that varies only in the top 20 bits, a long chain and random values."""
    rng = random.Random(1)
    cluster = [rng.getrandbits(20) * 2**44 for _ in range(300)]
    chain = [0x5555555555555555 ^ (8**steps - 1) for steps in range(21)]
    return (
        np.unique(
            np.uint64(cluster + chain + [rng.getrandbits(64) for _ in range(200)])
        )
        .view(np.int64)
        .tolist()
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    near_duplicates = [
        (100 + n, f"{generate_text(n % 4, 400)} {generate_text(n, n // 4)}")
        for n in range(60)
    ]
    return [
        *near_duplicates,
        (7, generate_text(0, 400).upper()),
        (5, generate_text(1, 400).replace(" ", "\n\t")),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    """Return each row's doc ID, fingerprint, component ID and component root (its minimum fingerprint)."""
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in corpus
    ]
    roots = reference_component_roots({bits for _, bits in doc_fingerprints})
    doc_ids_by_root = {
        root: [
            doc_id
            for doc_id, bits in doc_fingerprints
            if roots[bits] == root and doc_id
        ]
        for root in roots.values()
    }
    return [
        (
            doc_id,
            f"{bits:016x}",
            min(doc_ids_by_root[roots[bits]], default=None),
            roots[bits],
        )
        for doc_id, bits in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 3, 30, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.array(make_clustered_fingerprints())
    tree = BKTree.build(np.append(fingerprints, fingerprints[:9]))

    matches = [
        (fingerprints[query_idx], tree.nodes[node_idx])
        for batch in tree.search(fingerprints, radius)
        for query_idx, node_idx in zip(*batch)
    ]
    assert sorted(matches) == sorted(
        (a, b)
        for a in fingerprints.tolist()
        for b in fingerprints.tolist()
        if hamming_distance(a, b) <= radius
    )


def test_splitting_hot_keys_across_shuffled_trees_preserves_components(spark):
    fingerprints = make_clustered_fingerprints()
    roots = find_component_roots(
        create_local_dataframe(spark, zip(fingerprints), "bits bigint"),
        3,
        tree_size=16,
        broadcast_bytes=0,
    )

    assert dict(roots.collect()) == {
        bits: root
        for bits, root in reference_component_roots(set(fingerprints)).items()
        if bits != root
    }


def test_near_duplicate_groups_match_brute_force(spark, corpus, expected):
    groups = near_duplicate_groups(documents(spark, corpus)).collect()

    assert len({root for *_, root in expected}) < len({row[1] for row in expected})
    assert to_sorted_tuples(groups) == to_sorted_tuples(row[:3] for row in expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, corpus, expected
):
    deduplicated_rows = drop_near_duplicates(documents(spark, corpus)).collect()

    assert to_sorted_tuples(
        [row.doc_id] for row in deduplicated_rows
    ) == to_sorted_tuples({row[3]: row[2:3] for row in expected}.values())
    assert all(
        tuple(row[:2]) in corpus and tuple(row[2:]) == CONFLICTING_COLUMN_NAMES
        for row in deduplicated_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
