"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within Hamming distance ``r`` agree on at least two of ``r + 2`` bit blocks (Manku et al., WWW 2007). Each
fingerprint therefore gets one blocking key per pair of blocks and is only searched in the trees that hold those keys.
Identical fingerprints are deduplicated first, and tasks emit matches as a spanning forest, so a cluster of duplicates
never produces a quadratic number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelftrace.llm.bk_tree import BKTree
from shelftrace.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    broadcast_if_small,
    document_key,
    pack_rows,
    map_batches,
    materialize,
)
from shelftrace.llm.texts import to_utf8_bytes
from shelftrace.operators.components import find_connected_components
from shelftrace.operators.joins import join_lookup

HASH_SEED = 42

# Rare keys are bucketed into families of about FAMILY_SIZE fingerprints. Hot keys are split into trees of about TREE_SIZE.
FAMILY_SIZE = 512
TREE_SIZE = 16_384

_MAX_VOTES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a UTF-8 text's SimHash as a signed integer. A bit is set if over half of the shingle hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_VOTES_PER_BATCH].view(np.uint8)
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        fingerprints = [
            fingerprint(text, shingle_words) for text in to_utf8_bytes(batch["text"])
        ]
        yield {
            **{name: batch[name] for name in ("doc_id", *DOCUMENT_KEY)},
            "bits": fingerprints,
        }

    texts = docs.select(F.col("doc_id").cast("bigint"), *document_key(), "text")
    return map_batches(
        texts,
        fingerprint_batch,
        "doc_id bigint, id_key bigint, text_key bigint, bits bigint",
    )


def _key_masks(radius: int) -> list[int]:
    """Return a signed bitmask for each pair of the ``radius + 2`` blocks."""
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + 2))
        for block in range(radius + 2)
    ]
    return (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Group distinct fingerprints into ``(family, part, members)`` shards.

    Fingerprints that share a blocking key go to the same family; those that share no key are dropped.
    """
    keys = [
        F.xxhash64(F.lit(mask), F.col("bits").bitwiseAND(mask))
        for mask in _key_masks(radius)
    ]
    keyed = fingerprints.select("bits", F.explode(F.array(*keys)).alias("key"))
    shared_keys = materialize(
        keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1"),
        "simhash-keys",
    )
    num_families = math.ceil(
        (shared_keys.agg(F.sum("size")).first()[0] or 1) / FAMILY_SIZE
    )

    is_rare_key = F.col("size") <= min(FAMILY_SIZE, tree_size)
    family = F.when(is_rare_key, F.pmod("key", F.lit(num_families))).otherwise(
        F.col("key")
    )
    salt = F.pmod(F.xxhash64("bits"), F.ceil(F.col("size") / tree_size))
    grouped = keyed.join(shared_keys, "key").groupBy(
        family.alias("family"), salt.alias("part")
    )
    return grouped.agg(F.collect_list("bits").alias("members"))


def _build_trees(shards: pa.RecordBatch) -> Iterator[Columns]:
    trees = [BKTree.build(members.values.to_numpy()) for members in shards["members"]]
    nodes = [tree.nodes for tree in trees]
    edges = [tree.edges for tree in trees]
    yield {
        "family": shards["family"],
        "part": shards["part"],
        "nodes": nodes,
        "edges": edges,
    }


def _find_spanning_edges(tree: BKTree, queries: np.ndarray, radius: int) -> Columns:
    """Use union-find to reduce the matches to at most one edge per fingerprint, preserving connectivity."""
    members = np.concatenate((tree.nodes, queries))
    roots = np.arange(len(members))
    for query_indices, node_indices in tree.search(queries, radius):
        left = roots[len(tree.nodes) + query_indices]
        right = roots[node_indices]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
    has_edge = members != members[roots]
    return {"one": members[has_edge], "other": members[roots[has_edge]]}


def _search_trees(searches: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    for nodes, edges, queries in zip(
        searches["nodes"], searches["edges"], searches["queries"]
    ):
        tree = BKTree(nodes.values.to_numpy(), edges.values.to_numpy())
        yield _find_spanning_edges(tree, queries.values.to_numpy(), radius)


def find_component_roots(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Return ``(bits, root)``, mapping each fingerprint to the smallest one in its connected component.

    The input ``bits`` must be distinct. Fingerprints within Hamming distance ``radius`` are connected, and the roots
    themselves are omitted from the output. The trees are broadcast if their total size is at most ``broadcast_bytes``,
    which defaults to the session's threshold. Otherwise a shuffle join is used, with the same result.
    """
    if not 0 <= radius <= 62:
        raise ValueError("the bit distance must lie between 0 and 62")
    schema = "family bigint, part bigint, nodes array<bigint>, edges array<bigint>"
    trees = materialize(
        map_batches(
            _shard_fingerprints(fingerprints, radius, tree_size), _build_trees, schema
        ),
        "simhash-trees",
    )

    # Query each tree's members against that tree and all earlier trees in the same family.
    target_part = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    queries = trees.select("family", F.col("nodes").alias("queries"), target_part).hint(
        "rebalance"
    )
    searches = queries.join(
        broadcast_if_small(trees, 16 * F.size("nodes") + 96, broadcast_bytes),
        ["family", "part"],
    )
    edges = map_batches(
        searches, partial(_search_trees, radius=radius), "one bigint, other bigint"
    )
    return find_connected_components(edges, "one", "other").withColumnRenamed(
        "node", "bits"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, document key and fingerprint, with the ``root`` fingerprint of its component."""
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words), "simhash")
    roots = find_component_roots(fingerprints.select("bits").distinct(), max_distance)
    return fingerprints.join(roots, "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)`` for each row.

    Texts are lowercased (ASCII only), split into shingles of ``shingle_words`` words and hashed with XXH64.
    ``fingerprint`` has 16 hex digits. Fingerprints within Hamming distance ``max_distance`` are connected, and
    ``component_id`` is the smallest id in the connected component.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null, empty or blank text has fingerprint
    zero and is matched like any other. Long texts are not truncated, and duplicate rows are preserved. Rows with null
    ids are clustered but never supply the ``component_id``. Other columns are ignored.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    with_component_id = join_lookup(
        components,
        components.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "root",
    )
    return with_component_id.select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id from each ``near_duplicate_groups`` component, with all its columns.

    Null ids sort last, ties are broken by text hash, and only one copy of a duplicate row is kept.
    """
    min_key = F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_key)
        .select("first.*")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    deduplicated = (
        pack_rows(docs).withColumn("copy_no", row_number).filter("copy_no = 1")
    )
    return deduplicated.join(canonical_keys, DOCUMENT_KEY, "left_semi").select("row.*")
