"""Test shard assignment against a dynamic programming reference that considers all split points."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from shelftrace.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
)


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(1, num_shards):
        min_capacities = np.array(
            [
                np.maximum(
                    min_capacities[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]
                ).min()
                for end in range(len(prefix_sums))
            ]
        )
    return min_capacities[-1]


def make_skewed_corpus(num_docs: int) -> list[tuple]:
    rng = random.Random(num_docs)
    return [
        (doc_id, generate_text(seed, 1 + seed % 97))
        for doc_id in range(num_docs)
        for seed in [rng.randrange(num_docs)]
    ]


CORPORA = {
    "many groups": make_skewed_corpus(1500),
    "a third are copies": [
        *make_skewed_corpus(400),
        *((1000 + n, generate_text("hot", 50)) for n in range(200)),
    ],
    "odd rows": [*make_skewed_corpus(40), *make_edge_case_documents()],
    "fewer groups than shards": [(1, "a"), (2, "b"), (3, "a")],
}


@pytest.mark.parametrize("name", CORPORA)
def test_minimizes_shard_capacity_without_splitting_duplicate_groups(spark, name):
    rows = (
        assign_shards(documents(spark, CORPORA[name]), 16, cells_per_pass=64)
        .orderBy("shard", "slot")
        .collect()
    )

    assert to_sorted_tuples(row[:-3] for row in rows) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in CORPORA[name]
    )
    assert all(
        row["size"] == len((row.text or "").encode()) + 1 and 0 <= row.shard < 16
        for row in rows
    )
    assert [row.slot for row in rows] == [
        slot
        for count in Counter(row.shard for row in rows).values()
        for slot in range(count)
    ]
    groups = [
        list(members)
        for _, members in groupby(rows, lambda row: (row.shard, row.text or ""))
    ]
    assert len(groups) == len({row.text or "" for row in rows})
    max_shard_size = max(
        sum(row["size"] for row in members)
        for _, members in groupby(rows, lambda row: row.shard)
    )
    assert max_shard_size == min_shard_capacity(
        [sum(row["size"] for row in members) for members in groups], 16
    )


def test_written_shards_are_non_empty_and_independent_of_input_partitioning(
    spark, tmp_path
):
    corpus = CORPORA["many groups"]
    write_shards(
        documents(spark, corpus, partitions=7).select("doc_id", "text"),
        16,
        str(tmp_path / "shards"),
    )

    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("doc_id", "size", "shard", "slot")
        .collect()
    )
    assert to_sorted_tuples(written_rows) == to_sorted_tuples(
        assign_shards(documents(spark, corpus), 16, carry=["doc_id"]).collect()
    )
    assert {row.shard for row in written_rows} == set(range(16))


def test_handles_single_shard_and_empty_input(spark):
    assert to_sorted_tuples(
        assign_shards(documents(spark, [(1, "a")]), 1, carry=["doc_id"]).collect()
    ) == [(1, 2, 0, 0)]
    assert assign_shards(documents(spark, []), 16).collect() == []
