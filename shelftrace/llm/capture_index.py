"""Build a single index of all captures in a set of archives using an external merge sort.

Each archive's captures are sorted within their partition to form a *run*. The key space is range-partitioned into ranges
of bounded size, and each task merges its slice of every run with a loser tree (Knuth, TAOCP 5.4.1). The sort key ends
with the record's file and offset, so even captures with the same URL and timestamp can be split across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.addresses import url_key
from shelftrace.llm.frames import Columns, map_partitions, materialize
from shelftrace.llm.texts import sizes_to_offsets, run_start_mask
from shelftrace.operators.joins import join_lookup

CAPTURES_PER_RANGE = 50_000

_SORT_KEY = ("url_key", "micros", "page_key", "file", "offset")
_PASSTHROUGH_COLUMNS = {
    "url_key": "string",
    "captured_at": "timestamp_ntz",
    "url": "string",
    "page_id": "bigint",
    "record_type": "string",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "refers_to": "bigint",
    "file": "string",
    "offset": "bigint",
    "length": "bigint",
}
_ROWS_PER_BATCH = 10_000


def merge_sorted_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """K-way merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Leaf ``num_runs + i`` is run ``i``, and each internal node stores the run that lost the comparison there. When the
    winning run advances, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_b] is None or (
            heads[run_a] is not None and heads[run_a] < heads[run_b]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge the consecutive sorted run slices in one partition and assign each row a zero-based ``rank``."""
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches).combine_chunks().to_batches()[0]
    entries = list(
        zip(*(captures[name].to_pylist() for name in _SORT_KEY), range(len(captures)))
    )
    run_bounds = [
        *np.flatnonzero(run_start_mask(captures["run"].to_numpy())),
        len(entries),
    ]
    merged = merge_sorted_runs(
        [entries[start:end] for start, end in pairwise(run_bounds)]
    )
    for batch_idx, chunk in enumerate(batched(merged, _ROWS_PER_BATCH)):
        rows = captures.take([entry[-1] for entry in chunk])
        yield {
            **{name: rows[name] for name in _PASSTHROUGH_COLUMNS},
            "rank": batch_idx * _ROWS_PER_BATCH + np.arange(len(chunk)),
        }


def index_captures(
    records: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index the response and revisit ``records`` from ``read_archives`` as a capture history per URL.

    ``position`` is zero-based and ordered by ``url_key``, ``captured_at`` and ``page_id``. File and offset only break
    ties, so it does not depend on how pages were distributed across files. ``capture_no`` runs from 1 to ``n_captures``
    within each ``url_key``. Null URLs and timestamps sort first, and null ids sort last. Duplicate records are kept,
    and empty input returns no rows.
    """
    captures = records.filter(
        F.col("record_type").isin("response", "revisit")
    ).withColumn("url_key", url_key(F.col("url")))
    micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("captured_at")
    )
    page_key = F.coalesce("page_id", F.lit(2**63 - 1)).alias("page_key")
    keyed_df = captures.select(
        *_PASSTHROUGH_COLUMNS,
        F.coalesce(micros, F.lit(-(2**63))).alias("micros"),
        page_key,
    )
    run_cols = {
        "run": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    runs = materialize(
        keyed_df.sortWithinPartitions(*_SORT_KEY).withColumns(run_cols), "capture-runs"
    )

    num_partitions = max(
        math.ceil(runs.count() / captures_per_range),
        records.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = runs.repartitionByRange(
        num_partitions, *_SORT_KEY
    ).sortWithinPartitions("serial")
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**_PASSTHROUGH_COLUMNS, "rank": "bigint"}.items()
    )
    merged_df = materialize(
        map_partitions(partitioned_df, _merge_range, schema).withColumn(
            "range", F.spark_partition_id()
        ),
        "index",
    )

    partition_sizes = dict(merged_df.groupBy("range").count().collect())
    partition_offsets = sizes_to_offsets(
        [partition_sizes.get(idx, 0) for idx in range(num_partitions)]
    ).tolist()
    indexed_df = merged_df.withColumn(
        "position",
        F.col("rank")
        + F.get(F.from_json(F.lit(str(partition_offsets)), "array<bigint>"), "range"),
    )
    url_stats = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    capture_no = (F.col("position") - F.col("first") + 1).alias("capture_no")
    return join_lookup(indexed_df, url_stats, "url_key").select(
        "position", *_PASSTHROUGH_COLUMNS, capture_no, "n_captures"
    )
