"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

1. Filter out suffixes that cannot fall under a deep node. Each window has an *anchor* (minimizer), its n-gram with the
   smallest hash. Equal windows have equal anchors, so a window whose anchor is unique in the corpus is not a duplicate.
2. Count the remaining suffixes by prefix, extending skewed prefixes until every group fits in memory.
3. Build a subtree per group. Its deep nodes give both boundaries of every maximal repeat (see ``suffix_tree``).
4. Pair the boundaries within each document and remove the words between them.

Words are compared by 64-bit hashes, so two different windows collide with a probability of at most about 2^-64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    broadcast_if_small,
    document_key,
    pack_rows,
    map_batches,
    map_groups,
    materialize,
    unpack_rows,
)
from shelftrace.llm.suffix_tree import (
    ALL_MARKS,
    LEFT_END,
    ORIGINAL,
    RIGHT_END,
    PrefixPartition,
    SuffixSubtree,
    label_depths,
    compute_suffix_labels,
    suffix_dtype,
)
from shelftrace.llm.texts import (
    TextBlock,
    combine_hashes,
    expand_ranges,
    ngram_hashes,
    run_start_mask,
    text_blocks,
)

# Average number of suffixes per subtree. Building a subtree takes about 300 bytes per suffix.
SUFFIXES_PER_GROUP = 100_000

# Maximum number of skewed prefixes per prefix length. Their hashes are serialized with every task.
MAX_SKEWED_PREFIXES = 4_000_000

_ANCHOR_WORDS = 8


def _take_document_keys(
    rows: pa.RecordBatch, doc_indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: rows[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY}


def _compute_anchors(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Emit one row per run of consecutive windows with the same anchor.

    An anchor that repeats within the block is flagged as ``shared``. Only its first row needs to be matched against
    other blocks, so the rest are salted. This prevents skew when a passage occurs in, say, a third of all documents.
    """
    width = min(_ANCHOR_WORDS, window)
    for rows, block in text_blocks(batch):
        starts = block.window_starts(window)
        if not len(starts):
            continue
        ngrams = ngram_hashes(block.word_hashes, width)
        count = len(ngrams) - (window - width)
        min_hashes = ngrams[:count].copy()
        shifts = np.zeros(count, np.int32)
        for shift in range(1, window - width + 1):
            shifts[ngrams[shift : shift + count] < min_hashes] = shift
            np.minimum(min_hashes, ngrams[shift : shift + count], out=min_hashes)

        run_starts = np.flatnonzero(run_start_mask(starts + shifts[starts]))
        anchors = min_hashes[starts[run_starts]]
        doc_indices = block.word_owners[starts[run_starts]]
        first = starts[run_starts] - block.word_offsets[doc_indices]
        keys = _take_document_keys(rows, doc_indices)
        anchor_index = pd.Index(anchors)
        salted_anchors = combine_hashes(
            anchors, (keys["id_key"] ^ run_starts).view(np.uint64)
        )
        yield {
            **keys,
            "first": first,
            "last": first + np.diff(run_starts, append=len(starts)) - 1,
            "anchor": np.where(anchor_index.duplicated(), salted_anchors, anchors).view(
                np.int64
            ),
            "shared": anchor_index.duplicated(keep=False),
        }


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``(first, last)`` ranges into a sorted ``ranges`` array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first")
    prev_max_last = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("apart", F.col("first") > prev_max_last + 1)
    numbered = flagged.withColumn("range_no", F.count_if("apart").over(doc_window))
    merged = numbered.groupBy(*DOCUMENT_KEY, "range_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")
    )


def _join_ranges(df: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    return df.join(
        broadcast_if_small(ranges, 32 * F.size("ranges") + 96), DOCUMENT_KEY, how
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Extract the text of each range of windows, plus one word of context on each side where available."""
    for rows, block in text_blocks(batch):
        doc_indices = np.repeat(
            np.arange(len(block)), rows["ranges"].value_lengths().to_numpy()
        )
        first, last = (field.to_numpy() for field in rows["ranges"].flatten().flatten())
        doc_offsets, (word_starts, word_ends) = (
            block.word_offsets[doc_indices],
            block.word_bounds,
        )
        byte_starts = word_starts[doc_offsets + np.maximum(first - 1, 0)]
        byte_ends = word_ends[
            doc_offsets + np.minimum(last + window, block.word_counts[doc_indices] - 1)
        ]
        texts = [
            block.data[start:end].tobytes()
            for start, end in zip(byte_starts, byte_ends)
        ]
        yield {
            **_take_document_keys(rows, doc_indices),
            "first": first,
            "last": last,
            "text": texts,
        }


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages covering every occurrence of every duplicated window. May include false positives."""
    texts = docs.select(*document_key(), "text")
    range_schema = "id_key bigint, text_key bigint, first int, last int"
    anchors = map_batches(
        texts,
        partial(_compute_anchors, window=window),
        f"{range_schema}, anchor bigint, shared boolean",
    )
    anchor_counts = anchors.withColumn(
        "occurrences", F.count("*").over(Window.partitionBy("anchor"))
    )
    ranges = materialize(
        _merge_ranges(anchor_counts.where("shared OR occurrences > 1")),
        "shared-anchors",
    )
    candidates = _join_ranges(texts, ranges, "inner")
    return materialize(
        map_batches(
            candidates,
            partial(_extract_passages, window=window),
            f"{range_schema}, text binary",
        ),
        "passages",
    )


def _iter_suffixes(passages: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    for rows, block in text_blocks(passages):
        first = rows["first"].to_numpy()
        last = rows["last"].to_numpy()
        # Pad both ends with a sentinel word unique to the document, so no repeat crosses a document boundary.
        terminators = combine_hashes(
            *(rows[name].to_numpy().view(np.uint64) for name in DOCUMENT_KEY)
        )
        words = np.repeat(terminators, block.word_counts + 2)
        words[np.arange(len(block.word_owners)) + 2 * block.word_owners + 1] = (
            block.word_hashes
        )

        range_starts = (
            block.word_offsets[:-1] + 2 * np.arange(len(block)) + 1 + (first > 0)
        )
        passage_indices, starts = expand_ranges(range_starts, last - first + 1)
        suffixes = np.empty(len(starts), suffix_dtype(window))
        for name, keys in _take_document_keys(rows, passage_indices).items():
            suffixes[name] = keys
        suffixes["start"] = starts + (first - range_starts)[passage_indices]
        suffixes["marks"] = ALL_MARKS
        suffixes["before"] = words[starts - 1]
        suffixes["labels"] = compute_suffix_labels(words, starts, window)
        yield suffixes


def _count_prefixes(
    passages: pa.RecordBatch, window: int, partition: PrefixPartition
) -> Iterator[Columns]:
    for suffixes in _iter_suffixes(passages, window):
        prefixes, skewed_indices = partition.prefixes(suffixes["labels"])
        unique_prefixes, counts = np.unique(
            prefixes[skewed_indices], return_counts=True
        )
        yield {"prefix": unique_prefixes.view(np.int64), "suffixes": counts}


def _partition_by_prefix(
    passages: DataFrame, window: int, group_suffixes: int
) -> PrefixPartition:
    """Build the partitioning by extending prefixes that exceed a quarter of the group size, one label per pass."""
    total_suffixes = (
        passages.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
    )
    skew_threshold = max(
        group_suffixes // 4, math.ceil(total_suffixes / MAX_SKEWED_PREFIXES)
    )
    partition = PrefixPartition(max(math.ceil(total_suffixes / group_suffixes), 1))
    while (
        partition.groups > 1 and len(partition.crowded) < len(label_depths(window)) - 1
    ):
        count_fn = partial(_count_prefixes, window=window, partition=partition)
        counts = map_batches(passages, count_fn, "prefix bigint, suffixes bigint")
        skewed = (
            counts.groupBy("prefix")
            .agg(F.sum("suffixes").alias("size"))
            .where(F.col("size") > skew_threshold)
            .toArrow()
        )
        if not skewed.num_rows:
            break
        skewed_prefixes = np.sort(skewed["prefix"].to_numpy().view(np.uint64))
        partition = PrefixPartition(
            partition.groups, (*partition.crowded, skewed_prefixes)
        )
    return partition


def _assign_suffix_groups(
    passages: pa.RecordBatch, window: int, partition: PrefixPartition
) -> Iterator[Columns]:
    """Prune each block's suffixes with a local subtree and serialize the rest into one row per group."""
    for suffixes in _iter_suffixes(passages, window):
        assigned, group_ids = partition.deal(SuffixSubtree(suffixes).marked_leaves())
        order = np.argsort(group_ids, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(group_ids[order]))
        payloads = [
            group.tobytes()
            for group in np.split(assigned.take(order), group_starts[1:])
        ]
        yield {
            "subtree": group_ids[order[group_starts]].astype(np.int64),
            "suffixes": payloads,
        }


def _find_repeat_boundaries(group: pa.Table, window: int) -> Columns:
    leaves = SuffixSubtree(
        np.frombuffer(b"".join(group["suffixes"].to_pylist()), suffix_dtype(window))
    ).marked_leaves()
    leaves = leaves.compress(leaves["marks"] != ALL_MARKS)
    return {
        name: np.ascontiguousarray(leaves[name])
        for name in (*DOCUMENT_KEY, "start", "marks")
    }


def _find_repeated_ranges(
    docs: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return each document's word ``ranges`` that duplicate an earlier window, omitting documents with none."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    passages = _find_candidate_passages(docs, window)
    assign_fn = partial(
        _assign_suffix_groups,
        window=window,
        partition=_partition_by_prefix(passages, window, group_suffixes),
    )
    groups = map_batches(passages, assign_fn, "subtree bigint, suffixes binary")
    schema = "id_key bigint, text_key bigint, start int, marks int"
    leaves = map_groups(
        groups, ["subtree"], partial(_find_repeat_boundaries, window=window), schema
    )

    marks = F.col("marks")
    boundaries = (
        leaves.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.bit_or("marks").alias("marks"))
    )
    latest_left_end = F.max(F.when(marks.bitwiseAND(LEFT_END) > 0, F.col("start")))
    repeats = (
        boundaries.where(marks.bitwiseAND(ORIGINAL) == 0)
        .withColumn(
            "first",
            latest_left_end.over(Window.partitionBy(*DOCUMENT_KEY).orderBy("start")),
        )
        .where(marks.bitwiseAND(RIGHT_END) > 0)
        .withColumn("last", F.col("start") + (window - 1))
    )
    return materialize(_merge_ranges(repeats), "repeats")


def find_repeated_spans(
    docs: DataFrame, window: int = 20, group_suffixes: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Return ``(doc_id, first, last)`` for each maximal word span (0-based) that ``remove_repeats`` would remove."""
    doc_ids = docs.select(*document_key(), "doc_id")
    return _join_ranges(
        doc_ids, _find_repeated_ranges(docs, window, group_suffixes), "inner"
    ).select("doc_id", F.inline("ranges"))


def _remove_word_ranges(text: bytes, ranges: list[dict[str, int]]) -> bytes:
    """Remove each word range and its leading whitespace, or its trailing whitespace if it starts at the first word."""
    starts, ends = TextBlock([text]).word_bounds
    segments, position = [], 0
    for span in ranges:
        if span["first"]:
            segments.append(text[position : ends[span["first"] - 1]])
            position = ends[span["last"]]
        else:
            position = (
                starts[span["last"] + 1]
                if span["last"] + 1 < len(starts)
                else len(text)
            )
    return b"".join([*segments, text[position:]])


def _remove_ranges_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.large_binary()).to_pylist(), ranges.to_pylist())
    return pa.array(
        [spans and _remove_word_ranges(text, spans) for text, spans in pairs],
        pa.binary(),
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    count_as: str = "n_removed",
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower position in the same document. Duplicates are
    detected on the original input. All rows are returned, and the remaining text keeps its whitespace. The number of
    removed words is written to column ``count_as``, overwriting any existing column with that name.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the same id and text count
    as one document and get the same result. Null ids sort last, and ties on id are broken by the text hash. All other
    columns pass through, regardless of their names.
    """
    joined = _join_ranges(
        pack_rows(docs), _find_repeated_ranges(docs, window, group_suffixes), "left"
    )
    # Only send texts that need editing to the Python worker.
    text_to_edit = F.when(F.col("ranges").isNotNull(), F.col("row.text"))
    # Nondeterministic, so a downstream filter on the text does not duplicate the UDF call and need a second worker per task.
    remove_ranges_udf = F.arrow_udf(_remove_ranges_batch, "binary").asNondeterministic()
    text = F.coalesce(
        remove_ranges_udf(text_to_edit, "ranges").cast("string"), "row.text"
    )
    removed_count = F.aggregate(
        "ranges",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    return unpack_rows(joined, {"text": text, count_as: F.zeroifnull(removed_count)})
