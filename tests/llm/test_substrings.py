"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import numpy as np
import pytest

from shelftrace.llm.substrings import remove_repeats, find_repeated_spans
from shelftrace.llm.suffix_tree import ALL_MARKS, PrefixPartition, suffix_dtype
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def reference_substring_dedup(corpus: list[tuple], window: int) -> list[tuple]:
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(set(corpus), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        results[doc_id, text] = (
            doc_id,
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
            len(removed_positions),
        )
    return [results[row] for row in corpus]


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus with a shared passage, duplicates, periodic texts, and two-word-vocabulary texts whose repeats overlap and nest."""
    passage = generate_text("passage", 26)
    passage_texts = [
        f"{generate_text(n, n % 7)} {passage} {generate_text(-n, n % 5)}"
        for n in range(150)
    ]
    periodic_texts = [
        "la " * 500,
        "tick tock " * 90,
        f"{generate_text('loop', 23)} " * 4,
        generate_text("loop", 19),
        generate_text("loop", 20),
    ]
    near_duplicates = [
        generate_text("near", 90),
        generate_text("near", 90).replace(
            split_words(generate_text("near", 90))[45], "other"
        ),
        generate_text("near", 90),
    ]
    texts = [
        *passage_texts,
        *periodic_texts,
        *near_duplicates,
        *(generate_text(n, 1500, vocabulary=2) for n in range(8)),
    ]
    return [
        *((7 * n % len(texts) - 20, text) for n, text in enumerate(texts)),
        (None, passage),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(20, 200_000), (20, 200), (3, 400)]
)
def test_remove_repeats_matches_sliding_window_reference(spark, window, group_suffixes):
    corpus = make_overlapping_corpus()
    rows = remove_repeats(documents(spark, corpus), window, group_suffixes).collect()

    results = [(row.doc_id, split_words(row.text), row.n_removed) for row in rows]
    assert to_sorted_tuples(results) == to_sorted_tuples(
        reference_substring_dedup(corpus, window)
    )
    assert {tuple(row[2:-1]) for row in rows} == {CONFLICTING_COLUMN_NAMES}


def test_preserves_whitespace_and_keeps_one_occurrence_for_duplicate_ids(spark):
    duplicate_id_docs = [(6, "p q r 1"), (6, "p q r 2")]
    corpus = [
        (-1, " a b c\n"),
        (2, "x\na  b\tc\n\ny "),
        (3, "a b c z"),
        (4, " a b c "),
        (5, None),
        *duplicate_id_docs,
    ]
    rows = sorted(
        tuple(row)
        for row in remove_repeats(documents(spark, corpus), 3)
        .select("doc_id", "text")
        .collect()
    )

    assert rows[:5] == [(-1, " a b c\n"), (2, "x\n\ny "), (3, "z"), (4, ""), (5, None)]
    assert [text for _, text in rows[5:]] in (["1", "p q r 2"], ["2", "p q r 1"])


def test_repeated_spans_are_maximal(spark):
    corpus = [(1, "a b c d"), (2, "c d e f"), (3, "x a b c d e f y b c d")]
    assert to_sorted_tuples(
        find_repeated_spans(documents(spark, corpus), 3).collect()
    ) == [(3, 1, 6), (3, 8, 10)]


def test_hot_window_with_distinct_contexts_is_spread_across_groups():
    suffixes = np.zeros(8000, suffix_dtype(20))
    suffixes["marks"], suffixes["before"], suffixes["labels"][:, -1] = (
        ALL_MARKS - 1,
        np.arange(8000),
        np.arange(8000),
    )
    partition = PrefixPartition(16)
    for _ in range(4):
        partition = PrefixPartition(
            16,
            (*partition.crowded, np.unique(partition.prefixes(suffixes["labels"])[0])),
        )

    assert np.bincount(partition.deal(suffixes)[1].astype(int)).max() < 1500


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_downstream_filter_does_not_reevaluate_udf(spark):
    cleaned_df = remove_repeats(
        documents(spark, [(1, generate_text(1, 30)), (2, generate_text(1, 30))])
    ).filter("text != ''")
    assert (
        cleaned_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row.doc_id for row in cleaned_df.collect()] == [1]
