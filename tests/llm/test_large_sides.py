"""Test that the shuffle joins used for large corpora match broadcast joins on synthetic edge-case tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelftrace.llm import queries
from shelftrace.llm.frames import MAX_BROADCAST_BYTES_KEY, broadcast_if_small
from shelftrace.llm.tables import SCHEMAS
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, to_sorted_tuples, generate_text
from tests.support import session_settings

NO_BROADCASTS = {
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# For each query, a predicate that only a row produced by a join match can satisfy.
MATCHES = {
    queries.simhash_groups: lambda row: row.doc_id == 3 and row.component_id == 0,
    queries.archived_captures: lambda row: row.record_type == "revisit",
    queries.repeat_removal: lambda row: 0 < row.n_removed < row.n_words,
    queries.page_texts: lambda row: row.text == generate_text(1, 80),
    queries.benchmark_overlaps: lambda row: row.contaminated,
    queries.text_languages: lambda row: row.kept,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus in which a third of the regular documents and pages are duplicates.

    The last row of each table contains invalid UTF-8.
    """
    passage = generate_text("passage", 30)
    texts = [
        (
            f"{generate_text(doc_id, 60)} {passage}"
            if doc_id % 3
            else generate_text("copy", 80)
        )
        for doc_id in range(30)
    ] + EDGE_CASE_TEXTS
    articles = [
        generate_text(page_id if page_id % 3 else "copy", 80) for page_id in range(12)
    ]
    htmls = [
        f'<html lang="en"><nav>Home</nav><article><p>{text}</p></article></html>'
        for text in articles
    ] + EDGE_CASE_TEXTS
    tables = {
        "documents": [
            (doc_id, text, "en", "web" if doc_id % 2 else None, None)
            for doc_id, text in enumerate(texts)
        ],
        "pages": [
            (page_id, f"https://site.example/{page_id % 5}", html)
            for page_id, html in enumerate(htmls)
        ],
        "benchmark": [(1, passage)],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    invalid_utf8 = F.lit(b"https://caf\xe9.example/ \xff").cast("string")
    for table, rows in tables.items():
        valid_df = create_local_dataframe(
            spark, [*rows, rows[0], (None,) * len(rows[0])], SCHEMAS[table]
        )
        malformed_df = spark.range(1).select(
            *(
                invalid_utf8 if dtype == "string" else F.lit(99)
                for _, dtype in valid_df.dtypes
            )
        )
        valid_df.union(malformed_df).coalesce(2).write.parquet(
            str(output_dir / f"{table}.parquet")
        )
    return str(output_dir)


@pytest.mark.parametrize("query", MATCHES, ids=lambda query: query.__name__)
def test_results_match_with_and_without_broadcast_joins(spark, corpus_dir, query):
    with session_settings(spark, NO_BROADCASTS):
        shuffle_join_rows = query(spark, corpus_dir).collect()

    assert any(map(MATCHES[query], shuffle_join_rows))
    assert to_sorted_tuples(shuffle_join_rows) == to_sorted_tuples(
        query(spark, corpus_dir).collect()
    )


@pytest.mark.parametrize(
    ("limit", "join"), [("80", "BroadcastHashJoin"), ("79", "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, capsys, limit, join):
    with session_settings(spark, {MAX_BROADCAST_BYTES_KEY: limit}):
        spark.range(100).join(broadcast_if_small(spark.range(10), 8), "id").explain()
    assert join in capsys.readouterr().out
