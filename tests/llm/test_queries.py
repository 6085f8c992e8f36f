"""Test the built-in corpus queries on the sample tables, and the pipeline on hand-crafted cases."""

from __future__ import annotations

import html
import re
import zlib

import duckdb
import pytest

import corpus_pipeline
from shelftrace.llm import queries, queries_sql
from shelftrace.llm.tables import SCHEMAS
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns
from tests.support import assert_same_rows, read_rows

LEADING_COLUMNS = {
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.piece_tokens: "doc_id:bigint,token_ids:array<int>,n_tokens:bigint,round_trip:boolean",
    queries.balanced_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.archived_captures: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    queries.benchmark_overlaps: "doc_id:bigint,contaminated:boolean",
    queries.text_languages: "doc_id:bigint,page_id:bigint,language:string,confidence:double,kept:boolean",
}


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(spark, small_dir, query):
    result = query(spark, small_dir)
    rows = result.collect()

    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    for table, key in {"documents": "doc_id", "pages": "page_id"}.items():
        if key in result.columns:
            assert sorted(row[key] for row in rows if row[key] is not None) == [
                row[key] for row in read_rows(small_dir, table)
            ]


def test_repeat_removal_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        assert_same_rows(
            queries.repeat_removal(spark, small_dir),
            connection.sql(queries_sql.REPEAT_REMOVAL_SQL).to_arrow_table(),
        )


def test_holdout_split_uses_crc32_of_doc_id(spark, small_dir):
    doc_ids = [row["doc_id"] for row in read_rows(small_dir, "documents")]
    held_out = {
        row.doc_id: row.held_out
        for row in queries.quality_scores(spark, small_dir).collect()
    }
    assert held_out == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in doc_ids
    }


def test_page_texts_extracts_article_text(spark, small_dir):
    expected = []
    for page in read_rows(small_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(
        queries.page_texts(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)


def test_each_stage_drops_only_its_target_documents(spark, small_dir):
    words = sorted(
        {
            word
            for row in read_rows(small_dir, "documents")
            if row["lang"] == "en"
            for word in row["text"].split()
        }
    )
    words = [
        word for word in words if word.isalpha() and word.isascii() and word.islower()
    ]
    text_a, text_b, text_c, text_d, text_e, passage = (
        " ".join(words[start::11][:120]) for start in range(6)
    )
    benchmark_text = read_rows(small_dir, "benchmark")[0]["text"]
    texts = [
        None,
        "",
        "1 2 3",
        text_a,
        text_a.upper(),
        f"{text_b}\n{passage}",
        f"{text_c}\n{passage}",
        passage,
        f"{text_d} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, None, "src" if doc_id % 2 else None, None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, f"{text_e} " * 150, "en", None, 1)]

    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(
            spark,
            with_conflicting_columns(
                create_local_dataframe(spark, rows, SCHEMAS["documents"])
            ),
            small_dir,
        )
        input_ids, rows = {row[0] for row in rows}, result.collect()
        dropped_ids_by_stage.append(input_ids - {row.doc_id for row in rows})
        assert ", ".join(map(" ".join, result.dtypes)) == SCHEMAS["documents"]

    assert dropped_ids_by_stage == [{0, 1, 2}, {4}, {7}, {8}]
    expected = [
        (3, text_a, None),
        (5, texts[5], None),
        (6, text_c, len(text_c)),
        (None, f"{text_e} ", len(text_e) + 1),
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.n_chars) for row in rows
    ) == to_sorted_tuples(expected)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for table, schema in SCHEMAS.items():
        create_local_dataframe(spark, [], schema).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
