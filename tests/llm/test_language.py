"""Test language identification on held-out documents, and each metadata signal on ambiguous texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelftrace.llm.language import (
    extract_declared_language,
    filter_by_language,
    identify_languages,
    train_language_model,
)
from shelftrace.llm.tables import read_corpus_table
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents, to_sorted_tuples

# Two synthetic languages that share one word.
AA = "lala mimi " * 5
BB = "koko tutu " * 5
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (1, AA + EITHER, "aa"),
        (2, BB + EITHER, "bb"),
        (3, None, "aa"),
        (4, AA, None),
        (None, BB, "aa"),
    ]
    return train_language_model(
        create_local_dataframe(
            spark, training_rows * 2, "doc_id bigint, text string, lang string"
        )
    )


def test_accuracy_on_held_out_documents(spark, large_dir):
    docs_df = read_corpus_table(spark, large_dir, "documents")
    trained_model = train_language_model(
        docs_df.where("doc_id % 3 != 0"), max_rows=1000
    )
    predictions = identify_languages(
        docs_df.where("doc_id % 3 = 0"), trained_model, F.col("source"), carry=["lang"]
    ).toPandas()

    assert (predictions.language == predictions.lang).mean() > 0.98
    assert predictions.kept.mean() > 0.99


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    background_rows = [(None, AA, f"site{n}.aa", "aa") for n in range(30)] + [
        (None, BB, f"site{n}.bb", "bb") for n in range(10)
    ]
    host_rows = [(None, BB, "old.blog.com", None)] * 20 + [
        (None, AA, "other.com", None)
    ] * 20
    cases = {
        "nothing": (EITHER, None, None, "aa"),
        "declaration": (EITHER, None, "bb", "bb"),
        "unknown declaration": (EITHER, None, "zz", "aa"),
        "suffix": (EITHER, "new.bb", None, "bb"),
        "host": (EITHER, "old.blog.com", None, "bb"),
        "domain": (EITHER, "new.blog.com", None, "bb"),
        "clear text": (AA * 20_000, "site1.bb", "bb", "aa"),
    }
    rows = [
        *background_rows,
        *host_rows,
        *((name, *case[:3]) for name, case in cases.items()),
    ]
    texts_df = create_local_dataframe(
        spark, rows, "name string, text string, host string, declared string"
    )
    predictions = (
        identify_languages(
            texts_df, model, F.col("host"), F.col("declared"), ["name"], wanted=["bb"]
        )
        .dropna()
        .collect()
    )

    assert {row.name: row.language for row in predictions} == {
        name: case[3] for name, case in cases.items()
    }
    assert all(
        row.kept == (row.language == "bb" and row.confidence >= 0.65)
        for row in predictions
    )
    # Without metadata, the posterior equals the corpus prior: of 87 texts, 51 are "aa" and 6 ambiguous ones count as
    # half each. Add-one smoothing over the two languages gives 55 / 89.
    assert next(
        row.confidence for row in predictions if row.name == "nothing"
    ) == pytest.approx(55 / 89, abs=1e-6)


def test_filter_drops_unidentified_texts_and_preserves_columns(spark, model):
    valid_rows = [(1, AA), (1, AA), (2, BB.upper()), (None, BB)]
    unidentified_rows = [
        (2, None),
        (3, ""),
        (4, "12 + 34"),
        (5, "漢字だけ"),
        (None, None),
        (6, EITHER),
    ]
    filtered_df = filter_by_language(
        documents(spark, valid_rows + unidentified_rows), model
    )

    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in valid_rows
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(
        documents(spark, []).withColumn("lang", F.lit("aa"))
    )
    assert tuple(
        identify_languages(documents(spark, [(1, AA)]), empty_model).first()
    ) == (1, "und", 0.0, False)


def test_extracts_declared_language_from_html(spark):
    expected = [
        ('<HTML class="x" LANG="pt-BR">', "pt"),
        ("<html xml:lang=de>", "de"),
        ("<meta content='fr, en' http-equiv='Content-Language'>", "fr"),
        ('<html lang="english"><p lang="es">', None),
        (None, None),
    ]
    result_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "html string"
    ).select("html", extract_declared_language(F.col("html")))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
