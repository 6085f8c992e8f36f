"""Test quality metrics against a Python reference, and both classifiers on held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shelftrace.llm.additive_model import BoostingParams, fit_additive_model
from shelftrace.llm.quality_rules import (
    apply_quality_rules,
    fit_platt_scaling,
    train_ngram_model,
)
from shelftrace.llm.quality_scores import score_quality, train_quality_model
from shelftrace.llm.tables import read_corpus_table
from shelftrace.llm.training import sample_labelled_docs, logistic
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def labelled(spark, large_dir):
    """Return the sample documents, the training labels and the held-out test labels."""
    docs, labels = (
        read_corpus_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    return docs, labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")


def test_counts_and_base_rule_match_reference_without_labels(spark):
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}",
        f"{generate_text(2, 15)} {generate_text(3, 29)} {generate_text(2, 15)}",
    ]
    texts = [
        *boundary_texts,
        "a a a a",
        "a b\n \n \na b\na b \na b\r\n<#>",
        "a b c",
        "a b c",
        *(generate_text(n, 80, vocabulary=6) for n in range(9)),
    ]
    corpus = [*enumerate(texts), *make_edge_case_documents()]
    docs = documents(spark, corpus)
    rows = apply_quality_rules(
        docs, train_ngram_model(docs, create_local_dataframe(spark, [], LABELS_SCHEMA))
    ).collect()

    assert [reference_counts(text)[-1] for text in boundary_texts] == [
        True,
        False,
        False,
        True,
    ]
    assert to_sorted_tuples(row[:7] for row in rows) == to_sorted_tuples(
        (doc_id, *reference_counts(text)) for doc_id, text in corpus
    )
    assert all(row.probability == 0.5 and row.kept != row.base_failed for row in rows)


def test_rules_and_ngram_model_classify_held_out_documents(labelled):
    docs, train_labels, test_labels = labelled
    predictions = (
        apply_quality_rules(
            docs.join(test_labels, "doc_id"), train_ngram_model(docs, train_labels)
        )
        .join(test_labels, "doc_id")
        .toPandas()
    )

    long_docs = predictions[predictions.n_words >= 50]
    assert (long_docs.kept == long_docs.quality).mean() > 0.98
    assert abs(predictions.probability.mean() - predictions.quality.mean()) < 0.03


def test_platt_scaling_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < logistic(3 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.15)


def test_additive_model_classifies_held_out_documents(labelled):
    docs, train_labels, test_labels = labelled
    predictions = (
        score_quality(
            docs.join(test_labels, "doc_id"), train_quality_model(docs, train_labels)
        )
        .join(test_labels, "doc_id")
        .toPandas()
    )
    assert (predictions.predicted == predictions.quality).mean() > 0.98


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], BoostingParams(pairs=pairs))
        for pairs in (0, 1)
    )

    assert (
        (main_effects_model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
    ).mean() < 0.6
    assert (
        (pairwise_model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
    ).mean() > 0.95
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]


def test_both_models_train_on_and_score_edge_case_documents(spark):
    corpus = make_edge_case_documents()
    docs = documents(spark, corpus)
    labels = create_local_dataframe(
        spark,
        [
            *((doc_id, n % 2) for n, (doc_id, _) in enumerate(corpus)),
            (9003, None),
            (1, 1),
        ],
        LABELS_SCHEMA,
    )
    scores = score_quality(docs, train_quality_model(docs, labels)).collect()

    assert to_sorted_tuples(row[:1] for row in scores) == to_sorted_tuples(
        row[:1] for row in corpus
    )
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (9000, 9001, 9002)}) == 1
    assert all(
        0 < row.probability < 1
        for row in apply_quality_rules(docs, train_ngram_model(docs, labels)).collect()
    )
    assert (
        sample_labelled_docs(docs, labels.where("doc_id > 1"), "quality", 5).count()
        == 5
    )


def test_both_models_handle_empty_tables(spark):
    docs = documents(spark, [])
    labels = create_local_dataframe(spark, [], LABELS_SCHEMA)
    model = train_quality_model(docs, labels)

    assert (
        score_quality(docs, model).collect()
        == apply_quality_rules(docs, train_ngram_model(docs, labels)).collect()
        == []
    )
    assert tuple(score_quality(documents(spark, [(1, "text")]), model).first()) == (
        1,
        0.5,
        1,
    )
