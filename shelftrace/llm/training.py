"""Shared classifier utilities: bounded sampling of labelled documents and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for up to ``max_rows`` labelled documents, sampled by smallest id hash.

    Rows with a null id or label are skipped. If an id has multiple labels or texts, the minimum is used.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def logistic(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
