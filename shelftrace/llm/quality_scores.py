"""An interpretable quality classifier: an additive model over a dozen text features."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from shelftrace.llm.frames import Columns, map_batches
from shelftrace.llm.text_measures import FEATURES, feature_matrix
from shelftrace.llm.texts import text_blocks
from shelftrace.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 30_000


def _featurize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
    for rows, block in text_blocks(batch):
        yield {
            "doc_id": rows["doc_id"],
            "label": rows["label"],
            **dict(zip(FEATURES, feature_matrix(block).T)),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents that have a ``quality`` of 1 or 0 in ``labels``.

    ``FEATURES`` are computed on the executors, so the texts are never collected to the driver. With no labelled
    documents, the model predicts 0.5 for every text.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("quality") > 0).cast("int").alias("quality")
    )
    sample = sample_labelled_docs(docs, binary_labels, "quality", max_rows).withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    schema = "doc_id bigint, label int, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    examples = map_batches(sample, _featurize_batch, schema).toArrow().sort_by("doc_id")
    features = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    return fit_additive_model(features, examples["label"].to_numpy(), boosting_params)


def _score_batch(batch: pa.RecordBatch, model: AdditiveModel) -> Iterator[Columns]:
    for rows, block in text_blocks(batch):
        yield {
            "doc_id": rows["doc_id"],
            "score": model.probabilities(feature_matrix(block)),
        }


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for each row.

    ``score`` is the probability of good quality, and ``predicted`` is 1 if it is at least 0.5. The score depends only
    on the full text, so duplicate texts get the same score and null ids are allowed. A null text is scored as an empty
    one, whose features are all zero. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    scored = map_batches(
        texts, partial(_score_batch, model=model), "doc_id bigint, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
