"""Quality filtering with two fixed word-count rules and a calibrated logistic regression on hashed n-grams.

Training makes one pass over a bounded sample. The sample is hash-partitioned by id, one regression is fitted per
partition, and the weights are averaged (Mann et al., NeurIPS 2009). A fifth of the sample is held out to calibrate
margins into probabilities (Platt, 1999).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.frames import Columns, map_batches, map_groups, materialize
from shelftrace.llm.text_measures import base_counts
from shelftrace.llm.texts import TextBlock, ngram_hashes, run_start_mask, text_blocks
from shelftrace.llm.training import sample_labelled_docs, logistic

MAX_TRAINING_ROWS = 15_000

BUCKET_BITS = 18

_ROWS_PER_PARTITION = 2_500
_CALIBRATION_FOLDS = 5
_EPOCHS = 8
_LEARNING_RATE = 4.0
_WEIGHT_DECAY = 0.02

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive limits on a text's word count, percentage of repeated words and predicted quality probability."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _sorted_ngram_buckets(block: TextBlock) -> list[np.ndarray]:
    """Return the sorted hash buckets of each text's byte trigrams, word unigrams and word bigrams."""
    data = block.data.astype(np.uint32)
    trigrams = (
        data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) * _HASH_MULTIPLIER >> 32 - BUCKET_BITS
    unigrams, bigrams = (
        (ngram_hashes(block.word_hashes, width) >> 64 - BUCKET_BITS).astype(np.uint32)
        for width in (1, 2)
    )
    buckets_per_text = []
    for (start, end), (word_start, word_end) in zip(
        pairwise(block.offsets.tolist()), pairwise(block.word_offsets.tolist())
    ):
        # Drop the last two trigrams and the last bigram, which cross into the next text.
        buckets = np.concatenate(
            (
                trigrams[start : max(end - 2, 0)],
                unigrams[word_start:word_end],
                bigrams[word_start : max(word_end - 1, 0)],
            )
        )
        buckets.sort()
        buckets_per_text.append(buckets)
    return buckets_per_text


def ngram_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word unigram, word bigram and byte trigram features as sorted COO arrays (text, bucket, value).

    Each value is the square root of the bucket's relative frequency in the text, so rows have unit L2 norm regardless
    of text length.
    """
    buckets_per_text = _sorted_ngram_buckets(block)
    buckets = np.concatenate(buckets_per_text)
    sizes = np.array([len(text_buckets) for text_buckets in buckets_per_text])
    text_indices = np.repeat(np.arange(len(block), dtype=np.int32), sizes)
    run_starts = np.flatnonzero(run_start_mask(text_indices, buckets))
    text_indices = text_indices[run_starts].astype(np.intp)
    counts = np.diff(run_starts, append=len(buckets))
    return (
        text_indices,
        buckets[run_starts].astype(np.intp),
        np.sqrt(counts / sizes[text_indices]),
    )


@dataclass(frozen=True)
class NgramModel:
    """Per-bucket weights, plus the Platt scaling parameters that map a text's margin to calibrated log odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, block: TextBlock) -> np.ndarray:
        text_indices, buckets, values = ngram_features(block)
        return np.bincount(text_indices, self.weights[buckets] * values, len(block))

    def probabilities(self, block: TextBlock) -> np.ndarray:
        return logistic(self.slope * self.margins(block) + self.intercept)


def _fit_partition(part: pa.Table) -> Columns:
    """Fit a logistic regression on one partition with SGD, in a deterministic order based on the document ids.

    The returned weights are multiplied by the partition's row count for weighted averaging.
    """
    part, examples = part.sort_by("doc_id"), []
    for _, block in text_blocks(part):
        text_indices, buckets, values = ngram_features(block)
        bounds = pairwise(np.searchsorted(text_indices, np.arange(len(block) + 1)))
        examples += [
            (np.int32(buckets[start:end]), np.float32(values[start:end]))
            for start, end in bounds
        ]

    labels = part["label"].to_pylist()
    weights = np.zeros(1 << BUCKET_BITS)
    bias = 0.0
    for epoch in range(_EPOCHS):
        learning_rate = _LEARNING_RATE * (1 - epoch / _EPOCHS)
        weights *= 1 - _WEIGHT_DECAY * learning_rate
        for row in np.random.default_rng(epoch).permutation(len(examples)):
            buckets, values = examples[row]
            step = learning_rate * (
                labels[row] - logistic(weights[buckets] @ values + bias)
            )
            weights[buckets] += step * values
            bias += 0.1 * step
    return {
        "bucket": np.flatnonzero(weights),
        "weight": weights[weights != 0] * len(examples),
    }


def _compute_holdout_margins(
    batch: pa.RecordBatch, model: NgramModel
) -> Iterator[Columns]:
    for rows, block in text_blocks(batch):
        yield {"margin": model.margins(block), "label": rows["label"]}


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept with damped Newton steps. Smoothed targets keep both finite."""
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(2)
    for _ in range(100):
        predictions = logistic(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (predictions * (1 - predictions))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients += 0.5 * np.linalg.solve(
            hessian, inputs.T @ (targets - predictions) - 1e-3 * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def train_ngram_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> NgramModel:
    """Train on at most ``max_rows`` documents that have a ``quality`` of 1 or 0 in ``labels``. With no labelled
    documents, the model predicts 0.5 for every text.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("quality") > 0).cast("int").alias("quality")
    )
    sample = materialize(
        sample_labelled_docs(docs, binary_labels, "quality", max_rows), "quality-sample"
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
    num_training_rows = max(sample.filter(~is_holdout).count(), 1)

    partition_id = F.pmod(
        F.xxhash64("doc_id"), F.lit(math.ceil(num_training_rows / _ROWS_PER_PARTITION))
    )
    training_df = sample.filter(~is_holdout).withColumn("part", partition_id)
    partition_weights = map_groups(
        training_df, ["part"], _fit_partition, "bucket int, weight double"
    )
    # Sum as decimals so that the result does not depend on summation order.
    weight_sum = F.sum(F.col("weight").cast("decimal(24,8)")).cast("double")
    bucket_sums = (
        partition_weights.groupBy("bucket").agg(weight_sum.alias("sum")).toArrow()
    )
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[bucket_sums["bucket"].to_numpy()] = (
        bucket_sums["sum"].to_numpy() / num_training_rows
    )

    model = NgramModel(weights)
    scored = map_batches(
        sample.filter(is_holdout),
        partial(_compute_holdout_margins, model=model),
        "margin double, label int",
    )
    margins = scored.toArrow().sort_by(
        [("margin", "ascending"), ("label", "ascending")]
    )
    slope, intercept = fit_platt_scaling(
        margins["margin"].to_numpy(), margins["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def _compute_quality_metrics(
    batch: pa.RecordBatch, model: NgramModel
) -> Iterator[Columns]:
    for rows, block in text_blocks(batch):
        yield {
            "doc_id": rows["doc_id"],
            **base_counts(block),
            "probability": model.probabilities(block),
        }


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and the predicted quality ``probability`` for each row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in trigrams
    that occur more than once in the text). ``base_failed`` means too few words or too many repeated words.

    A null or empty text has zero counts and fails. Long texts are not truncated, and thresholds are inclusive. Rows
    with null or duplicate ids are evaluated independently, and other columns are ignored.
    """
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    schema = (
        ", ".join(f"{name} bigint" for name in ("doc_id", *count_columns))
        + ", probability double"
    )
    metrics = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        partial(_compute_quality_metrics, model=model),
        schema,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (F.col("probability") >= thresholds.min_probability)
    return metrics.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        "probability",
    )
