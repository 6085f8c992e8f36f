"""Language identification that combines a text's likelihood with priors from its host and markup.

The posterior of a language is proportional to the product of three factors:

- the likelihood of the text under that language's byte trigram model;
- a hierarchical host prior, estimated from the host's other texts and smoothed toward the domain's other hosts, then
  the suffix's other domains, then the whole corpus. The suffix therefore matters for a new host but not for one with
  many texts;
- the lift of the language given the one declared in the markup, estimated from other texts with that declaration.

The last two are estimated by summing the text-only posteriors per group, so they need no labels or country list, and a
declaration that many sites leave at an incorrect default gets little weight. For long texts, the likelihood dominates.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.addresses import extract_domain, extract_suffix
from shelftrace.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    broadcast_if_small,
    document_key,
    map_batches,
    materialize,
    unpack_rows,
)
from shelftrace.llm.texts import TextBlock, text_blocks
from shelftrace.llm.training import sample_labelled_docs

UNDETERMINED = "und"

MAX_TRAINING_ROWS = 10_000
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_SMOOTHING = 0.01

# Weight of the parent prior when smoothing a group's distribution, as an equivalent number of texts.
_PRIOR_PSEUDOCOUNT = 5.0

# Assumed probability that a declared language is correct, before observing the corpus.
_DECLARED_LANGUAGE_WEIGHT = 0.8

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maps every ASCII byte except lowercase letters to a space.
_LETTER_BYTE_MAP = np.uint32(
    [
        byte if byte >= 0x80 or chr(byte) in string.ascii_lowercase else 0x20
        for byte in range(256)
    ]
)

_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


def extract_declared_language(html: Column) -> Column:
    """Return the lowercased primary language subtag declared in the HTML, or null if there is none."""
    return F.lower(
        F.coalesce(
            *(
                F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
                for pattern in _DECLARED_LANGUAGE_PATTERNS
            )
        )
    )


def _lowercase_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    return (
        block
        for _, block in text_blocks(pa.record_batch({"text": pc.utf8_lower(texts)}))
    )


def _hash_trigrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and the offset of each text's trigrams."""
    data = np.append(np.uint32(0x20), _LETTER_BYTE_MAP[block.data])
    centres = np.flatnonzero(data[1:-1] != 0x20)
    buckets = (
        data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
    return buckets[centres].astype(np.intp), np.searchsorted(centres, block.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed byte trigram model, with a log-likelihood ratio against a uniform baseline per language and bucket."""

    languages: list[str]
    log_ratios: np.ndarray

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's log-likelihood ratio per language against the uniform baseline.

        Scores are divided by three because each byte appears in three trigrams.
        """
        block_scores = [np.empty((0, len(self.languages)))]
        for block in _lowercase_blocks(texts):
            buckets, offsets = _hash_trigrams(block)
            non_empty = np.flatnonzero(np.diff(offsets))
            scores = np.zeros((len(block), len(self.languages)))
            for language_index, log_ratios in enumerate(self.log_ratios):
                scores[non_empty, language_index] = (
                    np.add.reduceat(
                        log_ratios[buckets], offsets[non_empty], dtype=np.float64
                    )
                    / 3
                )
            block_scores.append(scores)
        return pa.array(list(np.concatenate(block_scores)), pa.list_(pa.float64()))


def _count_trigrams(
    batch: pa.RecordBatch, languages: Sequence[str]
) -> Iterator[Columns]:
    for label in batch["label"].unique():
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for block in _lowercase_blocks(
            batch["text"].filter(pc.equal(batch["label"], label))
        ):
            counts += np.bincount(_hash_trigrams(block)[0], minlength=len(counts))
        language_offset = languages.index(label.as_py()) * len(counts)
        yield {
            "cell": language_offset + np.flatnonzero(counts),
            "triples": counts[counts > 0],
        }


def train_language_model(
    docs: DataFrame, label_col: str = "lang", max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Train a trigram model on at most ``max_rows`` documents, reading their language from ``label_col``.

    Labels that are null, blank or invalid UTF-8 are treated as missing. If no document is labelled, the model
    classifies every text as undetermined.
    """
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    labels = docs.select(
        "doc_id",
        F.nullif(F.trim(F.try_validate_utf8(label_col)), F.lit("")).alias("label"),
    )
    sample = materialize(
        sample_labelled_docs(texts, labels, "label", max_rows), "language-sample"
    )
    languages = sorted(
        row.label for row in sample.select("label").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"column {label_col} names more than {MAX_LANGUAGES} languages"
        )
    partial_counts = map_batches(
        sample,
        partial(_count_trigrams, languages=languages),
        "cell bigint, triples bigint",
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("triples").alias("triples")).toArrow()
    )
    counts = np.full((len(languages), 1 << _BUCKET_BITS), _SMOOTHING)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["triples"].to_numpy()
    return LanguageModel(
        languages, np.float32(np.log(counts / counts.mean(axis=1, keepdims=True)))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element in higher-order functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return _bind_once(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return _bind_once(weights, divide_by_sum)


def _leave_one_out_prior(
    group_col: str, member_col: str, parent_prior: Column
) -> Column:
    """Return a group's language distribution excluding one member, smoothed toward ``parent_prior``.

    Falls back to ``parent_prior`` if the group or member counts are null.
    """
    other_counts = F.zip_with(
        group_col,
        member_col,
        lambda total, member_count: F.greatest(total - member_count, F.lit(0.0)),
    )
    return F.coalesce(
        _normalize_weights(
            F.zip_with(
                other_counts,
                parent_prior,
                lambda count, prior: count + _PRIOR_PSEUDOCOUNT * prior,
            )
        ),
        parent_prior,
    )


def _add_posteriors(scored_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add a ``posterior`` column to the materialized ``scored_df``.

    Requires the text-only posterior ``own`` and the grouping columns ``host``, ``domain``, ``suffix`` and ``declared``.
    """
    posterior_sums = F.array(
        *(F.zeroifnull(F.sum(F.col("own")[i])) for i in range(len(languages)))
    )
    counts = np.array(scored_df.agg(posterior_sums).first()[0]) + 1
    corpus_prior = F.lit((counts / counts.sum()).tolist())

    def join_group_sums(
        df: DataFrame, members_df: DataFrame, group_col: str
    ) -> DataFrame:
        group_sums = (
            members_df.dropna(subset=group_col)
            .groupBy(group_col)
            .agg(posterior_sums.alias(f"in_{group_col}"))
        )
        return df.join(
            broadcast_if_small(
                materialize(group_sums, "language-sums"), 8 * len(languages) + 128
            ),
            group_col,
            "left",
        )

    host_sums = materialize(
        scored_df.dropna(subset="host")
        .groupBy("host", "domain", "suffix")
        .agg(posterior_sums.alias("own")),
        "hosts",
    )
    domain_prior = _leave_one_out_prior(
        "in_domain", "own", _leave_one_out_prior("in_suffix", "in_domain", corpus_prior)
    ).alias("by_domain")
    hierarchy_sums = join_group_sums(
        join_group_sums(host_sums, host_sums, "domain"), host_sums, "suffix"
    )
    host_priors = hierarchy_sums.select(
        "host", F.col("own").alias("in_host"), domain_prior
    )
    with_priors_df = scored_df.join(
        broadcast_if_small(
            materialize(host_priors, "host-priors"), 16 * len(languages) + 160
        ),
        "host",
        "left",
    )

    declared_one_hot = F.transform(
        F.lit(list(languages)),
        lambda language: language.eqNullSafe(F.col("declared")).cast("double"),
    )
    declared_weights = F.zip_with(
        declared_one_hot,
        corpus_prior,
        lambda is_declared, prior: _DECLARED_LANGUAGE_WEIGHT * (is_declared - prior)
        + prior,
    )
    declared_prior = _leave_one_out_prior(
        "in_declared", "own", _normalize_weights(declared_weights)
    )
    factors = [
        F.col("own"),
        _leave_one_out_prior("in_host", "own", F.coalesce("by_domain", corpus_prior)),
        F.zip_with(
            declared_prior,
            corpus_prior,
            lambda conditional, marginal: conditional / marginal,
        ),
    ]
    unnormalized = reduce(
        lambda acc, factor: F.zip_with(acc, factor, lambda left, right: left * right),
        factors,
    )
    return join_group_sums(with_priors_df, scored_df, "declared").withColumn(
        "posterior", F.explode(F.array(_normalize_weights(unnormalized)))
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    host: Column | None = None,
    declared: Column | None = None,
    carry: Sequence[Column | str] = ("doc_id",),
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return each row's ``carry`` columns, predicted ``language``, posterior ``confidence`` and a ``kept`` flag.

    ``host`` is a hostname or other source identifier and ``declared`` is a language tag; nulls contribute no evidence.
    ``kept`` is true if the language is in ``wanted`` (default: all of the model's languages) and the confidence is at
    least ``min_confidence``.

    If no language scores above the uniform baseline, as for text that is null, empty, has no letters or uses an unknown
    script, the result is "und" with confidence 0. Long texts are not truncated, and ties are broken alphabetically.
    Rows are not deduplicated, ids are ignored, and result columns replace ``carry`` columns of the same name.
    """

    def compute_evidence(texts: pa.Array) -> pa.Array:
        return model.evidence(texts)

    normalized_host = F.lower(F.lit(host).cast("string"))
    evidence_df = df.select(
        F.struct(*carry).alias("row"),
        F.arrow_udf(compute_evidence, "array<double>")
        .asNondeterministic()(F.make_valid_utf8("text"))
        .alias("evidence"),
        normalized_host.alias("host"),
        F.lit(declared).cast("string").alias("declared"),
    ).withColumns(
        {
            "domain": extract_domain(F.col("host")),
            "suffix": extract_suffix(F.col("host")),
        }
    )
    max_evidence = F.array_max("evidence")
    text_posterior = _normalize_weights(
        _bind_once(
            max_evidence,
            lambda max_log_ratio: F.transform(
                "evidence", lambda log_ratio: F.exp(log_ratio - max_log_ratio)
            ),
        )
    )
    scored_df = materialize(
        evidence_df.withColumn("own", F.when(max_evidence > 0, text_posterior)).drop(
            "evidence"
        ),
        "language-evidence",
    )

    confidence = F.array_max("posterior")
    predicted_language = F.get(
        F.lit(model.languages),
        F.array_position("posterior", confidence).cast("int") - 1,
    )
    result_cols = {
        "language": F.coalesce(predicted_language, F.lit(UNDETERMINED)),
        "confidence": F.zeroifnull(F.round(confidence, 9)),
        "kept": F.coalesce(
            predicted_language.isin(*(model.languages if wanted is None else wanted))
            & (confidence >= min_confidence),
            F.lit(False),
        ),
    }
    return unpack_rows(_add_posteriors(scored_df, model.languages), result_cols)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, host: Column | None = None, **options: object
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as ``kept``, preserving all columns.

    Rows with the same id, text and host are kept or dropped together.
    """
    key_cols = [
        *document_key(),
        F.xxhash64(F.lit(host).cast("string")).alias("host_key"),
    ]
    rejected_df = materialize(
        identify_languages(docs, model, host, carry=key_cols, **options).filter(
            "NOT kept"
        ),
        "rejected",
    )
    keyed_df = docs.select(*key_cols, F.struct("*").alias("row"))
    return keyed_df.join(
        broadcast_if_small(rejected_df, 80), [*DOCUMENT_KEY, "host_key"], "left_anti"
    ).select("row.*")
