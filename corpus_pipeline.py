"""Corpus preprocessing pipeline: language filtering, near-duplicate and substring dedup, decontamination, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables. All but the last return
exactly the columns of ``documents``. Every stage handles nulls in any column, empty and long texts, duplicate rows,
extra columns and empty tables, as documented on its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.llm.decontamination import drop_contaminated
from shelftrace.llm.frames import materialize
from shelftrace.llm.language import filter_by_language, train_language_model
from shelftrace.llm.simhash import drop_near_duplicates
from shelftrace.llm.substrings import remove_repeats
from shelftrace.llm.tables import piece_model_path, read_corpus_table
from shelftrace.llm.tokenization import encode, load_vocabulary

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language of the labelled corpus. Null and empty texts are dropped."""
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language(
        docs.select(*DOCUMENT_COLUMNS), model, host=F.col("source")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping a single row for the document with the smallest id in each cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans, recompute ``n_chars``, and drop documents left empty by the removal."""
    deduped_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS), window=20)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduped_df.filter(is_unchanged | (F.col("text") != ""))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and verify that they decode to the original text."""
    return encode(docs, load_vocabulary(spark, piece_model_path()))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each output as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
