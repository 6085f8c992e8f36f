"""Queries that run each corpus operator on the full tables in a directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.llm.addresses import extract_host
from shelftrace.llm.archives import read_archives, write_archives
from shelftrace.llm.capture_index import index_captures
from shelftrace.llm.decontamination import flag_contamination
from shelftrace.llm.language import (
    extract_declared_language,
    identify_languages,
    train_language_model,
)
from shelftrace.llm.main_text import with_main_text
from shelftrace.llm.quality_rules import apply_quality_rules, train_ngram_model
from shelftrace.llm.quality_scores import score_quality, train_quality_model
from shelftrace.llm.sharding import assign_shards
from shelftrace.llm.simhash import near_duplicate_groups
from shelftrace.llm.substrings import remove_repeats
from shelftrace.llm.tables import piece_model_path, read_corpus_table
from shelftrace.llm.tokenization import encode, load_vocabulary
from shelftrace.operators.frames import union_by_name
from shelftrace.scratch import new_scratch_path

NUM_SHARDS = 16


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the smallest id in its component (Hamming distance <= 3)."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode(
        read_corpus_table(spark, data_dir, "documents"),
        load_vocabulary(spark, piece_model_path()),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    assigned = assign_shards(
        read_corpus_table(spark, data_dir, "documents"),
        NUM_SHARDS,
        carry=["doc_id", checksum],
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record with its index position."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    index = index_captures(read_archives(spark, archive_dir, with_payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "position", "capture_no", "n_captures"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules and n-gram model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs, train_ngram_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with an additive model trained without the ``held_out`` third of the labels."""
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_quality(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's total and removed word counts and a digest of the rest."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        window=20,
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    normalized_df = deduplicated.select(
        "doc_id", "n_removed", normalized_text.alias("words")
    )
    n_spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" ")))
    n_words = F.col("n_removed") + F.when(F.col("words") == "", 0).otherwise(
        n_spaces + 1
    )
    return normalized_df.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        F.sha2("words", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-token sequence with a benchmark item, allowing up to two substitutions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and each page's main text. Each row has a ``doc_id`` or a ``page_id``.

    For pages, the declared language, domain suffix and host are additional signals. Documents use their source as the
    host.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    metadata_columns = [
        extract_host(F.col("url")).alias("host"),
        extract_declared_language(F.col("html")).alias("declared"),
    ]
    docs_with_host = docs.select("doc_id", "text", F.col("source").alias("host"))
    texts = union_by_name(
        [docs_with_host, pages.select("page_id", "text", *metadata_columns)]
    )
    model = train_language_model(docs)
    return identify_languages(
        texts, model, F.col("host"), F.col("declared"), ["doc_id", "page_id"]
    )
