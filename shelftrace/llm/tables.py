"""Corpus table schemas and reader, and the location of the tokenizer model used by the built-in queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelftrace.errors import MissingInputError
from shelftrace.llm.frames import configure_for_texts
from shelftrace.sources.filesystem import escape_glob
from shelftrace.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema."""
    return (
        configure_for_texts(spark)
        .read.schema(SCHEMAS[table])
        .parquet(escape_glob(table_path(folder, table)))
    )


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the URI of the SentencePiece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILENAME}"
        )
    # A path without a scheme is local to the submitting machine, regardless of the cluster's default file system.
    return f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/{PIECE_MODEL_FILENAME}"
