"""Helpers for building small test corpora with edge-case rows. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.operators.frames import create_local_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id_key",
    "text_key",
    "ranges",
    "bits",
    "seed",
    "hash",
    "host",
    "digest",
    "copy_no",
    "first",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "\x00 \x1f\x85   ",
    " É é\x0bÉ\x0c😀\r\n漢字 ",
    "a ▁ b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words that is deterministic for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return rows with edge-case texts, a very long text, a duplicate row, an ID with two texts, and two null IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 70_000)]
    duplicate_row = (first_id + 50, generate_text("twice", 60))
    id_edge_cases = [
        (first_id + 51, generate_text("this", 60)),
        (first_id + 51, generate_text("that", 60)),
        (None, generate_text("null", 60)),
        (None, None),
    ]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *id_edge_cases]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame with the conflicting columns added."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(
            partitions
        )
    )


def pages(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``(page_id, url, html)`` DataFrame with the conflicting columns added."""
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(partitions)
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
