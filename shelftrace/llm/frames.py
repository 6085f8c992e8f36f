"""DataFrame helpers for document keys, Arrow batch processing and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrace.operators.frames import alias_columns
from shelftrace.scratch import stage_to_parquet
from shelftrace.session import configure

Columns = Mapping[str, object]

DOCUMENT_KEY = ["id_key", "text_key"]

# Default broadcast threshold for the measured size of a join side. Override it with the config key below.
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_BYTES_KEY = "spark.shelftrace.maxBroadcastBytes"

# Spark's default of 64 MiB per Arrow batch is too large for code that allocates several arrays per byte of text.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns that identify and order documents.

    Rows with the same id and text are the same document. Null ids sort last, and the text hash breaks ties.
    """
    id_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return [id_key.alias("id_key"), F.xxhash64("text").alias("text_key")]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the document key plus all input columns packed into a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``result_cols``, replacing any column of the same name."""
    row = F.col("row")
    for name, result_col in result_cols.items():
        row = row.withField(f"`{name}`", F.col(f"`{name}`"))
    return (
        df.select("row", *alias_columns(result_cols))
        .select(row.alias("row"))
        .select("row.*")
    )


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and cap the Arrow batch size, unless the user has already set a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    return configure(spark)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield mappings of column name to array or list."""
    configure_for_texts(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused and would otherwise retain this task's peak memory through all later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but call ``func`` once per Arrow batch."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller is responsible for bounding the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, cleaning up the upstream shuffle files."""
    conf = configure_for_texts(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stage_to_parquet(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int, max_bytes: int | None = None
) -> DataFrame:
    """Measure a materialized ``df`` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    if max_bytes is None:
        max_bytes = int(
            df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(MAX_BROADCAST_BYTES))
        )
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return df.hint("broadcast" if total_bytes <= max_bytes else "merge")
