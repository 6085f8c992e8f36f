"""Read and write the raw folder, where each catalog crawl is saved as one or more JSON run files.

Readers return one row per file: ``file_name``, ``modified_at`` and ``file_text``. An archive of run files stored as a
Parquet table has the same three columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.errors import MissingInputError
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.scratch import materialize_checkpoint
from shelftrace.session import configure
from shelftrace.sources.filesystem import Location, decode_url_path, escape_glob
from shelftrace.sources.tables import file_stream_options

# File naming convention used by the collectors.
NAME_PREFIX = "parallel_crawl_results_"
NAME_SUFFIX = ".json"
NAME_PATTERN = f"{NAME_PREFIX}*{NAME_SUFFIX}"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def is_run_file(file_name: Column) -> Column:
    """Return whether a file name matches ``NAME_PATTERN`` (case-sensitive)."""
    return file_name.startswith(NAME_PREFIX) & file_name.endswith(NAME_SUFFIX)


def _decode_run_files(binary_files_df: DataFrame) -> DataFrame:
    # Name and modification time come from file metadata, so filters on them prune files without opening them.
    return binary_files_df.select(
        decode_url_path(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        F.coalesce(
            F.try_validate_utf8(F.col("content").cast("string")), F.lit("")
        ).alias("file_text"),
    )


def _require_folder(spark: SparkSession, raw_folder: str) -> Location:
    folder = Location(configure(spark), raw_folder)
    if not folder.exists():
        raise MissingInputError(f"there is no raw folder at {raw_folder}")
    return folder


def list_run_file_names(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the ``file_name`` of each entry matching ``NAME_PATTERN``, or no rows if the folder does not exist."""
    file_names = pa.array(Location(spark, raw_folder).names(NAME_PATTERN), pa.string())
    return spark.createDataFrame(pa.table({"file_name": file_names}))


def read_run_files(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Read a folder's run files. A file with invalid UTF-8 is read as empty text, which fails parsing downstream."""
    folder = _require_folder(spark, raw_folder)
    files_df = _decode_run_files(
        spark.read.load(
            escape_glob(folder.path), "binaryFile", pathGlobFilter=NAME_PATTERN
        )
    )
    # Spark silently skips empty files, but a collector that wrote nothing should be reported.
    skipped_files = (
        list_run_file_names(spark, raw_folder)
        .join(files_df, "file_name", "left_anti")
        .collect()
    )
    empty_files = [
        (name, (folder / name).modified_millis())
        for (name,) in skipped_files
        if (folder / name).is_empty_file()
    ]
    if not empty_files:
        return files_df
    empty_files_df = create_local_dataframe(
        spark, empty_files, "file_name string, millis bigint"
    )
    return files_df.union(
        empty_files_df.select(
            "file_name", F.timestamp_millis("millis").cast("timestamp_ntz"), F.lit("")
        )
    )


def stream_run_files(
    spark: SparkSession, raw_folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's run files as they arrive. Each file must be fully written before it gets its final name."""
    folder = _require_folder(spark, raw_folder)
    options = {"pathGlobFilter": NAME_PATTERN, **file_stream_options(files_per_batch)}
    return _decode_run_files(
        spark.readStream.load(
            escape_glob(folder.path), "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
    )


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
            temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(text.as_buffer())
            filesystem.move(temp_path, f"{folder}/{name}")
        yield batch.select(["file_name"])


def write_run_files(files_df: DataFrame, raw_folder: str) -> DataFrame:
    """Write each row's ``file_text`` as UTF-8 to a file named ``file_name``, and return the file names.

    Spark's writers generate their own file names, so tasks write through PyArrow filesystems instead. Each file is
    renamed into place once complete. Task retries and reruns are idempotent: they write the same names and content.
    """
    folder = Location(files_df.sparkSession, raw_folder)
    folder.make_folder()
    folder_uri = quote(folder.absolute.replace("s3a://", "s3://", 1), safe="/:@")
    written_df = files_df.select("file_name", "file_text").mapInArrow(
        partial(_write_files, folder_uri), "file_name string"
    )
    return materialize_checkpoint(written_df)
