"""Read and write spreadsheet-compatible CSV: UTF-8, a header row, doubled quotes and multiline quoted fields.

Each output is a directory of numbered part files that preserve row order. Every part file includes the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelftrace.functions.evaluation import evaluate_once
from shelftrace.functions.times import ISO_FORMAT
from shelftrace.session import configure
from shelftrace.sources.filesystem import Location, escape_glob

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "emptyValue": "",
    "timestampNTZFormat": ISO_FORMAT,
}
# charToEscapeQuoteEscaping defaults to NUL, which makes the parser drop NUL characters from quoted fields.
_PARSE_OPTIONS = {**_DIALECT, "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = {**_PARSE_OPTIONS, "header": "true", "multiLine": "true"}
_HEADER_BYTES = 4_096

# The column in which Spark's parser stores the raw text of a record with too few or too many fields.
_CORRUPT_RECORD_COLUMN = "_misfit"


@dataclass(frozen=True)
class CsvOutput:
    """The path, row count and per-column null counts of a written CSV output."""

    path: str
    row_count: int
    null_counts: dict[str, int]


def write_csv(
    df: DataFrame, output_dir: str, name: str, byte_order_mark: bool = False
) -> CsvOutput:
    """Write ``df`` to ``output_dir/name``, collecting row and null counts in the same pass. Arrays are written as JSON.

    Data is written to a staging path and renamed once all part files are complete. An existing output of the same name
    stays in place until then, and is then moved to a backup path.
    """
    metrics = Observation()
    observed_df = df.observe(
        metrics, F.array(*map(F.count, ("*", *df.columns))).alias("counts")
    )
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    output_df = observed_df.withColumns(
        {column: F.to_json(column) for column in array_columns}
    )
    if byte_order_mark:
        output_df = output_df.withColumnRenamed(
            output_df.columns[0], BYTE_ORDER_MARK + output_df.columns[0]
        )

    target = Location(df.sparkSession, output_dir) / name
    staging = target.draft()
    output_df.write.options(**_WRITE_OPTIONS).csv(staging.path)
    target.set_aside()
    target.publish(staging)
    row_count, *non_null_counts = metrics.get["counts"]
    return CsvOutput(
        target.path,
        row_count,
        {
            column: row_count - count
            for column, count in zip(df.columns, non_null_counts)
        },
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the line separator for a path. A single file may have been saved on Windows, so check its header for CRLF.

    Spark's parser can auto-detect the separator, but it then also normalizes line breaks inside fields.
    """
    location = Location(spark, path)
    header = (
        location.first_bytes(_HEADER_BYTES).partition(b"\n")[0]
        if location.is_file()
        else b""
    )
    return "\r\n" if header.endswith(b"\r") else "\n"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a well-formed CSV file or directory. Empty fields become null, and malformed records raise an error."""
    reader = configure(spark).read.options(
        **_READ_OPTIONS, lineSep=_detect_line_separator(spark, path), mode="FAILFAST"
    )
    return reader.csv(escape_glob(path), schema)


def _build_string_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in (*fields, _CORRUPT_RECORD_COLUMN))


def split_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``record_text`` into a string column per field, and add ``fits``: whether the field count matches."""
    options = {**_PARSE_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed_df = records.withColumn(
        "_fields",
        evaluate_once(F.from_csv("record_text", _build_string_schema(fields), options)),
    )
    field_columns = (f"_fields.{name}" for name in fields)
    return parsed_df.select(
        *records.columns,
        F.isnull(f"_fields.{_CORRUPT_RECORD_COLUMN}").alias("fits"),
        *field_columns,
    )
