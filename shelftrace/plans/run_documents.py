"""Document-level processing of run files: discovery, load order, metadata extraction and consistency checks."""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import evaluate_once
from shelftrace.functions.json_values import (
    array_schema,
    as_integer,
    as_number,
    as_text,
    is_true,
    member,
    object_schema,
    parse_large_object,
)
from shelftrace.functions.times import parse_stamp, parse_time
from shelftrace.operators.frames import alias_columns
from shelftrace.operators.ordering import with_row_number
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.run_files import is_run_file

# Batch loads order files by the timestamp in their name. Streaming loads process them in arrival order.
FILE_TIME_ORDER = ("file_time", "file_name")
ARRIVAL_ORDER = ("modified_at", "file_name")

_VARIANT_ARRAY = array_schema("variant")
_STRING_ARRAY = array_schema("string")
_LISTED_FIELDS = ("product_id", "success")
_LISTED_ENTRY_SCHEMA = object_schema(*_LISTED_FIELDS)


def run_files(files: DataFrame) -> DataFrame:
    """Filter to run files by name and add ``file_time``: the timestamp in the name, falling back to ``modified_at``."""
    name_timestamp = parse_stamp(F.col("file_name"))
    time_columns = {
        "file_time": F.coalesce(name_timestamp, "modified_at"),
        "time_from_name": F.isnotnull(name_timestamp),
    }
    return files.filter(is_run_file(F.col("file_name"))).withColumns(time_columns)


def _parse_time_field(field_path: str) -> Column:
    return parse_time(as_text(F.col(field_path)))


def _reported_count(field_name: str) -> Column:
    return member(F.col("document.stats"), f"$.{field_name}")


def _parse_categories(with_entries: bool) -> Column:
    """Parse each category's id and, if ``with_entries`` is set, its listed entries.

    An element that does not match the schema becomes null and keeps its position.

    Variants have a size limit. If a category exceeds it, the array is read as JSON strings, which have no such limit.
    """

    def parse_category(category_json: Column) -> Column:
        category = parse_large_object(category_json, "category_id")
        listing = parse_large_object(category_json, products=_STRING_ARRAY)
        products = F.transform(
            listing["products"],
            lambda entry: parse_large_object(entry, *_LISTED_FIELDS),
        )
        return category.withField("products", products) if with_entries else category

    schema = (
        object_schema("category_id", products=array_schema(_LISTED_ENTRY_SCHEMA))
        if with_entries
        else object_schema("category_id")
    )
    return F.coalesce(
        F.transform("document.categories", lambda value: value.try_cast(schema)),
        F.transform(
            parse_large_object(F.col("file_text"), categories=_STRING_ARRAY)[
                "categories"
            ],
            parse_category,
        ),
    )


def parse_documents(
    files: DataFrame,
    *extra_fields: str,
    categories: Literal["ids", "entries"] | None = None,
) -> DataFrame:
    """Parse each run file once into a ``document`` struct with its start time, entries and any ``extra_fields``.

    If ``categories`` is set, a column of that name holds the document's category array, or null if it has none.
    """
    parse = partial(
        parse_large_object,
        F.col("file_text"),
        "start_time",
        *extra_fields,
        all_products=_VARIANT_ARRAY,
    )
    document, category_columns = parse(), {}
    if categories:
        document = F.coalesce(
            parse(categories=_VARIANT_ARRAY),
            document.withField("categories", F.lit(None).cast(_VARIANT_ARRAY)),
        )
        category_columns["categories"] = _parse_categories(
            with_entries=categories == "entries"
        )

    # Only documents without an entry array are parsed again, to distinguish a missing key from a null value.
    is_products_key_missing = F.isnotnull("document") & ~F.array_contains(
        F.json_object_keys("file_text"), "all_products"
    )
    entry_count = F.coalesce(
        F.array_size("document.all_products"), F.when(is_products_key_missing, 0)
    )
    is_readable = F.isnotnull("entry_count")
    return (
        run_files(files)
        .withColumn("document", evaluate_once(document))
        .withColumn("entry_count", evaluate_once(entry_count.cast("bigint")))
        .withColumns(
            {
                "readable": is_readable,
                "start_time": F.when(
                    is_readable, _parse_time_field("document.start_time")
                ),
                **category_columns,
            }
        )
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """Rank run files in load order. A readable file is one JSON object whose ``all_products`` is an array or absent."""
    file_columns = ("file_name", "file_time", "time_from_name")
    content_columns = ("readable", "entry_count", "start_time")
    metadata_df = materialize_checkpoint(
        parse_documents(files).select(*file_columns, *content_columns)
    )
    return with_row_number(metadata_df, FILE_TIME_ORDER, "load_rank").select(
        *file_columns, "load_rank", *content_columns
    )


def extract_run_headers(files: DataFrame) -> DataFrame:
    """Extract the run metadata reported by each readable file: start and end times, duration, throughput and counts."""
    count_fields = (
        "total_categories",
        "total_products",
        "successful_products",
        "failed_products",
    )
    metric_fields = ("duration_seconds", "overall_speed")
    header_columns = {
        "end_time": _parse_time_field("document.end_time"),
        **{name: as_number(F.col(f"document.{name}")) for name in metric_fields},
        **{name: as_integer(_reported_count(name)) for name in count_fields},
    }
    documents = parse_documents(files, "end_time", "stats", *metric_fields).filter(
        "readable"
    )
    return documents.select("file_name", "start_time", *alias_columns(header_columns))


def extract_category_entries(files: DataFrame) -> DataFrame:
    """Flatten the entries nested under each readable file's categories, e.g. to restore a corrupt ``all_products``.

    Entry order is given by ``category_pos``, then ``entry_pos``. Duplicate products are kept.
    """
    output_columns = {
        **{name: F.col(name).cast("bigint") for name in ("category_pos", "entry_pos")},
        "category_id": as_integer(F.col("category_id")),
        "listed_id": as_text(F.col("entry.product_id")),
        "success": is_true(F.col("entry.success")),
    }
    exploded_entries = F.posexplode("category.products").alias("entry_pos", "entry")
    return (
        parse_documents(files, categories="entries")
        .filter("readable")
        .select(
            "file_name", F.posexplode("categories").alias("category_pos", "category")
        )
        .select("file_name", "category_pos", "category.category_id", exploded_entries)
        .select("file_name", *alias_columns(output_columns))
    )


def build_run_log_rows(files: DataFrame) -> DataFrame:
    """Build an audit log row for each readable file that has a start time, including ``file_time`` for ordering."""
    count_fields = ("successful_products", "failed_products")
    documents = parse_documents(files, "end_time", "stats", categories="ids")
    success_count, error_count = (
        F.coalesce(as_integer(_reported_count(name)), F.lit(0)) for name in count_fields
    )
    category_ids = F.transform(
        "categories", lambda category: as_integer(category["category_id"])
    )
    log_columns = {
        "crawl_type": "catalog_poll",
        "start_time": F.col("start_time"),
        "end_time": _parse_time_field("document.end_time"),
        "products_count": success_count,
        "errors_count": error_count,
        "status": F.when(error_count <= 0, "completed")
        .when(success_count > 0, "partial")
        .otherwise("failed"),
        "error_message": F.when(
            error_count > 0,
            F.format_string("%d listed products could not be fetched", error_count),
        ),
        "categories_crawled": F.format_string(
            "[%s]", F.concat_ws(", ", category_ids.cast("array<string>"))
        ),
    }
    return documents.filter(F.isnotnull("start_time")).select(
        "file_time", "file_name", *alias_columns(log_columns)
    )


def audit_documents(files: DataFrame) -> DataFrame:
    """Check each readable file for internal consistency.

    A document stores every entry twice, under its category and in the flat ``all_products``, and reports their counts
    in ``stats``. A mismatch indicates a collector bug or a manual edit.
    """
    entries_schema = array_schema(_LISTED_ENTRY_SCHEMA)
    documents = parse_documents(files, "stats", categories="entries").filter("readable")

    def extract_product_ids(entries: Column) -> Column:
        return F.coalesce(
            F.transform(entries, lambda entry: as_text(entry["product_id"])), F.array()
        )

    def size_or_zero(array: Column | str) -> Column:
        return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")

    ids_by_category = F.transform(
        "categories", lambda category: extract_product_ids(category["products"])
    )
    documents_with_ids = documents.withColumn(
        "flat", F.col("document.all_products").try_cast(entries_schema)
    ).withColumns(
        {
            "nested_ids": F.coalesce(F.flatten(ids_by_category), F.array()),
            "flat_ids": extract_product_ids(F.col("flat")),
        }
    )
    non_null_ids = F.array_compact("flat_ids")
    actual_successes = size_or_zero(
        F.filter("flat", lambda entry: is_true(entry["success"]))
    )
    reported_total, reported_successes = (
        as_number(_reported_count(name))
        for name in ("total_products", "successful_products")
    )
    stats_match = (reported_total == size_or_zero("flat")) & (
        reported_successes == actual_successes
    )
    return documents_with_ids.select(
        "file_name",
        size_or_zero("nested_ids").alias("nested_entries"),
        size_or_zero("flat_ids").alias("flat_entries"),
        (F.col("nested_ids") == F.col("flat_ids")).alias("lists_match"),
        (
            size_or_zero(non_null_ids) - size_or_zero(F.array_distinct(non_null_ids))
        ).alias("repeated_entries"),
        F.coalesce(stats_match, F.lit(False)).alias("stats_match"),
    )
