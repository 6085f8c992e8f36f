"""Build run documents, the loader's input, from the outcomes of a run's requests.

A document is a single column value, so it must stay small. Each run is therefore split into *parts* with a fixed number
of consecutive entries, and each part becomes a complete document: its ``stats`` count its own entries, while its
``run_stats`` and category ``stats`` describe the whole run. Sorting parts by file name preserves entry order.

Response bodies make up nearly all of the data volume. Everything else is computed without them, and they are shuffled
twice: once to join them to their entries, and once to group the entries by part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.json_values import (
    json_array,
    json_object,
    append_json_members,
)
from shelftrace.functions.numbers import floor_divide
from shelftrace.functions.times import format_iso, format_file_timestamp
from shelftrace.operators.frames import alias_columns, union_by_name
from shelftrace.plans.responses import LISTING_KEY, PRODUCT_REQUEST_KEY
from shelftrace.sources.run_files import NAME_PREFIX, NAME_SUFFIX

ENTRIES_PER_DOCUMENT = 1_000


def _json_object_from_columns(*columns: str) -> Column:
    return json_object(**{name.rpartition(".")[2]: F.col(name) for name in columns})


def _explode_part_numbers(
    first_entry: Column, entry_count: Column, part_size: int
) -> Column:
    """Explode a range of entries into the part numbers it spans. An empty range is assigned to the first part."""
    part_numbers = F.sequence(
        floor_divide(first_entry, part_size),
        floor_divide(first_entry + entry_count - 1, part_size),
    )
    return F.explode(F.when(entry_count > 0, part_numbers).otherwise(F.lit([0]))).alias(
        "part"
    )


def _build_entries(
    outcomes: DataFrame, bodies: DataFrame, categories: DataFrame, part_size: int
) -> DataFrame:
    seller_json = _json_object_from_columns(
        "seller.id",
        "seller.name",
        "seller.store_id",
        "seller.link",
        "seller.total_follower",
    )
    details_json = append_json_members(
        F.col("body"), seller_info_enriched=F.when(F.isnotnull("seller"), seller_json)
    )
    envelope_json = _json_object_from_columns(
        "product_id", "success", "category_id", "category_name"
    )
    entry_json = append_json_members(
        envelope_json, details=F.when(F.col("success"), details_json)
    )

    outcomes_with_offsets = outcomes.join(
        categories.select(*LISTING_KEY, "list_order", "first_entry"), list(LISTING_KEY)
    )
    return outcomes_with_offsets.join(bodies, list(PRODUCT_REQUEST_KEY), "left").select(
        "run_id",
        floor_divide(F.col("first_entry") + F.col("slot") - 1, part_size).alias("part"),
        F.struct("list_order", "slot", entry_json.alias("text")).alias("entry"),
        "success",
    )


def _build_category_headers(categories: DataFrame, part_size: int) -> DataFrame:
    stats_json = _json_object_from_columns(
        "total", "successful", "failed", "duration", "products_per_second"
    )
    header_json = append_json_members(
        _json_object_from_columns("category_id", "category_name"), stats=stats_json
    )
    part_numbers = _explode_part_numbers(
        F.col("first_entry"), F.col("total"), part_size
    )
    return categories.select(
        "run_id",
        part_numbers,
        F.struct("list_order", header_json.alias("text")).alias("category"),
    )


def run_tag() -> Column:
    """Return a truncated hash of ``run_id`` that is safe to use in file names, whatever characters the id contains."""
    return F.substring(F.sha2("run_id", 256), 1, 16).alias("run_tag")


def parse_assembled_file_names(file_names: DataFrame) -> DataFrame:
    """Keep the ``file_name`` rows that match this module's naming pattern and extract ``stamp`` and ``run_tag``."""
    pattern = (
        rf"^{NAME_PREFIX}(\d{{8}}_\d{{6}})_([0-9a-f]{{16}})_\d{{6,}}\{NAME_SUFFIX}$"
    )
    name_fields = {
        name: F.regexp_extract("file_name", pattern, group)
        for group, name in enumerate(("stamp", "run_tag"), 1)
    }
    return file_names.filter(F.col("file_name").rlike(pattern)).select(
        "file_name", *alias_columns(name_fields)
    )


def _build_run_headers(
    run_stats: DataFrame, existing_files: DataFrame, part_size: int
) -> DataFrame:
    # Late-arriving responses can shift a run's start. Reuse its original timestamp, as a store identifies files by name.
    existing_timestamps = existing_files.groupBy("run_tag").agg(
        F.min("stamp").alias("stamp")
    )
    file_timestamp = F.coalesce(
        "stamp", format_file_timestamp(F.col("start_time"))
    ).alias("stamp")
    runs = run_stats.select("*", run_tag()).join(existing_timestamps, "run_tag", "left")
    part_numbers = _explode_part_numbers(F.lit(0), F.col("total_products"), part_size)
    return runs.select(
        "run_id",
        part_numbers,
        F.struct(*run_stats.columns, file_timestamp).alias("run"),
    )


def _build_file_name() -> Column:
    return F.format_string(
        f"{NAME_PREFIX}%s_%s_%06d{NAME_SUFFIX}", "run.stamp", run_tag(), "part"
    )


def _build_file_text() -> Column:
    def with_products(category: Column) -> Column:
        entries = F.filter(
            "entries", lambda entry: entry["list_order"] == category["list_order"]
        )
        return append_json_members(
            category["text"], products=json_array(entries["text"])
        )

    header_json = json_object(
        run_id=F.col("run_id"),
        part=F.col("part"),
        **{
            name: format_iso(F.col(f"run.{name}"))
            for name in ("start_time", "end_time")
        },
        **{
            name: F.col(f"run.{name}") for name in ("duration_seconds", "overall_speed")
        },
    )
    count_columns = ("total_products", "successful_products", "failed_products")
    return append_json_members(
        header_json,
        stats=_json_object_from_columns("run.total_categories", *count_columns),
        run_stats=_json_object_from_columns(
            "run.total_categories", *(f"run.{name}" for name in count_columns)
        ),
        categories=json_array(F.transform("categories", with_products)),
        all_products=json_array(F.col("entries.text")),
    )


def build_run_documents(
    outcomes: DataFrame,
    bodies: DataFrame,
    category_stats: DataFrame,
    run_stats: DataFrame,
    existing_files: DataFrame,
    entries_per_document: int = ENTRIES_PER_DOCUMENT,
) -> DataFrame:
    """Build the ``file_name`` and ``file_text`` of each run's documents. A run without entries gets one empty document.

    ``outcomes`` are fetch outcomes enriched with seller follower counts. The ``bodies`` are embedded verbatim.
    ``existing_files`` is the output of ``parse_assembled_file_names`` for the files already in the raw folder.
    """
    # Each window partition is bounded by the number of configured categories.
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("list_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    categories = category_stats.withColumn(
        "first_entry", F.zeroifnull(F.sum("total").over(preceding_window))
    )
    component_dfs = [
        _build_entries(outcomes, bodies, categories, entries_per_document),
        _build_category_headers(categories, entries_per_document),
        _build_run_headers(run_stats, existing_files, entries_per_document),
    ]
    aggregations = (
        F.max("run").alias("run"),
        F.sort_array(F.collect_list("category")).alias("categories"),
        F.sort_array(F.collect_list("entry")).alias("entries"),
        F.count("success").alias("total_products"),
        F.count_if("success").alias("successful_products"),
        F.count_if(~F.col("success")).alias("failed_products"),
    )
    parts = union_by_name(component_dfs).groupBy("run_id", "part").agg(*aggregations)
    return parts.select(
        _build_file_name().alias("file_name"), _build_file_text().alias("file_text")
    )
