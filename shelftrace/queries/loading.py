"""Queries that inspect the archived run files and load them into a copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.jobs import load, refresh, rich_details, upkeep
from shelftrace.plans import merges, run_documents
from shelftrace.plans.items import entries, loadable
from shelftrace.plans.views import with_authors
from shelftrace.queries import LOADED_AT, REFRESH_AS_OF
from shelftrace.schemas import METRIC_HISTORY_TABLES, OBSERVATION_COLUMNS
from shelftrace.scratch import materialize_checkpoint, new_scratch_path
from shelftrace.sources.store import Store, create_scratch_store
from shelftrace.sources.tables import Catalog, read_raw_table, create_store_from_tables


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "run_files")


def _load_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadable(entries(_files(spark, data_dir)))


def _create_scratch_store_copy(spark: SparkSession, data_dir: str) -> Store:
    return create_store_from_tables(spark, data_dir, new_scratch_path(spark, "store"))


def _merge_and_read_table(
    spark: SparkSession, data_dir: str, table: str, merge: upkeep.MergeFunction
) -> DataFrame:
    store = upkeep.merge_dimension(
        _files(spark, data_dir),
        _create_scratch_store_copy(spark, data_dir),
        table,
        merge,
        LOADED_AT,
    )
    return store.read(table)


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run files with their load order and whether each can be parsed."""
    return run_documents.build_manifest(_files(spark, data_dir))


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps, throughput and counts reported in each readable run file."""
    return run_documents.extract_run_headers(_files(spark, data_dir))


def flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid entry into a typed row of product, seller, price, sales, rating and detail columns."""
    return _load_valid_items(spark, data_dir).drop("load_order", "followers_absent")


def union_category_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the per-category entry lists in each run file."""
    return run_documents.extract_category_entries(_files(spark, data_dir))


def classify_new_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item by whether loading it would insert or update a product."""
    items_df = materialize_checkpoint(
        _load_valid_items(spark, data_dir).select(
            "file_name", "item_pos", "product_id", "load_order"
        )
    )
    return merges.classify_items(items_df, Catalog.open(spark, data_dir).products).drop(
        "load_order"
    )


def rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid entries and unreadable files, and return them with their rejection reasons."""
    store = upkeep.validate_run_files(
        _files(spark, data_dir), create_scratch_store(spark)
    )
    return store.read(upkeep.REJECTED_ENTRIES).drop("entry_json")


def run_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run file's nested entry list, flat entry list and statistics are consistent."""
    return run_documents.audit_documents(_files(spark, data_dir))


def known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product and seller id that the store would contain after a load, with its source."""
    catalog = Catalog.open(spark, data_dir)
    return merges.known_keys(
        catalog.products, catalog.sellers, _load_valid_items(spark, data_dir)
    )


def build_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from the run files alone and join its four history tables into one row per observation."""
    store = load.rebuild(
        _files(spark, data_dir), create_scratch_store(spark), LOADED_AT
    ).after
    observations_df = store.read("product_details")
    metric_columns = []
    for table in METRIC_HISTORY_TABLES:
        observations_df = observations_df.join(
            store.read(table).select("id", *OBSERVATION_COLUMNS[table]), "id"
        )
        metric_columns += OBSERVATION_COLUMNS[table]
    return observations_df.select(
        "id",
        "product_id",
        "crawl_timestamp",
        *metric_columns,
        "seller_id",
        "brand",
        "badges",
    )


def update_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all run files incrementally and report stored, failed, new and updated item counts per file."""
    result = load.load_run_files(
        _files(spark, data_dir), _create_scratch_store_copy(spark, data_dir), LOADED_AT
    )
    return merges.with_total(result.report)


def update_store_latest(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Load only the latest run file, or ``file_name`` if given, and report the changes to each table."""
    files_df = _files(spark, data_dir)
    selected_file = load.choose_file(files_df, file_name)
    result = load.load_run_files(
        files_df.filter(F.col("file_name") == selected_file),
        _create_scratch_store_copy(spark, data_dir),
        LOADED_AT,
    )
    changes_df = load.table_changes(result)
    return changes_df.select(
        "table_name", F.lit(selected_file).alias("file_name"), *changes_df.columns[1:]
    )


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run files, export and clean the store, and return the refreshed feature table."""
    files_df = _files(spark, data_dir)
    store = _create_scratch_store_copy(spark, data_dir)
    return refresh.refresh_from(
        files_df, store, new_scratch_path(spark, "refresh"), LOADED_AT, REFRESH_AS_OF
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last observation of each product and return the product table."""
    return _merge_and_read_table(spark, data_dir, "products", merges.upsert_products)


def insert_new_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first observation of each new seller and return the seller table."""
    return _merge_and_read_table(spark, data_dir, "sellers", merges.insert_new_sellers)


def upsert_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each seller's name and follower count from its last observation and return the seller table."""
    return _merge_and_read_table(spark, data_dir, "sellers", merges.upsert_sellers)


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the price history only and return the new rows. Null timestamps default to the load time."""
    initial_store = _create_scratch_store_copy(spark, data_dir)
    updated_store = upkeep.append_observations(
        _load_valid_items(spark, data_dir),
        initial_store,
        "price_history",
        ["load_order"],
        LOADED_AT,
    )
    return updated_store.read("price_history").filter(
        F.col("id") > initial_store.last_id("price_history")
    )


def append_crawl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log, with one audit row per run file."""
    return upkeep.append_run_log(
        _files(spark, data_dir), create_scratch_store(spark)
    ).read(upkeep.RUN_LOG)


def load_full_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each item's full details, including categories, specifications and book authors."""
    store = upkeep.append_full_details(
        _files(spark, data_dir), create_scratch_store(spark), LOADED_AT
    )
    return store.read(upkeep.FULL_DETAILS)


def load_and_export_rich_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run files with authors, categories and specifications, then export and return the product details."""
    files_df = _files(spark, data_dir)
    store = _create_scratch_store_copy(spark, data_dir)
    exports = rich_details.load_and_export_files(
        files_df, store, new_scratch_path(spark, "exports"), LOADED_AT
    )
    details_export = exports["product_details"]
    return with_authors(details_export.rows, details_export.row_count).select(
        *(
            "id",
            "product_id",
            "product_name",
            "category_name",
            "seller_id",
            "seller_name",
            "seller_total_follower",
        ),
        *(
            "crawl_timestamp",
            "brand_name",
            "authors",
            "spec_count",
            "badge_count",
            "badge_names",
        ),
    )
