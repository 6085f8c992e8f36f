"""Load enriched product details, so that exports include authors, categories and specifications."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftrace.jobs import export
from shelftrace.jobs.load import LEDGER, load_run_files, only_named
from shelftrace.plans import merges
from shelftrace.plans.cleaning import DETAILS_KIND
from shelftrace.plans.items import entries, loadable
from shelftrace.plans.sightings import PRODUCT, TIME
from shelftrace.schemas import CATALOG, LOADED_FILES
from shelftrace.scratch import stage_to_parquet
from shelftrace.session import map_concurrently
from shelftrace.sources.run_files import read_run_files
from shelftrace.sources.store import Replace, Rewrite, Store
from shelftrace.sources.tables import Catalog, open_for_update

log = logging.getLogger(__name__)


def enrich_loaded_details(
    files_df: DataFrame, store: Store, loaded_at: datetime | None = None
) -> Store:
    """Backfill the detail rows previously loaded from these files with their enriched versions.

    Ids are preserved and no rows are inserted.
    """
    ledger_df = store.read(LEDGER, like=LOADED_FILES)
    missing_lineage_count = ledger_df.filter(
        "stored_items > 0 AND first_detail_id IS NULL"
    ).count()
    if missing_lineage_count:
        log.warning(
            "The store does not know which rows %d of its files added. Build it anew to enrich those",
            missing_lineage_count,
        )
    unenriched_df = ledger_df.filter("first_detail_id IS NOT NULL AND NOT rich").select(
        "file_name", "first_detail_id"
    )
    pending_files_df = stage_to_parquet(
        unenriched_df.join(files_df, "file_name", "left_semi"), "plain-files"
    )
    if pending_files_df.isEmpty():
        return store

    # Each window partition holds only the items of one file.
    item_no = (
        F.col("first_detail_id")
        + F.row_number().over(Window.partitionBy("file_name").orderBy("item_pos"))
        - 1
    )
    items_df = loadable(
        entries(only_named(files_df, pending_files_df), rich=True)
    ).join(pending_files_df, "file_name")
    enriched_df = merges.history_rows(
        items_df.withColumn("item_no", item_no),
        DETAILS_KIND,
        0,
        loaded_at or datetime.now(),
    )
    row_struct = F.struct(*CATALOG[DETAILS_KIND].names)
    joined_df = store.read(DETAILS_KIND).join(
        enriched_df.select("id", PRODUCT, row_struct.alias("rich_row")),
        ["id", PRODUCT],
        "left",
    )
    details_df = joined_df.select(
        F.coalesce("rich_row", row_struct).alias("row")
    ).select("row.*")

    flagged_ledger_df = ledger_df.join(
        pending_files_df.select("file_name", F.lit(True).alias("enriched")),
        "file_name",
        "left",
    )
    ledger_df = flagged_ledger_df.withColumn(
        "rich", F.coalesce("enriched", "rich")
    ).select(*LOADED_FILES.names)
    return store.commit(
        {DETAILS_KIND: Rewrite(details_df, by_day=TIME), LEDGER: Replace(ledger_df)}
    )


def load_and_export_files(
    files_df: DataFrame,
    store: Store,
    output_folder: str,
    loaded_at: datetime | None = None,
) -> dict[str, export.Export]:
    """Enrich already loaded files, load new ones with enriched details, and export the details and compact snapshot."""
    updated_store = load_run_files(
        files_df,
        enrich_loaded_details(files_df, store, loaded_at),
        loaded_at,
        rich=True,
    ).after
    catalog = Catalog(updated_store.read)
    exported_at = datetime.now()

    def write_view(view: str) -> export.Export:
        return export.export_view(
            catalog,
            view,
            output_folder,
            one_row_per_product=True,
            exported_at=exported_at,
        )

    return map_concurrently(store.spark, write_view, (DETAILS_KIND, export.SNAPSHOT))


def load_and_export(
    spark: SparkSession,
    raw_folder: str,
    store_path: str,
    output_folder: str,
    loaded_at: datetime | None = None,
) -> dict[str, export.Export]:
    """Run ``load_and_export_files`` on the run files in ``raw_folder``, creating the store if it does not exist."""
    files_df = read_run_files(spark, raw_folder)
    store = open_for_update(spark, store_path)
    return load_and_export_files(files_df, store, output_folder, loaded_at)
