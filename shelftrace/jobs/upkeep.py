"""Single-table maintenance jobs that run outside the regular load. Each returns the new version of the store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import calendar_date, time_literal
from shelftrace.jobs.load import LEDGER, QUARANTINE
from shelftrace.operators.frames import create_local_dataframe, union_by_name
from shelftrace.operators.ordering import sort_and_number_rows
from shelftrace.operators.picks import deduplicate_with_counts
from shelftrace.plans import run_documents
from shelftrace.plans.items import entries, loadable, rejections, rich_details
from shelftrace.plans.sightings import PRODUCT, TIME, TIME_ORDER
from shelftrace.schemas import CATALOG, HISTORY_TABLES
from shelftrace.scratch import materialize_checkpoint, stage_to_parquet
from shelftrace.sources.store import Append, Rewrite, Store
from shelftrace.sources.tables import Catalog

log = logging.getLogger(__name__)

REJECTED_ENTRIES = "rejected_entries"
RUN_LOG = "crawl_logs"
FULL_DETAILS = "full_details"
_FULL_DETAILS_FILES = "full_details_files"
_APPENDED_BATCHES = "appended_batches"

MergeFunction = Callable[[DataFrame, DataFrame, datetime], DataFrame]


def _filter_unprocessed_files(files: DataFrame, store: Store, table: str) -> DataFrame:
    return (
        files.join(store.read(table), "file_name", "left_anti")
        if table in store
        else files
    )


def validate_run_files(files: DataFrame, store: Store) -> Store:
    """Write the entries and files that a load would reject, with reasons and JSON, without loading anything."""
    return store.save(**{REJECTED_ENTRIES: rejections(entries(files))})


def merge_dimension(
    files: DataFrame,
    store: Store,
    table: str,
    merge_fn: MergeFunction,
    loaded_at: datetime | None = None,
) -> Store:
    """Merge the files' items into only ``products`` or ``sellers``, using a merge function from ``plans.merges``."""
    items = loadable(entries(files))
    return store.save(
        **{
            table: merge_fn(
                store.read(table, like=CATALOG[table]),
                items,
                loaded_at or datetime.now(),
            )
        }
    )


def append_observations(
    df: DataFrame,
    store: Store,
    table: str,
    order_by: Sequence[str],
    loaded_at: datetime | None = None,
    batch_key: str | None = None,
) -> Store:
    """Append observations from any source to a history table. ``df`` must have all of its columns except ``id``.

    Ids continue from the table's last id, in ``order_by`` order. Null timestamps are set to ``loaded_at`` (default: now).
    If ``batch_key`` was already appended to this table, the batch is skipped, which makes reruns idempotent.
    """
    batch_df = create_local_dataframe(
        store.spark, [(table, batch_key)], "history string, batch_key string"
    )
    if (
        batch_key
        and _APPENDED_BATCHES in store
        and not store.read(_APPENDED_BATCHES).intersect(batch_df).isEmpty()
    ):
        return store
    value_cols = CATALOG[table].names[1:]
    timestamped_df = df.withColumn(
        TIME, F.coalesce(TIME, time_literal(loaded_at or datetime.now()))
    )
    numbered_df, row_count = sort_and_number_rows(
        materialize_checkpoint(
            timestamped_df.select(*dict.fromkeys([*value_cols, *order_by]))
        ),
        order_by,
        "row_no",
    )
    last_id = store.last_id(table)
    observations = numbered_df.select(
        (F.col("row_no") + last_id).alias("id"), *value_cols
    ).to(CATALOG[table])
    batch_log_update = {_APPENDED_BATCHES: Append(batch_df)} if batch_key else {}
    return store.commit(
        {
            table: Append(observations, by_day=TIME, last_id=last_id + row_count),
            **batch_log_update,
        }
    ).consolidate()


def append_run_log(files: DataFrame, store: Store) -> Store:
    """Append an audit row for each run file not yet logged. Ids continue from the last id, in file time order."""
    new_rows = materialize_checkpoint(
        run_documents.build_run_log_rows(
            _filter_unprocessed_files(files, store, RUN_LOG)
        )
    )
    numbered_df, row_count = sort_and_number_rows(
        new_rows, run_documents.FILE_TIME_ORDER, "file_no"
    )
    last_id = store.last_id(RUN_LOG)
    run_log_df = numbered_df.select(
        (F.col("file_no") + last_id).alias("id"), *new_rows.columns
    ).drop("file_time")
    return store.commit(
        {RUN_LOG: Append(run_log_df, last_id=last_id + row_count)}
    ).consolidate()


def append_full_details(
    files: DataFrame, store: Store, loaded_at: datetime | None = None
) -> Store:
    """Append the full details of each item, skipping files whose details were already appended.

    ``loaded_at`` is the fallback timestamp for runs with no start time.
    """
    new_files = _filter_unprocessed_files(files, store, _FULL_DETAILS_FILES)
    details = stage_to_parquet(
        rich_details(new_files, time_literal(loaded_at or datetime.now())), "details"
    )
    file_names = details.select("file_name").distinct()
    return store.commit(
        {FULL_DETAILS: Append(details), _FULL_DETAILS_FILES: Append(file_names)}
    ).consolidate()


def deduplicate_histories(
    catalog: Catalog, store: Store
) -> tuple[Store, dict[str, DataFrame]]:
    """Deduplicate the catalog's four history tables on all columns except id, keeping the first row, into ``store``.

    The output is partitioned by day, as in a regular load, and ``store`` may be the catalog's own store. Also returns
    each deduplicated table with a ``copies`` column that counts the source rows each row represents.
    """
    deduplicated = {
        table: deduplicate_with_counts(df)
        for table, df in catalog.tables(HISTORY_TABLES).items()
    }
    # Preserve each table's last id so that the ids of removed rows are not reused.
    last_ids = {
        table: store.last_id(table) for table in HISTORY_TABLES if table in store
    }
    # Rebalance by run timestamp; otherwise every task would write a small file to every day partition.
    store = store.commit(
        {
            table: Rewrite(
                df.hint("rebalance", TIME),
                by_day=TIME,
                last_id=last_ids.get(table),
                notes=["copies"],
            )
            for table, df in deduplicated.items()
        }
    )
    rewritten = {
        table: store.read(table, like=df.schema) for table, df in deduplicated.items()
    }

    counts = union_by_name(
        df.select(F.lit(table).alias("history"), "copies")
        for table, df in rewritten.items()
    )
    for table, rows_before, rows_after in sorted(
        counts.groupBy("history").agg(F.sum("copies"), F.count("*")).collect()
    ):
        log.info(
            "%s: %d rows before, %d removed, %d after",
            table,
            rows_before,
            rows_before - rows_after,
            rows_after,
        )
    return store, rewritten


def compact(store: Store) -> Store:
    """Compact the tables that gain a directory per load. Histories are partitioned by day and sorted by product and time.

    This clusters each product's observations within a day, so partial aggregation by product reduces the shuffle size,
    and Parquet statistics let a scan that filters on one product skip most files.
    """
    history_sort_cols = (calendar_date(F.col(TIME)), PRODUCT, *TIME_ORDER)
    sort_keys = {
        "sellers": "seller_id",
        **{table: "file_name" for table in (LEDGER, QUARANTINE) if table in store},
    }
    return store.commit(
        {
            **{
                table: Rewrite(
                    store.read(table).orderBy(*history_sort_cols), by_day=TIME
                )
                for table in HISTORY_TABLES
            },
            **{
                table: Rewrite(store.read(table).orderBy(key))
                for table, key in sort_keys.items()
            },
        }
    )
