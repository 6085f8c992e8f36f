"""Ingest run files into the catalog store as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrace.jobs.load import LEDGER, only_named, prepare_load
from shelftrace.plans.run_documents import ARRIVAL_ORDER
from shelftrace.schemas import LOADED_FILES
from shelftrace.sources.run_files import read_run_files, stream_run_files
from shelftrace.sources.store import Changes, Store
from shelftrace.streaming.sink import StreamJob


def ingest_job(files_df: DataFrame, loaded_at: datetime | None = None) -> StreamJob:
    """Load each file of a streamed archive once, in arrival order, so the last file to arrive wins for each product.

    Files already ingested by a batch load are skipped. ``loaded_at`` defaults to each micro-batch's processing time.
    """
    return StreamJob(
        "ingest",
        files_df,
        lambda batch_df, store: prepare_load(
            batch_df, store, loaded_at, ARRIVAL_ORDER
        ).changes,
    )


def watch_job(
    spark: SparkSession,
    raw_folder: str,
    loaded_at: datetime | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Ingest a raw folder like ``ingest_job``, with a result that does not depend on ``files_per_batch``.

    Spark assigns files to micro-batches by modification time alone, which can tie across the shards of a run. The
    micro-batches therefore act only as triggers: each loads the next pending files, ordered by time and name.
    """

    def process_batch(_: DataFrame, store: Store) -> Changes:
        files_df = read_run_files(store.spark, raw_folder)
        pending_df = files_df.select(*ARRIVAL_ORDER).join(
            store.read(LEDGER, like=LOADED_FILES), "file_name", "left_anti"
        )
        next_files_df = (
            pending_df.orderBy(*ARRIVAL_ORDER).limit(files_per_batch)
            if files_per_batch
            else pending_df
        )
        return prepare_load(
            only_named(files_df, next_files_df), store, loaded_at, ARRIVAL_ORDER
        ).changes

    return StreamJob(
        "ingest", stream_run_files(spark, raw_folder, files_per_batch), process_batch
    )
