"""Connect the streaming jobs to a source: a folder of append-only Parquet tables, or a catalog store's commits."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.errors import DataCheckError
from shelftrace.jobs.load import BUILDS
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.schemas import METRIC_HISTORY_TABLES, REQUEST_KEYS
from shelftrace.sources.store import Changes, Replace, Store
from shelftrace.sources.tables import read_table, stream_commits, stream_table
from shelftrace.streaming import monitors, prices, products
from shelftrace.streaming.sink import StreamJob

_Reader = Callable[[str], DataFrame]

# Job factories keyed by output table. Each takes an incremental reader and a full-table reader.
JOBS: dict[str, Callable[[_Reader, _Reader], StreamJob]] = {
    prices.PRICE_SERIES: lambda read_new, read_all: prices.price_series_job(
        read_new("price_history"), read_all("products")
    ),
    prices.PRICE_DROPS: lambda read_new, _: prices.price_drops_job(
        read_new("price_history")
    ),
    products.CURRENT_STATE: lambda read_new, _: products.current_state_job(
        *map(read_new, METRIC_HISTORY_TABLES)
    ),
    products.SALES_TARGET: lambda read_new, read_all: products.sales_target_job(
        read_new("sales_history"), read_all("products")
    ),
    monitors.SECTION_COVERAGE: lambda read_new, _: monitors.section_coverage_job(
        read_new("price_history")
    ),
    monitors.FETCH_HEALTH: lambda read_new, _: monitors.fetch_health_job(
        {name: read_new(name) for name in REQUEST_KEYS}
    ),
}


def create_folder_job(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> StreamJob:
    """Create one of the ``JOBS`` over a plain folder, where each table is a directory receiving new Parquet files."""
    read_stream = partial(stream_table, spark, folder, files_per_batch=files_per_batch)
    return JOBS[name](read_stream, partial(read_table, spark, folder))


def create_store_job(spark: SparkSession, source_path: str, name: str) -> StreamJob:
    """Create one of the ``JOBS`` over a catalog store. After a commit, observations with new ids form the next batch.

    Compacting the source does not redeliver rows. Rebuilding it resets its ids, so the job raises ``DataCheckError``.
    """
    progress_table = f"{name}_progress"

    def process_batch(_: DataFrame, output_store: Store) -> Changes:
        source_store = Store.open(output_store.spark, source_path)
        # One row per history table.
        progress_rows = (
            output_store.read(progress_table).collect()
            if progress_table in output_store
            else []
        )
        committed_offsets = {row.history: row for row in progress_rows}
        new_offsets = []
        build_number = source_store.counters.get(BUILDS, 0)
        if any(row.asDict().get("build", 0) != build_number for row in progress_rows):
            raise DataCheckError(
                f"{source_path} has been built anew since {name} last read it; start a new output"
            )

        def read_new_observations(table: str) -> DataFrame:
            new_offsets.append(
                (table, build_number, source_store.version, source_store.last_id(table))
            )
            if table not in committed_offsets:
                return source_store.read(table)
            return (
                source_store.since(committed_offsets[table].version)
                .read(table)
                .filter(F.col("id") > committed_offsets[table].last_id)
            )

        job = JOBS[name](read_new_observations, source_store.read)
        offsets_df = create_local_dataframe(
            output_store.spark,
            new_offsets,
            "history string, build bigint, version bigint, last_id bigint",
        )
        return {
            **job.step(job.stream, output_store),
            progress_table: Replace(offsets_df),
        }

    return StreamJob(name, stream_commits(spark, source_path), process_batch)
