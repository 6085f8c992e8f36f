"""Restore a catalog store from CSV exports when no other source data is available."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.errors import WriteConflictError
from shelftrace.jobs.clean import QUARANTINE_OUTPUT, read_exports
from shelftrace.jobs.load import BUILDS
from shelftrace.operators.frames import create_local_dataframe, union_by_name
from shelftrace.operators.ordering import sort_and_number_rows
from shelftrace.operators.picks import first_per_key
from shelftrace.plans import cleaning
from shelftrace.plans.cleaning import ORIGIN_COLUMNS
from shelftrace.plans.sightings import TIME
from shelftrace.schemas import CATALOG, HISTORY_TABLES
from shelftrace.scratch import materialize_checkpoint, stage_to_parquet
from shelftrace.session import map_concurrently
from shelftrace.sources.store import Replace, Rewrite, Store

log = logging.getLogger(__name__)

REPORT_TABLE = "restore_report"

_REPORT_SCHEMA = "table_name string, records_read bigint, quarantined_rows bigint, repeated_rows bigint, stored_rows bigint"
_RESTORED_VERSION = "restored_version"


@dataclass(frozen=True)
class RestoreResult:
    """A restored store and its six tables, including the ``file_name`` and ``record_no`` lineage columns."""

    store: Store
    tables: dict[str, DataFrame]


def _build_table_rewrite(validated_df: DataFrame, table: str) -> tuple[Rewrite, tuple]:
    """Deduplicate a table's valid records, and return its ``Rewrite`` and its report row."""
    columns = CATALOG[table].names
    valid_df = validated_df.filter(F.isnull("fault")).select(*columns, *ORIGIN_COLUMNS)
    if table in HISTORY_TABLES:
        numbered_df, stored_count = sort_and_number_rows(
            first_per_key(valid_df.drop("id"), columns[1:], ORIGIN_COLUMNS),
            ORIGIN_COLUMNS,
            "id",
        )
        change = Rewrite(
            numbered_df.select(*columns, *ORIGIN_COLUMNS),
            by_day=TIME,
            last_id=stored_count,
            notes=ORIGIN_COLUMNS,
        )
    else:
        change = Rewrite(
            materialize_checkpoint(cleaning.get_latest_records(valid_df, table)),
            notes=ORIGIN_COLUMNS,
        )
        stored_count = change.rows.count()
    read_count, quarantined_count = validated_df.agg(
        F.count("*"), F.count("fault")
    ).first()
    report_row = (
        table,
        read_count,
        quarantined_count,
        read_count - quarantined_count - stored_count,
        stored_count,
    )
    log.info(
        "%s: %d records read, %d quarantined, %d dropped as repeats, %d stored",
        *report_row,
    )
    return change, report_row


def restore_records(records: Mapping[str, DataFrame], store: Store) -> RestoreResult:
    """Populate the six tables from the records of overlapping exports in a single commit.

    Records are ordered by file name and record number. Products and sellers keep the last record per key. History
    records are deduplicated on all columns except id, keeping the first, and are assigned new ids in that order. The
    store must be new, or unchanged since it was last restored.
    """
    if store.version != store.counters.get(_RESTORED_VERSION, 0):
        raise WriteConflictError(f"there already is a store at {store.path}")
    validated_dfs = map_concurrently(
        store.spark,
        lambda kind: stage_to_parquet(
            cleaning.to_store_schema(records[kind], kind), kind
        ),
        CATALOG,
    )
    results = map_concurrently(
        store.spark,
        lambda table: _build_table_rewrite(validated_dfs[table], table),
        CATALOG,
    )
    changes = {table: change for table, (change, _) in results.items()}

    quarantined_df = union_by_name(
        df.filter(F.isnotnull("fault")).select(
            F.lit(table).alias("table_name"), *ORIGIN_COLUMNS, "fault", "record_text"
        )
        for table, df in validated_dfs.items()
    )
    report_df = create_local_dataframe(
        store.spark, (report_row for _, report_row in results.values()), _REPORT_SCHEMA
    )
    counters = {
        _RESTORED_VERSION: store.version + 1,
        BUILDS: store.counters.get(BUILDS, 0) + 1,
    }
    store = store.commit(
        {
            **changes,
            QUARANTINE_OUTPUT: Replace(quarantined_df),
            REPORT_TABLE: Replace(report_df),
        },
        counters,
    )
    return RestoreResult(
        store,
        {
            table: store.read(table, like=change.rows.schema)
            for table, change in changes.items()
        },
    )


def restore_store(
    spark: SparkSession, export_folder: str, store_path: str
) -> RestoreResult:
    """Run ``restore_records`` on all exports in a folder."""
    return restore_records(
        read_exports(spark, export_folder), Store.open(spark, store_path)
    )
