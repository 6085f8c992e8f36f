"""Tests that streaming jobs produce correct tables regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelftrace.errors import MissingInputError
from shelftrace.queries import streams_sql
from shelftrace.schemas import CATALOG, METRIC_HISTORY_TABLES, REQUEST_KEYS
from shelftrace.session import map_concurrently
from shelftrace.sources.filesystem import Location
from shelftrace.sources.store import Append, Replace, Store
from shelftrace.streaming.feeds import JOBS, create_folder_job, create_store_job
from shelftrace.streaming.ingest import watch_job
from shelftrace.streaming.sink import StreamJob
from tests.run_builders import entry, write_run
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    frame,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)

# Maps each job to its source tables and the SQL query for its expected output.
CASES = {
    "price_series": (["price_history"], streams_sql.STREAM_CLEAN_PRICE_SERIES),
    "price_drops": (["price_history"], streams_sql.STREAM_PRICE_DROPS),
    "current_state": (METRIC_HISTORY_TABLES, streams_sql.STREAM_CURRENT_STATE),
    "sales_target": (["sales_history"], streams_sql.STREAM_SALES_TARGET),
    "section_coverage": (["price_history"], streams_sql.STREAM_SECTION_COVERAGE),
    "fetch_health": (REQUEST_KEYS, streams_sql.STREAM_FETCH_HEALTH),
}


def interrupt_at_commit(job: StreamJob, store_path: str, published: bool) -> None:
    """Run the job and inject a failure just before its first new batch is published, or just after if `published`."""
    original_publish = Location.publish

    def failing_publish(target: Location, draft: Location) -> None:
        if published:
            original_publish(target, draft)
        raise OSError("the machine was lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine was lost"
    ):
        patch.setattr(Location, "publish", failing_publish)
        job.catch_up(store_path)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, name
):
    tables, expected_sql = CASES[name]
    shutil.copy(f"{awkward_dir}/products.parquet", tmp_path)
    rows_by_table = {table: read_rows(awkward_dir, table) for table in tables}
    if name != "price_drops":
        for rows in rows_by_table.values():
            random.Random(3).shuffle(rows)

    def write_batch_and_create_job(batch_index: int) -> StreamJob:
        for table, rows in rows_by_table.items():
            path = Path(tmp_path, f"{table}.parquet", f"{batch_index}.parquet")
            path.parent.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(
                    table,
                    rows[
                        len(rows)
                        * batch_index
                        // 3 : len(rows)
                        * (batch_index + 1)
                        // 3
                    ],
                ),
                path,
            )
            os.utime(path, (1_700_000_000 + batch_index,) * 2)
        return create_folder_job(spark, str(tmp_path), name, files_per_batch=1)

    store_path = str(tmp_path / "store")
    interrupt_at_commit(write_batch_and_create_job(0), store_path, published=True)
    interrupt_at_commit(write_batch_and_create_job(1), store_path, published=False)
    store = write_batch_and_create_job(2).catch_up(store_path)

    assert store.version == 3
    assert_same_rows(store.read(name), run_sql(awkward_dir, expected_sql))


def test_store_jobs_handle_source_appends_and_overwrite(spark, awkward_dir, tmp_path):
    job_names = [
        name for name, (tables, _) in CASES.items() if set(tables) <= set(CATALOG)
    ]
    rows_by_table = {
        table: read_rows(awkward_dir, table) for table in METRIC_HISTORY_TABLES
    }
    source = Store.open(spark, str(tmp_path / "source [1]"))
    source = source.save(
        products=frame(spark, "products", read_rows(awkward_dir, "products"))
    )

    def run_job(name: str) -> Store:
        return create_store_job(spark, source.path, name).catch_up(str(tmp_path / name))

    for write_op, row_slice in [
        (Append, slice(200)),
        (Append, slice(200, 400)),
        (Replace, slice(None)),
    ]:
        source = source.commit(
            {
                table: write_op(frame(spark, table, rows[row_slice]))
                for table, rows in rows_by_table.items()
            }
        )
        outputs = map_concurrently(spark, run_job, job_names)

    for name, output in outputs.items():
        assert output.version == 3
        assert_same_rows(output.read(name), run_sql(awkward_dir, CASES[name][1]))


def test_resume_raises_when_checkpoint_is_missing(spark, awkward_dir, tmp_path):
    job = create_folder_job(spark, awkward_dir, "price_drops")
    store = job.catch_up(str(tmp_path / "store"))
    copy_path = shutil.copytree(
        store.path, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(MissingInputError, match="is gone"):
        job.catch_up(str(copy_path))


def test_watch_job_compacts_store_without_downstream_double_counting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelftrace.sources.store.MAX_FOLDERS", 1)
    raw_dir = tmp_path / "raw"
    source_path = str(tmp_path / "source")
    for start_time in ("2026-04-01T10:00", "2026-04-01T11:00"):
        write_run(raw_dir, start_time, entry(1, seller=7))
        store = watch_job(spark, str(raw_dir)).catch_up(source_path)
        incremental_store = create_store_job(
            spark, source_path, "section_coverage"
        ).catch_up(str(tmp_path / "stepwise"))

    assert {
        len(folders)
        for partitions in store.folders.values()
        for folders in partitions.values()
    } == {1}
    assert collect_sorted_tuples(store.read("price_history"), "id") == [(1,), (2,)]
    backfill_store = create_store_job(spark, source_path, "section_coverage").catch_up(
        str(tmp_path / "at_once")
    )
    assert_same_rows(
        incremental_store.read("section_coverage"),
        backfill_store.read("section_coverage"),
    )
