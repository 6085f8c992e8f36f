"""Tests for loading a directory of raw files into a store. The malformed files are synthetic."""

from __future__ import annotations

import json

import pytest
from shelftrace.jobs import upkeep
from shelftrace.plans import run_documents
from shelftrace.queries.profiling import product_day_lookup
from shelftrace.schemas import CATALOG, HISTORY_TABLES
from shelftrace.sources.run_files import read_run_files
from shelftrace.sources.store import Store
from shelftrace.sources.tables import Catalog, create_store_from_tables
from tests.run_builders import entry, write_run
from tests.support import assert_same_rows, at, frame, collect_sorted_tuples

MONDAY = at("2026-04-06T12:00")
TUESDAY = at("2026-04-07T12:00")


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw [1]"
    write_run(
        raw_dir,
        "2026-04-01T10:00",
        entry(1, 10, seller=7, followers=10),
        entry(1, 11, name="Listed twice"),
    )
    write_run(
        raw_dir,
        "2026-04-02T10:00",
        entry(2, 20, seller=7, followers=20),
        entry(3, None),
        tag="_é +%20",
    )
    return raw_dir


@pytest.fixture
def store_path(tmp_path):
    return str(tmp_path / "store [1]")


def prices(store: Store) -> list[tuple]:
    return collect_sorted_tuples(
        store.read("price_history"), "id", "product_id", "price"
    )


def test_extracts_entries_from_category_exceeding_variant_size_limit(spark, tmp_path):
    entries = [entry(1), 7, {"product_id": "2", "success": False}]
    oversized_category = {
        "category_id": 5,
        "products": entries,
        "notes": ["x" * 10**6] * 140,
    }
    document = {
        "start_time": "2026-04-01T10:00:00",
        "categories": ["no object", oversized_category],
        "all_products": entries,
    }
    (tmp_path / "parallel_crawl_results_large.json").write_text(json.dumps(document))
    files = read_run_files(spark, str(tmp_path))

    expected = [(1, 0, 5, "1", True), (1, 1, 5, None, False), (1, 2, 5, "2", False)]
    assert (
        collect_sorted_tuples(
            run_documents.extract_category_entries(files).drop("file_name")
        )
        == expected
    )
    assert collect_sorted_tuples(
        run_documents.build_run_log_rows(files), "categories_crawled"
    ) == [("[5]",)]


def test_run_log_and_full_details_ingest_each_file_once(spark, raw, store_path):
    def ingest(store: Store) -> Store:
        files = read_run_files(spark, str(raw))
        return upkeep.append_full_details(files, upkeep.append_run_log(files, store))

    store = ingest(Store.open(spark, store_path))
    write_run(raw, "2026-03-13T10:00", entry(4))
    store = ingest(store)

    assert [
        (row_id, ts.day)
        for row_id, ts in collect_sorted_tuples(
            store.read(upkeep.RUN_LOG), "id", "start_time"
        )
    ] == [
        (1, 1),
        (2, 2),
        (3, 13),
    ]
    assert collect_sorted_tuples(store.read(upkeep.FULL_DETAILS), "product_id") == [
        (1,),
        (1,),
        (2,),
        (4,),
    ]


def test_append_observations_continues_id_sequence(spark, store_path):
    df = frame(
        spark,
        "price_history",
        [{"product_id": 2, "price": 5}, {"product_id": 1, "crawl_timestamp": MONDAY}],
    )
    store = Store.open(spark, store_path)
    for _ in range(2):
        store = upkeep.append_observations(
            df, store, "price_history", ["product_id"], TUESDAY
        )
    expected = [(1, 1, MONDAY), (2, 2, TUESDAY), (3, 1, MONDAY), (4, 2, TUESDAY)]
    assert (
        collect_sorted_tuples(
            store.read("price_history"), "id", "product_id", "crawl_timestamp"
        )
        == expected
    )


def test_append_observations_is_idempotent_per_batch_key(spark, store_path):
    df = frame(spark, "price_history", [{"product_id": 2, "price": 5}])
    store = Store.open(spark, store_path)
    for key in ("monday", "monday", "tuesday"):
        store = upkeep.append_observations(
            df, store, "price_history", ["product_id"], batch_key=key
        )
    assert prices(store) == [(1, 2, 5.0), (2, 2, 5.0)]


def test_deduplication_is_idempotent_and_compaction_preserves_rows(
    spark, awkward_dir, store_path
):
    original = create_store_from_tables(spark, awkward_dir, store_path)
    deduplicated, _ = upkeep.deduplicate_histories(Catalog(original.read), original)
    deduplicated_twice, _ = upkeep.deduplicate_histories(
        Catalog(deduplicated.read), deduplicated
    )
    compacted = upkeep.compact(deduplicated_twice)

    for table in HISTORY_TABLES:
        assert deduplicated.read(table).count() < original.read(table).count()
        assert compacted.last_id(table) == original.last_id(table)
        assert compacted.read(table).schema == CATALOG[table]
        assert_same_rows(compacted.read(table), deduplicated.read(table))


def test_reads_single_day_from_deduplicated_history(spark, awkward_dir, store_path):
    original = create_store_from_tables(spark, awkward_dir, store_path)
    deduplicated, _ = upkeep.deduplicate_histories(Catalog(original.read), original)
    prices_df = deduplicated.read("price_history")
    latest_day = prices_df.selectExpr("max(CAST(crawl_timestamp AS date))").first()[0]

    expected_df = prices_df.filter(prices_df.crawl_timestamp.cast("date") == latest_day)
    assert 0 < expected_df.count() < prices_df.count()
    assert_same_rows(deduplicated.read("price_history", days=[latest_day]), expected_df)
