"""Test assembling stored responses into run files for the loader."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelftrace.jobs.assemble import assemble_runs, read_responses
from shelftrace.plans.run_documents import audit_documents
from shelftrace.queries import collection_sql
from shelftrace.sources.categories import read_category_file
from tests.support import at, read_rows, run_sql, collect_sorted_tuples

# Small enough that every test dataset has runs that are split into multiple parts.
ENTRIES_PER_DOCUMENT = 16

SELLER_KEYS = ("id", "name", "store_id", "link", "total_follower")


def read_documents_by_run(folder: Path) -> dict[str, list[dict]]:
    runs = defaultdict(list)
    for path in sorted(folder.glob("[!_]*")):
        assert re.fullmatch(r"parallel_crawl_results_\d{8}_\d{6}.*\.json", path.name)
        document = json.loads(path.read_text(encoding="utf-8"))
        runs[document["run_id"]].append(document)
    return runs


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw(spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("assembled") / "raw é%"
    assemble_runs(
        read_responses(spark, tables),
        str(folder),
        entries_per_document=ENTRIES_PER_DOCUMENT,
    )
    return folder


def test_documents_contain_all_outcomes_in_order_with_unchanged_bodies(tables, raw):
    def index_by_request_key(rows):
        return {(row["run_id"], row["product_id"]): row for row in rows}

    responses = index_by_request_key(read_rows(tables, "product_responses"))
    sellers = index_by_request_key(
        run_sql(tables, collection_sql.ENRICH_SELLERS).to_pylist()
    )
    outcomes_sql = f"FROM ({collection_sql.FETCH_OUTCOMES}) o JOIN categories ON id = category_id SELECT o.*"
    expected = defaultdict(list)
    for outcome in run_sql(
        tables, f"{outcomes_sql} ORDER BY list_order, slot"
    ).to_pylist():
        request_key = outcome["run_id"], outcome["product_id"]
        entry = {
            name: outcome[name]
            for name in ("product_id", "success", "category_id", "category_name")
        }
        if outcome["success"]:
            entry["details"] = json.loads(responses[request_key]["body"])
        if request_key in sellers:
            seller_values = list(sellers[request_key].values())[2:]
            entry["details"]["seller_info_enriched"] = dict(
                zip(SELLER_KEYS, seller_values)
            )
        expected[outcome["run_id"]].append(entry)

    runs = read_documents_by_run(raw)
    assert set(expected) <= set(runs)
    assert any(len(parts) > 1 for parts in runs.values())
    for run_id, parts in runs.items():
        assert [entry for part in parts for entry in part["all_products"]] == expected[
            run_id
        ]
        for part in parts:
            assert len(part["all_products"]) <= ENTRIES_PER_DOCUMENT
            assert [
                entry
                for category in part["categories"]
                for entry in category["products"]
            ] == part["all_products"]


def test_documents_contain_run_and_category_stats(tables, raw):
    runs = read_documents_by_run(raw)
    run_stats = run_sql(tables, collection_sql.RUN_STATS).to_pylist()
    assert set(runs) == {run["run_id"] for run in run_stats}
    for run in run_stats:
        for part in runs[run["run_id"]]:
            assert (at(part["start_time"]), at(part["end_time"])) == (
                run["start_time"],
                run["end_time"],
            )
            assert part["run_stats"].items() <= run.items()
            assert part["overall_speed"] == pytest.approx(run["overall_speed"])

    for stats_row in run_sql(tables, collection_sql.CATEGORY_RUN_STATS).to_pylist():
        categories_by_id = {
            category["category_id"]: category
            for part in runs[stats_row["run_id"]]
            for category in part["categories"]
        }
        assert categories_by_id[stats_row["category_id"]]["stats"] == pytest.approx(
            dict(list(stats_row.items())[3:])
        )


def test_rerun_after_partial_write_produces_identical_files(
    spark, tables, raw, tmp_path
):
    first_file = min(raw.iterdir())
    (tmp_path / first_file.name).write_bytes(first_file.read_bytes())
    assemble_runs(
        read_responses(spark, tables),
        str(tmp_path),
        entries_per_document=ENTRIES_PER_DOCUMENT,
    )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        path.name: path.read_bytes() for path in raw.iterdir()
    }


def test_rerun_with_earlier_start_and_fewer_parts_does_not_duplicate_runs(
    spark, awkward_dir, tmp_path
):
    def read_entries_by_run() -> dict[str, list[list]]:
        return {
            run_id: [part["all_products"] for part in parts]
            for run_id, parts in read_documents_by_run(tmp_path).items()
        }

    responses = read_responses(spark, awkward_dir)
    assemble_runs(responses, str(tmp_path), entries_per_document=ENTRIES_PER_DOCUMENT)
    original_entries = read_entries_by_run()
    first_part_paths = set(tmp_path.glob("*_000000.json"))
    earlier_pages = responses.listing_pages.withColumn(
        "fetched_at", F.col("fetched_at") - timedelta(hours=1)
    )
    assemble_runs(replace(responses, listing_pages=earlier_pages), str(tmp_path))

    assert set(tmp_path.glob("[!_]*")) == first_part_paths
    assert (
        read_entries_by_run()
        == {run_id: [sum(parts, [])] for run_id, parts in original_entries.items()}
        != original_entries
    )


def test_reads_categories_from_json_file(spark, tmp_path):
    path = tmp_path / "categories.json"
    categories = [
        {"id": 9, "name": "Đồ chơi", "url": "toys"},
        {"id": 2, "name": "Books"},
        {"id": 9},
        {"name": "No id"},
    ]
    path.write_text(json.dumps({"categories": categories}, indent=2))
    assert collect_sorted_tuples(read_category_file(spark, str(path))) == [
        (2, "Books", None, 2),
        (9, "Đồ chơi", "toys", 1),
    ]


def test_unreadable_category_file_produces_empty_documents(
    spark, awkward_dir, tmp_path, caplog
):
    runs = assemble_runs(
        read_responses(spark, awkward_dir, str(tmp_path / "missing.json")),
        str(tmp_path),
    )
    assert "counts as empty" in caplog.text
    assert set(collect_sorted_tuples(runs, "total_categories", "total_products")) == {
        (0, 0)
    }
    written_entries = [
        [part["all_products"] for part in parts]
        for parts in read_documents_by_run(tmp_path).values()
    ]
    assert written_entries == [[[]]] * runs.count()
