"""End-to-end CLI tests, from raw run files to the training tables."""

from __future__ import annotations

import pytest

from shelftrace.cli import main
from shelftrace.schemas import EXPORTS
from shelftrace.sources.store import Store
from tests.run_builders import entry, write_run
from tests.support import read_csv_records, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    write_run(
        folder,
        "2026-04-01T10:00",
        entry(1, 200, seller=7, followers=1, all_time_quantity_sold=10),
        entry(2),
    )
    write_run(
        folder,
        "2026-04-02T21:00",
        *[entry(1, 150, seller=7, followers=2, all_time_quantity_sold=15)] * 2,
    )
    return folder


def test_refresh_is_idempotent(spark, raw, tmp_path):
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "output"
    for _ in range(2):
        run("refresh", raw, store_dir, output_dir)
        features = {
            record["product_id"]: record
            for record in read_csv_records(output_dir / "features" / "sales_features")
        }
        assert [
            features["1"][name]
            for name in ("quantity_sold_in_period", "price_elasticity")
        ] == ["5", "-2.0"]
        assert [
            len(read_csv_records(output_dir / "cleaned" / f"{export_name}_cleaned"))
            for export_name in EXPORTS
        ] == [2, 1, 4, 4, 4, 3]
        assert len(read_csv_records(output_dir / "cleaned" / "price_series")) == 3
        assert (
            len(
                read_csv_records(
                    max(output_dir.glob("exports/products_latest_snapshot_*"))
                )
            )
            == 2
        )
    assert Store.open(spark, str(store_dir)).version == 1


def test_maintenance_commands(spark, raw, tmp_path, capsys):
    store_dir = tmp_path / "store"
    for command in ("watch", "refresh-sellers", "load-details", "log-runs"):
        run(command, raw, store_dir)
    run("repair", store_dir)
    run("compact", store_dir)

    store = Store.open(spark, str(store_dir))
    assert capsys.readouterr().out.splitlines() == store.unused_folders()
    assert collect_sorted_tuples(store.read("price_history"), "id", "price") == [
        (1, 200.0),
        (2, 100.0),
        (3, 150.0),
    ]
    assert collect_sorted_tuples(store.read("sellers"), "seller_total_follower") == [
        (2,)
    ]
    assert [store.read(table).count() for table in ("full_details", "crawl_logs")] == [
        4,
        2,
    ]


def test_pipeline_steps_run_individually(raw, tmp_path):
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "output"
    run("update", raw, store_dir, "--latest")
    run("export", store_dir, output_dir, "--view", "price_history")
    run("clean", output_dir, output_dir)
    run("series", store_dir, output_dir, "--history", "sales_history", "--keep", "last")
    run("target", store_dir, output_dir)
    run("query", "period_bounds", store_dir, "--output", output_dir)

    output_names = (
        "price_history_cleaned",
        "sales_series",
        "sales_target",
        "period_bounds",
    )
    assert [len(read_csv_records(output_dir / name)) for name in output_names] == [
        2,
        1,
        1,
        1,
    ]


def test_missing_input_logs_error_and_returns_exit_code_1(tmp_path, caplog):
    assert main(["features", str(tmp_path / "nowhere"), str(tmp_path)]) == 1
    assert "there is no store" in caplog.text


def test_builds_store_from_stored_responses(spark, small_dir, tmp_path, capsys):
    raw_dir = tmp_path / "raw"
    store_dir = tmp_path / "store"
    run("assemble", small_dir, raw_dir, "--limit", 5)
    run("validate", raw_dir, tmp_path / "validation")
    run("build", raw_dir, store_dir)

    store = Store.open(spark, str(store_dir))
    assert "unsuccessful" in capsys.readouterr().out
    assert store.read("loaded_files").count() == len(list(raw_dir.iterdir()))
    assert not store.read("products").isEmpty()


def test_monitor_train_and_forecast_on_existing_tables(spark, awkward_dir, tmp_path):
    run("adopt", awkward_dir, tmp_path / "store")
    run("monitor", tmp_path / "store", tmp_path / "alerts", "--keep", "price_drops")
    run("train", tmp_path / "store", tmp_path / "model", "--as-of", "2026-03-31T12:00")
    run("forecast", tmp_path / "store", tmp_path)

    output_tables = {
        "alerts": "price_drops",
        "model": "model",
        "daily": "forecasts",
        "weekly": "predictions",
    }
    for folder, table in output_tables.items():
        assert not Store.open(spark, str(tmp_path / folder)).read(table).isEmpty()
