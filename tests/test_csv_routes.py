"""Test the commands for CSV-only workflows, and exporting rich product details to CSV. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from shelftrace.schemas import EXPORTS
from shelftrace.sources.store import Store
from tests.run_builders import entry, write_run
from tests.support import read_csv_records
from tests.test_cli import run

pytestmark = pytest.mark.usefixtures("spark")

RECORDS = {
    "products_20260220_100000.csv": ["1,Old,,,3,,2026-02-20 09:00:00", "2,,,,3,,"],
    "products_20260221_100000.csv": ['1,TV 32" é,,,3.0,,2026-02-21T09:00:00'],
    "price_history_20260220_100000.csv": [
        '7,1," a ""b""\n",,10,,,1e1,2026-02-21 00:59:59.999999',
        "8,1,Tie,,n/a,,,,2026-02-20 13:00:00",
        "8,1,Tie,,30,,,2.5,2026-02-20 13:00:00",
        "9,1,Outside,,5,,,,2026-02-20 13:00:00.000001",
        "x,1,Bad id,,5,,,,",
    ],
    "price_history_20260221_100000.csv": [
        "1,1,Renamed,,5,,,,2026-02-20 13:00:00.000001"
    ],
}


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports é+%20"
    folder.mkdir()
    for filename, records in RECORDS.items():
        header = ",".join(EXPORTS[filename.partition("_2026")[0]].names)
        (folder / filename).write_text("\n".join([header, *records]), "utf-8-sig")
    return folder


def fields(folder: Path, *columns: str) -> list[tuple]:
    return sorted(
        tuple(record[column] for column in columns)
        for record in read_csv_records(folder)
    )


def test_load_rich_exports_details_and_backfills_already_loaded_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    store_dir = tmp_path / "store"
    book_details = {
        "authors": [{"name": "An"}, {"name": "Bình"}],
        "specifications": [{"name": "Pages"}],
    }
    write_run(
        raw_dir, "2026-04-01T10:00", entry(1), entry(9, None), entry(2, **book_details)
    )
    run("build", raw_dir, store_dir)
    write_run(raw_dir, "2026-04-02T10:00", entry(3, **book_details))

    for output_dir in (tmp_path / "first", tmp_path / "again"):
        run("load-rich", raw_dir, store_dir, output_dir)
        details = fields(
            next(output_dir.glob("product_details_*")),
            "id",
            "product_id",
            "brand_name",
            "spec_count",
        )
        assert details == [
            ("1", "1", "", "0"),
            ("2", "2", "Book", "1"),
            ("3", "3", "Book", "1"),
        ]
        assert fields(next(output_dir.glob("products_latest_*")), "authors") == [
            ("",),
            ("An, Bình",),
            ("An, Bình",),
        ]
        assert Store.open(spark, str(store_dir)).version == 3
