"""Fuzz tests comparing CSV and JSON handling with Python's parsers. All inputs are random, and most are malformed."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F
from shelftrace.functions.json_values import parse_json
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.plans.run_documents import build_manifest
from shelftrace.sources.csv_files import read_csv, split_records, write_csv
from shelftrace.sources.csv_records import read_raw_records
from tests.support import (
    at,
    read_csv_records,
    frame,
    session_settings,
    collect_sorted_tuples,
)

CHARACTERS = [
    *"\"\",,''\\\\\n\r\t  #a1é☕😀{}[]:\xa0\u2028\0",
    "\r\n",
    "None",
    "\\x",
    "\\U0001f600",
]
FIELDS = ["no", "first", "second"]
SCHEMA = "no int, first string, second string"
NUM_CASES = 2_000


@pytest.fixture
def dice():
    return random.Random(11)


def random_text(dice: random.Random) -> str:
    return "".join(dice.choices(CHARACTERS, k=dice.randrange(7)))


@pytest.fixture
def records(dice):
    return [
        (i, random_text(dice) or None, random_text(dice) or None)
        for i in range(NUM_CASES)
    ]


def as_csv(record: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(record)
    return buffer.getvalue().removesuffix("\r\n")


def test_written_csv_round_trips_in_python_and_spark(spark, records, tmp_path):
    csv_file = write_csv(
        create_local_dataframe(spark, records, SCHEMA),
        str(tmp_path),
        "texts",
        byte_order_mark=True,
    )
    actual = [
        (int(row["no"]), row["first"] or None, row["second"] or None)
        for row in read_csv_records(csv_file.path)
    ]
    assert actual == records
    assert collect_sorted_tuples(read_csv(spark, csv_file.path, SCHEMA)) == records


def test_split_records_parses_python_csv_output(spark, records):
    parsed_df = split_records(
        create_local_dataframe(spark, zip(map(as_csv, records)), "record_text string"),
        FIELDS,
    ).filter("fits")
    assert (
        collect_sorted_tuples(
            parsed_df.withColumn("no", F.col("no").cast("int")), *FIELDS
        )
        == records
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "block_bytes", ["1m", "2k"], ids=["in one task", "in many blocks"]
)
def test_read_raw_records_parses_python_csv_and_isolates_malformed_quotes(
    spark, records, tmp_path, line_end, block_bytes
):
    records.insert(500, (-1, 'longer than a "block"\n' * 400, "and\nanother"))
    plain_lines = ["3,plain,x"] * 900
    quoted_line = '4,"two\nlines","a, b"'
    bad_file_lines = [
        '1,TV 32" shop,x',
        *plain_lines,
        '1,5" and 7",x"',
        quoted_line,
        '2,"never closed,x',
        *plain_lines,
        quoted_line,
        '2,x,"nor this',
        *plain_lines,
    ]
    lines_by_file = {"good.csv": list(map(as_csv, records)), "bad.csv": bad_file_lines}
    for name, lines in lines_by_file.items():
        content = "".join(line + line_end for line in [as_csv(FIELDS), *lines])
        (tmp_path / name).write_text(content, "utf-8-sig", newline="")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        raw_df = read_raw_records(spark, [str(tmp_path)]).filter("record_no > 0")
    rows = split_records(raw_df, FIELDS).orderBy("record_no").collect()
    assert {
        name: [row.record_text for row in rows if row.file_name.endswith(name)]
        for name in lines_by_file
    } == lines_by_file
    assert [
        (int(row.no), row.first, row.second)
        for row in rows
        if row.file_name.endswith("good.csv")
    ] == records


def damaged(dice: random.Random, text: str) -> str:
    """Return the text with a random substring deleted or replaced, or unchanged."""
    start = dice.randrange(len(text) + 1)
    end = dice.choice([start, start, start + 1, start + dice.randrange(12), len(text)])
    return (
        text[:start]
        + dice.choice(["", "", "", "null", *"\"',:[]{}\\ 0-.e\n"])
        + text[end:]
    )


def parse_json_or_default(text: str, default: object) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return default


def test_parse_json_matches_python_parser(spark, dice):
    values = (
        [{"a": random_text(dice), "b": [1, -2.5, None]}] for _ in range(NUM_CASES)
    )
    texts = [damaged(dice, json.dumps(value, ensure_ascii=False)) for value in values]
    parsed_df = create_local_dataframe(spark, zip(texts), "text string").select(
        F.to_json(parse_json(F.col("text")))
    )
    actual = [
        json.loads(text) if text else "invalid" for (text,) in parsed_df.collect()
    ]
    assert actual == [parse_json_or_default(text, "invalid") for text in texts]


def test_manifest_entry_counts_match_python_parser(spark, dice):
    def count_entries(text: str) -> int | None:
        document = parse_json_or_default(text, None)
        entries = (
            document.get("all_products", []) if isinstance(document, dict) else None
        )
        return len(entries) if isinstance(entries, list) else None

    valid_json = json.dumps(
        {
            "start_time": {"x": [1]},
            "stats": [{"a": "b"}],
            "all_products": [{"c": [True]}, 2],
            "z": 0.5,
        }
    )
    texts = [
        damaged(dice, damaged(dice, valid_json) if i % 3 == 0 else valid_json)
        for i in range(NUM_CASES)
    ]
    files = (
        {
            "file_name": f"parallel_crawl_results_{i:04}.json",
            "modified_at": at("2026-04-01"),
            "file_text": text,
        }
        for i, text in enumerate(texts)
    )
    counts = collect_sorted_tuples(
        build_manifest(frame(spark, "run_files", files)), "load_rank", "entry_count"
    )
    assert [(text, count) for text, (_, count) in zip(texts, counts)] == [
        (text, count_entries(text)) for text in texts
    ]
