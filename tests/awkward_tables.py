"""Generate small versions of all tables with many ties, nulls, boundary timestamps and malformed strings.

All data is synthetic, including the malformed JSON and CSV. Each history table is skewed: one product has a third of
the rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Callable
from datetime import timedelta

from shelftrace.schemas import EXPORTS, LONG, OBSERVATION_COLUMNS, TIME
from tests.support import at

ABSENT = object()

TEXTS = [
    "NA",
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "Cà phê",
    "Cà ☕",
    "#1",
]
TIMES_OF_DAY = [
    *(
        "00:00:00",
        "00:59:59.999999",
        "01:00:00",
        "01:00:00.000001",
        "02:30:00",
        "10:00:00",
        "11:15:00.5",
    ),
    *(
        "13:00:00",
        "13:00:00.000001",
        "15:30:00",
        "17:30:00",
        "20:29:59.999999",
        "20:30:00",
    ),
]
NUMERIC_STRINGS = [
    "12",
    "12.5",
    ".5",
    "5.",
    "+8",
    "-1e3",
    " 7 ",
    "",
    " ",
    "nan",
    "12d",
    "0x1F",
    "1,250",
    "1e999",
]
BRANDS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"Acme"',
        "[]",
        "{}",
        "see label",
        '{"name": "Acme"',
        '{"name": "Acme"} and more',
    ),
    *(
        '{"name": "Acme"}',
        '{"name": "acme "}',
        '{"name": null}',
        '{"name": 5}',
        '{"name": " "}',
        '{"id": 1}',
    ),
    '{"name": "Book", "authors": [{"name": "An"}, {"id": 2}, {"name": "Bình"}]}',
    '{"name": "Book", "authors": [{"name": " "}]}',
    '{"name": "Book", "authors": [{"id": 1}]}',
    '{"name": "Book", "authors": ["An"]}',
    '{"name": "Book", "authors": {"name": "An"}}',
    '{"name": "Book", "authors": []}',
    "{'name': 'None True', 'slug': None}",
    """{'name': "O'Neil", 'slug': 'a "b" c', 'own': False}""",
    r"{'name': 'It\'s', 'authors': [{'name': 'An'}]}",
]
BADGES = [
    *(
        None,
        "",
        "[]",
        "3",
        '{"code": "a", "name": "A"}',
        '[{"code": "a"}',
        '[{"code": "a"}][]',
    ),
    '[{"code": "a"}, {"code": "b"}, {"code": "a"}]',
    '[{"name": "X"}, {"code": "B ", "name": "Y"}]',
    '[{"code": "a"}, 1, null, {"code": null}, {"code": 2, "name": 3}, {"code": ""}]',
    "[{'code': 'c', 'shown': True}]",
]

PRODUCT_IDS = [-5, *range(1, 25)]
SKEWED_PRODUCT_ID = 3


def _drop_absent_fields(**fields: object) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        days = [1, 2, 3, 5, 6, 7, 8, 9, 12]
        self.runs = [
            at(f"2026-03-{day:02}T{time_of_day}")
            for day in days
            for time_of_day in self.random.sample(TIMES_OF_DAY, 5)
        ]

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random.random() < 0.85 else self.pick(*edge_cases)

    def products(self) -> list[dict]:
        creation_times = [
            None,
            at("2026-03-01T12:00"),
            at("2026-03-30T12:00:00.000001"),
            at("2026-03-31T12:00:00.000001"),
        ]
        return [
            {
                "id": product_id,
                "name": self.pick(*TEXTS),
                "short_description": self.pick(None, *TEXTS),
                "category_id": self.pick(None, 1, 2),
                "category_name": self.pick(None, *TEXTS),
                "created_at": self.pick(*creation_times),
            }
            for product_id in [*PRODUCT_IDS[:-3], 90, 91]
        ]

    def sellers(self) -> list[dict]:
        return [
            {
                "seller_id": seller_id,
                "seller_name": self.pick(None, *TEXTS),
                "seller_total_follower": self.pick(None, 0, 7),
            }
            for seller_id in range(8)
        ]

    def history(self, **choices: list) -> list[dict]:
        rows = []
        for _ in range(500):
            product_id = self.pick(
                SKEWED_PRODUCT_ID, self.pick(*PRODUCT_IDS), self.pick(*PRODUCT_IDS)
            )
            timestamp = self.mostly(self.pick(*self.runs), None, max(self.runs))
            values = {name: self.pick(*options) for name, options in choices.items()}
            if values.get("seller_id"):
                values["seller_id"] += abs(product_id) // 4 * 3
            if (product_id, timestamp) != (SKEWED_PRODUCT_ID, max(self.runs)):
                rows.append(
                    {"product_id": product_id, "crawl_timestamp": timestamp, **values}
                )
        rows_with_duplicates = [*rows, *rows[100:200]]
        return [
            {"id": 3 * position, **row}
            for position, row in enumerate(rows_with_duplicates, start=1)
        ]

    def seller(self, **extra_fields: object) -> object:
        seller_id = self.mostly(self.random.randrange(12), None, "3", ABSENT)
        fields = _drop_absent_fields(
            id=seller_id,
            name=self.pick(ABSENT, 4, *TEXTS),
            link=self.pick("x", None),
            **extra_fields,
        )
        return self.mostly(fields, ABSENT, {}, None, "none")

    def details(self) -> dict:
        values = [
            ABSENT,
            None,
            "",
            [],
            {},
            0,
            "plain",
            {"name": ""},
            {"name": "Acme"},
            [{"name": "An", "code": None}],
        ]
        return _drop_absent_fields(
            id=self.mostly(
                self.random.randrange(20, 30), None, "21", 21.5, True, ABSENT
            ),
            name=self.mostly(self.pick(*TEXTS), None, 5),
            short_description=self.pick(ABSENT, 1, *TEXTS),
            price=self.mostly(self.pick(0, 100, 4.35, 1e21), None, "100"),
            original_price=self.pick(ABSENT, 120, "120", False),
            discount_rate=self.pick(ABSENT, 10, 10.5, None),
            quantity_sold=self.mostly(
                self.pick({"value": 3}, {}, ABSENT),
                None,
                3,
                {"value": None},
                {"value": "3"},
            ),
            all_time_quantity_sold=self.pick(ABSENT, None, 40, 55, "40"),
            rating_average=self.pick(ABSENT, 4, 4.5),
            review_count=self.pick(None, 2, 9),
            **{
                name: self.pick(*values)
                for name in ("brand", "authors", "badges", "badges_v3")
            },
            **{name: self.pick(*values) for name in ("categories", "specifications")},
            current_seller=self.seller(store_id=self.pick(ABSENT, 5, "5")),
        )

    def entry(self) -> object:
        enriched = _drop_absent_fields(
            seller_info_enriched=self.seller(
                total_follower=self.pick(ABSENT, None, 12, "12")
            )
        )
        entry = _drop_absent_fields(
            product_id=self.mostly(
                str(self.random.randrange(20, 30)), None, 21, ABSENT
            ),
            success=self.mostly(True, False, "true", 1, ABSENT),
            category_id=self.pick(1, "1", ABSENT),
            category_name=self.pick(None, *TEXTS),
            details=self.mostly({**self.details(), **enriched}, None, [], ABSENT),
        )
        return self.mostly(entry, entry, None, "entry")

    def run_files(self) -> list[dict]:
        def generate_run_json() -> str:
            entries = [self.entry() for _ in range(40)]
            success_count = sum(
                isinstance(entry, dict) and entry.get("success") is True
                for entry in entries
            )
            categories = [
                {"category_id": 7, "products": entries[:9]},
                None,
                {"category_id": "8"},
                {"products": entries[9:]},
            ]
            fields = _drop_absent_fields(
                start_time=self.pick(
                    "2026-03-08T02:30:00",
                    "2026-04-01T10:00:00.25",
                    "2026-02-30T10:00:00",
                    ABSENT,
                ),
                end_time=self.pick("2026-04-01T10:05:00", "2026-04-01T10:05:00Z", None),
                stats=self.pick(
                    {
                        "total_products": 40,
                        "successful_products": success_count,
                        "failed_products": 2,
                    },
                    {},
                    1,
                ),
                categories=self.pick(categories, categories[::-1], ABSENT, {}),
                all_products=entries,
            )
            return json.dumps(
                fields, indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
            )

        texts = [
            "",
            "[]",
            "{}",
            '{"all_products": null}',
            '{"all_products": {}}',
            generate_run_json()[:-1],
            generate_run_json() + "{}",
        ]
        texts += [generate_run_json() for _ in range(9)]
        timestamps = [
            "20260401_100500",
            "20260308_023000",
            "20261301_100000",
            "20260401_100560",
            "manual",
        ]
        files = [
            {
                "file_name": f"parallel_crawl_results_{self.pick(*timestamps)}_{self.pick('a', 'B', 'é +')}{index}.json",
                "modified_at": at("2026-04-01T10:00")
                + timedelta(minutes=self.random.randrange(4)),
                "file_text": text,
            }
            for index, text in enumerate(texts)
        ]
        extra_file_names = [
            "parallel_crawl_results_20260402_100000.json",
            "parallel_crawl_results_1.JSON",
            "results.json",
        ]
        return [
            *files,
            *({**files[-1], "file_name": name} for name in extra_file_names),
        ]

    def responses(self, requests: list[dict], body: Callable[..., dict]) -> list[dict]:
        rows = []
        for run_id in ("run/1", "run 2", "run 3"):
            for request in requests:
                text = json.dumps(body(**request))
                response = {
                    "run_id": run_id,
                    "status": self.mostly(200, 200, 200, 429, 500, None),
                    "body": self.mostly(
                        text, f" {text}\n", text[:-1], f"{text}x", "{}", "[]", None
                    ),
                    "fetched_at": at("2026-03-08T01:50")
                    + timedelta(seconds=self.random.uniform(0, 5000)),
                }
                rows += [{**request, **response}] * self.mostly(1, 0, 2, 3)
        return [*rows, {**rows[0], "run_id": f"only {', '.join(requests[0])}"}]

    def listing(self, category_id: int, page: int) -> dict:
        malformed_entries = ({"id": "21"}, {"id": None}, {}, 5)
        entries = [
            self.mostly({"id": self.random.randrange(20, 40)}, *malformed_entries)
            for _ in range(110)
        ]
        paging = self.mostly(
            {"current_page": page, "last_page": 4},
            ABSENT,
            {"last_page": 9},
            {"last_page": "9"},
        )
        return _drop_absent_fields(
            data=self.mostly(
                entries if category_id == 1 else entries[:3], entries, [], {}
            ),
            paging=paging,
        )

    def followers(self, seller_id: int) -> dict:
        following = self.pick(
            *({"total_follower": count} for count in (seller_id, None, "1")), {}, None
        )
        return self.mostly(
            {"data": {"following": following}},
            {"data": {}},
            {"data": None},
            {"data": []},
        )

    def export_field(self, export_type: str, column: str) -> str:
        data_type = EXPORTS[export_type][column].dataType
        if column in ("brand", "badges"):
            return self.pick(*(BRANDS if column == "brand" else BADGES)) or ""
        if data_type == TIME:
            valid_value = self.pick(
                "2026-03-08T02:30:00",
                "2026-02-20 10:00:00.000001",
                "2026-02-21T10:00:00.5",
                "",
            )
            return self.mostly(
                valid_value,
                "2026-02-20",
                "2026-02-30 10:00:00",
                "2026-02-20T10:00:00Z",
                "####",
            )
        if (
            column in OBSERVATION_COLUMNS.get(export_type, ())
            and export_type != "product_details"
        ):
            return self.pick(*NUMERIC_STRINGS)
        if data_type == LONG:
            return self.mostly(
                self.pick("12", "12.0", "-3", "9007199254740993"),
                "",
                "12.5",
                "#REF!",
                "9" * 20,
            )
        return self.pick(" ", *TEXTS)

    def export_records(self) -> list[dict]:
        rows = []
        for export_type, schema in EXPORTS.items():
            for store in ("a", "b"):
                records = [
                    schema.names,
                    *(
                        [
                            self.export_field(export_type, column)
                            for column in schema.names
                        ]
                        for _ in range(80)
                    ),
                ]
                for record_no, fields in enumerate(records):
                    buffer = io.StringIO()
                    csv.writer(buffer).writerow(
                        self.mostly(fields, fields[:-1], [*fields, ""])
                        if record_no
                        else fields
                    )
                    file_name = f"{export_type}_20260222_080000_{store}.csv"
                    rows.append(
                        {
                            "file_name": file_name,
                            "record_no": record_no,
                            "record_text": buffer.getvalue()[:-2],
                        }
                    )
        return [
            *rows,
            {**rows[1], "file_name": "products_latest_snapshot_20260222_080000.csv"},
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the generated rows of every table, keyed by table name."""
    generator = _TableGenerator(seed)
    listing_requests = [
        {"category_id": category_id, "page": page}
        for category_id in (1, 2, 3, 9)
        for page in range(6)
    ]
    product_requests = [{"product_id": str(product_id)} for product_id in range(15, 38)]
    return {
        "products": generator.products(),
        "sellers": generator.sellers(),
        "price_history": generator.history(
            price=[0.0, 0.1, 90.0, 100.0, 100.0, 100.0, 300.0, 1000.0],
            original_price=[None, 120.0],
            discount_rate=[None, -5, 0, 10, 25],
        ),
        "sales_history": generator.history(
            quantity_sold=[0, 1], all_time_quantity_sold=[None, 0, 8, 16, 17, 40]
        ),
        "rating_history": generator.history(
            rating_average=[None, 0.0, 4.4, 4.5], review_count=[None, 1, 25]
        ),
        "product_details": generator.history(
            brand=BRANDS,
            specifications=BADGES,
            badges=BADGES,
            seller_id=[None, 0, 1, 2],
        ),
        "run_files": generator.run_files(),
        "categories": [
            {"id": category_id, "name": TEXTS[category_id], "list_order": -category_id}
            for category_id in (1, 2, 3, 4)
        ],
        "listing_pages": generator.responses(listing_requests, generator.listing),
        "product_responses": generator.responses(
            product_requests, lambda **_: generator.details()
        ),
        "follower_responses": generator.responses(
            [{"seller_id": seller_id} for seller_id in range(12)], generator.followers
        ),
        "export_records": generator.export_records(),
    }
