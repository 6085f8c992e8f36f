"""Test spaced-seed decontamination against a brute-force search of every alignment."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
import regex

from shelftrace.llm.decontamination import (
    SeedScheme,
    drop_contaminated,
    flag_contamination,
)
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK = [
    *enumerate(
        [
            generate_text("item", 13),
            generate_text("long item", 40),
            generate_text("short", 9),
            generate_text("tiny", 8),
            None,
            "",
        ]
    ),
    (6, generate_text("few words", 40, vocabulary=3)),
    (7, generate_text("long item", 40)),
]


def tokenize_text(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def overlaps(text: str | None, item: str | None) -> bool:
    item_tokens = tokenize_text(item)
    item_positions = defaultdict(list)
    diagonals = defaultdict(list)
    for item_pos, token in enumerate(item_tokens):
        item_positions[token].append(item_pos)
    for text_pos, token in enumerate(tokenize_text(text)):
        for item_pos in item_positions.get(token, ()):
            diagonals[text_pos - item_pos].append(text_pos)
    min_matches = min(len(item_tokens), 11)
    return bool(item_tokens) and any(
        end - start < 13
        for matches in diagonals.values()
        for start, end in zip(matches, matches[min_matches - 1 :])
    )


def replace_words(text: str, positions: tuple[int, ...]) -> str:
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    replacements = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    edited_texts = [
        f"{generate_text(n, n % 3)} {replace_words(generate_text('item', 13), positions)} {generate_text(n, n % 2)}"
        for n, positions in enumerate(replacements)
    ]
    reformatted_text = generate_text("long item", 40).upper().replace(" ", ",\n— ")
    short_texts = [
        generate_text("short", 9),
        replace_words(generate_text("short", 9), (8,)),
        generate_text("tiny", 8),
        generate_text("long item", 10),
    ]
    small_vocab_texts = [generate_text(n, 60, vocabulary=3) for n in range(60)]
    trailing_match_text = (
        f"{generate_text('filler', 50_000)} {generate_text('item', 13)}"
    )
    return [
        *enumerate(
            [
                *edited_texts,
                reformatted_text,
                *short_texts,
                *small_vocab_texts,
                trailing_match_text,
            ]
        ),
        (None, reformatted_text),
        (9051, reformatted_text),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_dataframe(spark, BENCHMARK * 2, "item_id bigint, text string")


def test_flags_match_brute_force_alignment(spark, corpus, benchmark):
    first_match_ids = [
        next((item_id for item_id, item in BENCHMARK if overlaps(text, item)), None)
        for _, text in corpus
    ]
    flagged_df = flag_contamination(documents(spark, corpus), benchmark).select(
        "doc_id", "contaminated", "benchmark_item"
    )

    assert {0, 1, 2, 3, 6, None} == set(first_match_ids)
    expected = [
        (doc_id, item_id is not None, item_id)
        for (doc_id, _), item_id in zip(corpus, first_match_ids)
    ]
    assert to_sorted_tuples(flagged_df.collect()) == to_sorted_tuples(expected)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(
    spark, corpus, benchmark
):
    clean_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in corpus
        if not any(overlaps(row[1], item) for _, item in BENCHMARK)
    ]
    assert to_sorted_tuples(
        drop_contaminated(documents(spark, corpus), benchmark).collect()
    ) == to_sorted_tuples(clean_rows)


def find_benchmark_matches(
    spark, texts: list[str], items: list[str]
) -> list[int | None]:
    benchmark_df = create_local_dataframe(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    flagged_df = flag_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df
    )
    return [row.benchmark_item for row in sorted(flagged_df.collect())]


def test_short_items_require_all_tokens_to_match(spark):
    items = [
        " ".join(f"item{length}word{n}" for n in range(length))
        for length in range(1, 11)
    ]
    embedded_texts = [
        f"{generate_text('before', 20)} {item.upper()}, {generate_text('after', 20)}"
        for item in items
    ]
    edited_texts = [replace_words(item, (n // 2,)) for n, item in enumerate(items)]

    matches = find_benchmark_matches(
        spark, [*items, *embedded_texts, *edited_texts, "?!"], [*items, "?!"]
    )
    assert matches == [*range(10), *range(10), *[None] * 11]


def test_scripts_without_spaces_are_tokenized_by_character(spark):
    # The benchmark items and documents are synthetic.
    items = [
        "小明有三个苹果他吃了一个还剩下几个苹果",
        "แมวสีดำนอนอยู่บนหลังคาบ้านของฉัน",
        "コーヒー",
    ]
    expected = {
        f"请回答{items[0]}并说明理由": 0,
        "请回答小明有五个苹果他吃了两个还剩下几个苹果呢": 0,
        "小明有三个朋友他们今天都去了学校": None,
        f"เมื่อวาน{items[1]}ทั้งวัน": 1,
        "朝にコーヒー2杯を飲む": 2,
        "朝にコピーを取る": None,
    }
    assert find_benchmark_matches(spark, list(expected), items) == list(
        expected.values()
    )


def test_empty_tables(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        not flag_contamination(
            documents(spark, [(1, generate_text("item", 13))]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        SeedScheme(masks=("111111",))
