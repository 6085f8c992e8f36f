"""Test word hashes and n-gram features against a Python reference, and check their overhead. All text is synthetic."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from shelftrace.llm.quality_rules import BUCKET_BITS, ngram_features
from shelftrace.llm.texts import TextBlock, combine_hashes
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

BLOCKS = {
    "odd": [
        *EDGE_CASE_TEXTS,
        "a",
        "ab",
        "a b a b a",
        "end\x00",
        generate_text(1, 300, vocabulary=20),
        None,
    ],
    "no words": [None, " "],
    "one null": [None],
    "copies": ["aaa", "aaa", "aaa"],
}


def make_text_block(texts: list[str | None]) -> TextBlock:
    return TextBlock([(text or "").encode() for text in texts])


@pytest.mark.parametrize("name", BLOCKS)
def test_word_hashes_match_xxh3_of_word_bytes(name):
    block = make_text_block(BLOCKS[name])
    assert block.word_hashes.tolist() == [
        xxh3_64_intdigest(word) for text in block.texts for word in text.split()
    ]


def test_word_hashing_does_not_convert_arrow_dictionary_to_pylist():
    block = make_text_block(["to be or not to be"])
    block._dictionary = Mock(wraps=block._dictionary)

    assert len(set(block.word_hashes)) == 4
    block._dictionary.dictionary.to_pylist.assert_not_called()


def reference_features(text: bytes) -> list[tuple[int, float]]:
    line = text + b"\n"
    word_hashes = np.array(
        [xxh3_64_intdigest(word) for word in text.split()], np.uint64
    )
    trigram_hashes = (
        int.from_bytes(line[start : start + 3]) * 0x9E3779B1 % 2**32
        for start in range(len(line) - 2)
    )
    counts = Counter(
        trigram_hash >> 32 - BUCKET_BITS for trigram_hash in trigram_hashes
    )
    counts.update(
        int(ngram_hash) >> 64 - BUCKET_BITS
        for ngram_hash in (
            *word_hashes,
            *combine_hashes(word_hashes[:-1], word_hashes[1:]),
        )
    )
    return [
        (bucket, math.sqrt(count / counts.total()))
        for bucket, count in sorted(counts.items())
    ]


@pytest.mark.parametrize("name", BLOCKS)
def test_ngram_features_match_per_text_reference(name):
    block = make_text_block(BLOCKS[name])
    expected = [
        (text_index, *feature)
        for text_index, text in enumerate(block.texts)
        for feature in reference_features(text)
    ]
    assert list(zip(*ngram_features(block))) == expected


def test_ngram_features_peak_memory_per_byte_is_bounded():
    block = make_text_block(
        [generate_text(seed, 1_000, vocabulary=20) for seed in range(100)]
    )
    ngram_features(block)
    tracemalloc.start()
    try:
        ngram_features(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 36 * len(block.data)
