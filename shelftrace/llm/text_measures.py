"""Text quality features: counts and ratios computed over the full text of each document."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd

from shelftrace.llm.texts import TextBlock

SYMBOLS = "#*$%&|<>"

FEATURES = (
    "words",
    "mean_word_length",
    "words_per_line",
    "symbol_share",
    "capital_share",
    "digit_share",
    "stops_per_word",
    "exclamations_per_word",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeat_word_share",
    "duplicate_line_share",
)


def _count_characters(block: TextBlock, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    return np.array(
        [
            len(text) - len(text.translate(None, characters.encode()))
            for text in block.texts
        ],
        np.int64,
    )


def _count_lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in block.texts
    ]
    return np.array([len(lines) for lines in lines_per_text]), np.array(
        [len(lines) - len(set(lines)) for lines in lines_per_text]
    )


def _per_text_word_codes(block: TextBlock) -> np.ndarray:
    """Encode each distinct (text, word) pair as an integer smaller than the block's word count."""
    return pd.factorize(block.word_owners * len(block.word_codes) + block.word_codes)[0]


def _count_repeated_trigram_words(
    block: TextBlock, word_codes: np.ndarray
) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    starts = block.window_starts(3)
    ngram_codes = word_codes[starts]
    for shift in (1, 2):
        ngram_codes = pd.factorize(
            ngram_codes * len(word_codes) + word_codes[starts + shift]
        )[0]
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    covered = np.zeros(len(word_codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return block.count_words(covered)


def _count_word_chars(block: TextBlock) -> np.ndarray:
    return np.diff(block.offsets) - block.count_bytes(
        ~block.in_word | (block.data & 0xC0 == 0x80)
    )


def base_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Count each text's words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    return {
        "n_words": block.word_counts,
        "word_chars": _count_word_chars(block),
        "n_symbols": _count_characters(block, SYMBOLS),
        "n_dup_lines": _count_lines(block)[1],
        "n_repeat_words": _count_repeated_trigram_words(
            block, _per_text_word_codes(block)
        ),
    }


def feature_matrix(block: TextBlock) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts with no words get all zeros."""
    n_words = np.maximum(block.word_counts, 1)
    n_chars = _count_word_chars(block)
    (n_lines, n_dup_lines), codes, (starts, ends) = (
        _count_lines(block),
        _per_text_word_codes(block),
        block.word_bounds,
    )
    # Codes are assigned in order of first occurrence.
    is_first_occurrence = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    features = {
        "words": block.word_counts,
        "mean_word_length": n_chars / n_words,
        "words_per_line": block.word_counts / np.maximum(n_lines, 1),
        "symbol_share": _count_characters(block, SYMBOLS) / np.maximum(n_chars, 1),
        "capital_share": _count_characters(block, string.ascii_uppercase)
        / np.maximum(n_chars, 1),
        "digit_share": _count_characters(block, string.digits) / np.maximum(n_chars, 1),
        "stops_per_word": _count_characters(block, ".,;:") / n_words,
        "exclamations_per_word": _count_characters(block, "!?") / n_words,
        "short_word_share": block.count_words(ends - starts <= 3) / n_words,
        "distinct_word_share": block.count_words(is_first_occurrence) / n_words,
        "stutter_share": block.count_words(np.diff(codes, prepend=-1) == 0) / n_words,
        "repeat_word_share": _count_repeated_trigram_words(block, codes) / n_words,
        "duplicate_line_share": n_dup_lines / np.maximum(n_lines, 1),
    }
    return np.column_stack([features[name] for name in FEATURES])
