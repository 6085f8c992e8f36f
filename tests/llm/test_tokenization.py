"""Test the max-plus scan tokenizer against SentencePiece, and check that round trips are lossless."""

from __future__ import annotations

import random
from functools import reduce
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shelftrace.llm.max_plus import encode_texts, product
from shelftrace.llm.tables import piece_model_path
from shelftrace.llm.tokenization import decode, encode
from shelftrace.llm.vocabulary import Vocabulary
from shelftrace.operators.frames import create_local_dataframe
from tests.llm.corpora import documents, to_sorted_tuples, make_edge_case_documents

# Concatenated protobuf messages merge, so appending these sets the model type to unigram or enables whitespace collapsing.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(piece_model_path().removeprefix("file://")).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary.from_model(model)


@pytest.fixture(scope="module")
def hard_texts(model) -> list[str]:
    """Return edge-case texts: concatenated pieces, long single-character runs and characters that need byte fallback."""
    processor = SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    pieces = [
        processor.id_to_piece(piece_id) for piece_id in range(259, len(processor))
    ]
    concatenated_texts = [
        "".join(rng.choices(pieces, k=size)).replace("▁", separator)
        for size in (3, 40, 400) * 8
        for separator in ("", " ")
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("ab", "et ", "-=*", " \n\r", "e🫠漢\x00", "inters")
    ]
    return [
        *concatenated_texts,
        *random_texts,
        *(character * size for character in " a-" for size in (1, 2, 17, 301)),
    ]


def test_bpe_token_ids_match_sentencepiece(model, vocabulary, hard_texts):
    token_ids = encode_texts(vocabulary, [f" {text}".encode() for text in hard_texts])
    assert token_ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(
        hard_texts
    )


def test_unigram_path_scores_match_viterbi_reference(model, hard_texts):
    unigram = Vocabulary.from_model(model + UNIGRAM_MODEL_PROTO)
    scores = {
        unigram.spellings[piece_id].decode(): unigram.scores[piece_id]
        for piece_id in range(259, unigram.unknown)
    }
    texts = [f" {text}" for text in hard_texts if scores.keys() >= set(text)]

    for text, token_ids in zip(
        texts, encode_texts(unigram, [text.encode() for text in texts]).to_pylist()
    ):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -np.inf)
                    for start in range(max(end - 16, 0), end)
                )
            )
        assert unigram.scores[token_ids].sum() == best_scores[-1]
        assert (
            b"".join(unigram.spellings[piece_id] for piece_id in token_ids)
            == text.encode()
        )


def test_max_plus_product_is_associative():
    a, b, c = (
        np.random.default_rng(num_rows)
        .integers(-9, 0, (num_rows, num_rows + 1))
        .astype(float)
        for num_rows in (2, 3, 4)
    )
    assert (reduce(product, (a, b, c)) == product(a, product(b, c))).all()


@pytest.mark.parametrize("chunk_chars", [37, 49_152])
def test_chunking_preserves_token_ids_and_round_trips(
    spark, model, vocabulary, hard_texts, chunk_chars
):
    corpus = [*enumerate(hard_texts), (500, hard_texts[4]), *make_edge_case_documents()]
    encoded_df = encode(documents(spark, corpus), vocabulary, chunk_chars)
    rows = encoded_df.collect()
    processor = SentencePieceProcessor(model_proto=model)

    ids_with_space_marker = {doc_id for doc_id, text in corpus if "▁" in (text or "")}
    expected = [
        (doc_id, processor.encode(text or ""))
        for doc_id, text in corpus
        if doc_id not in ids_with_space_marker
    ]
    assert to_sorted_tuples(
        row[:2] for row in rows if row.doc_id not in ids_with_space_marker
    ) == to_sorted_tuples(expected)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    decoded_rows = decode(
        create_local_dataframe(spark, rows, encoded_df.schema), vocabulary
    ).collect()
    assert to_sorted_tuples(decoded_rows) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in corpus
    )


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, vocabulary):
    token_rows = [
        (1, None),
        (2, []),
        (3, [1, 264, None, 2]),
        (4, [int(vocabulary.byte_ids[0xFF])]),
    ]
    decoded_df = decode(
        create_local_dataframe(
            spark, token_rows, "doc_id bigint, token_ids array<int>"
        ),
        vocabulary,
    )
    assert to_sorted_tuples(decoded_df.collect()) == [
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "�"),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_rejects_lossy_model(model):
    with pytest.raises(ValueError, match="lossless"):
        Vocabulary.from_model(model + REMOVE_EXTRA_WHITESPACE_PROTO)
