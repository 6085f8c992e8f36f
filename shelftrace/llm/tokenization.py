"""SentencePiece encoding and decoding, with oversized documents distributed across tasks by a max-plus parallel scan.

An oversized document is split into chunks at fixed offsets, ignoring token boundaries. Tasks compute a transfer matrix
per chunk, each document's matrices are combined to select the piece at each chunk boundary, and tasks then encode the
chunks independently (see ``max_plus``). Only the small matrices are grouped by document until the ids are concatenated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.llm.frames import Columns, configure_for_texts, map_batches, materialize
from shelftrace.llm.max_plus import (
    TransferMatrix,
    best_overhangs,
    code_points,
    encode_texts,
    product,
    compute_segment_transfers,
)
from shelftrace.llm.texts import (
    BLOCK_BYTES,
    sizes_to_offsets,
    slices_by_weight,
    to_utf8_bytes,
)
from shelftrace.llm.vocabulary import Vocabulary
from shelftrace.operators.joins import join_lookup
from shelftrace.sources.filesystem import Location

# Documents with at least twice this many characters are treated as oversized and split into chunks.
CHUNK_CHARS = 49_152

_WORD_END_RE = re.compile(r"[^ ](?= )")
_LAST_WORD_END_RE = re.compile(r".*[^ ](?= )", re.DOTALL)


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load the vocabulary from a ``.model`` file on any file system accessible to Spark."""
    model_file = Location(spark, path)
    return Vocabulary.from_model(model_file.first_bytes(model_file.usage()[0]))


def _encode_unchunked(
    batch: pa.RecordBatch, shared: Broadcast[Vocabulary]
) -> Iterator[Columns]:
    vocabulary = shared.value
    texts = to_utf8_bytes(batch["text"])
    for row_slice in slices_by_weight(
        np.array([len(text) for text in texts]), BLOCK_BYTES
    ):
        token_ids = encode_texts(
            vocabulary,
            [text and vocabulary.prefix.encode() + text for text in texts[row_slice]],
        )
        round_trip = [
            decoded == text
            for decoded, text in zip(vocabulary.decode(token_ids), texts[row_slice])
        ]
        yield {
            "doc_id": batch["doc_id"][row_slice],
            "token_ids": token_ids,
            "round_trip": round_trip,
        }


def _split_into_chunks(
    batch: pa.RecordBatch, shared: Broadcast[Vocabulary], chunk_chars: int
) -> Iterator[Columns]:
    """Split texts into chunks ``text[start:end]``, with enough overlap on each side for any boundary-crossing piece."""
    for digest, full_text in zip(batch["digest"].to_pylist(), batch["text"]):
        text = shared.value.prefix + full_text.as_py()
        starts = np.arange(len(text) // chunk_chars) * chunk_chars
        ends, padded_starts = np.append(starts[1:], len(text)), np.maximum(
            starts - shared.value.reach, 0
        )
        yield {
            "digest": [digest] * len(starts),
            "chunk": np.arange(len(starts)),
            "text": [
                text[padded_start : end + shared.value.reach]
                for padded_start, end in zip(padded_starts, ends)
            ],
            "start": starts - padded_starts,
            "end": ends - padded_starts,
        }


def _strip_inner_words(
    text: str, start: int, end: int, margin: int
) -> tuple[str, int, int]:
    """Drop a chunk's interior words. They score the same on every path, so they only add a constant to the matrix."""
    inner_bounds = start + margin, end - margin
    first_match = _WORD_END_RE.search(text, *inner_bounds)
    last_match = _LAST_WORD_END_RE.match(text, *inner_bounds)
    if first_match is None:
        return text, start, end
    return (
        text[: first_match.end()] + text[last_match.end() :],
        start,
        end - (last_match.end() - first_match.end()),
    )


def _compute_chunk_matrices(
    batch: pa.RecordBatch, shared: Broadcast[Vocabulary]
) -> Iterator[Columns]:
    chunks = zip(*(batch[name].to_pylist() for name in ("text", "start", "end")))
    texts, starts, ends = zip(
        *(_strip_inner_words(*chunk, shared.value.reach) for chunk in chunks)
    )
    offsets = sizes_to_offsets([len(text) for text in texts])
    segments = np.column_stack((starts, ends)) + offsets[:-1, None]
    bounds = np.column_stack((offsets[:-1], offsets[1:]))
    matrices, overhangs = [], []
    for _, transfers in compute_segment_transfers(
        shared.value, code_points("".join(texts)), segments, bounds
    ):
        matrices.append(
            reduce(product, (transfer.matrix for transfer in transfers)).ravel()
        )
        overhangs.append(transfers[-1].overhangs.tolist())
    yield {
        "digest": batch["digest"],
        "chunk": batch["chunk"],
        "matrix": matrices,
        "overhangs": overhangs,
    }


def _scan(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compute the character shifts that align each chunk's boundaries with piece boundaries on the best path."""
    for digest, chunks in zip(batch["digest"].to_pylist(), batch["chunks"]):
        transfers = [
            TransferMatrix(
                matrix.values.to_numpy().reshape(-1, len(overhangs)),
                overhangs.values.to_numpy(),
            )
            for matrix, overhangs in zip(
                chunks.values.field("matrix"), chunks.values.field("overhangs")
            )
        ]
        shifts = best_overhangs(transfers)
        yield {
            "digest": [digest] * len(shifts),
            "chunk": np.arange(len(shifts)),
            "start_move": np.append(0, shifts[:-1]),
            "end_move": shifts,
        }


def _encode_chunks(
    batch: pa.RecordBatch, shared: Broadcast[Vocabulary]
) -> Iterator[Columns]:
    yield {
        "digest": batch["digest"],
        "chunk": batch["chunk"],
        "ids": encode_texts(shared.value, to_utf8_bytes(batch["text"])),
    }


def _decode_token_ids(token_ids: Column, shared: Broadcast[Vocabulary]) -> Column:
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = [
            text.decode(errors="replace") for text in shared.value.decode(id_lists)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return F.arrow_udf(decode_batch, "string")(token_ids)


def _encode_oversized_texts(
    oversized_docs: DataFrame, shared: Broadcast[Vocabulary], chunk_chars: int
) -> DataFrame:
    """Encode oversized documents in chunks, keyed by text digest so that duplicates are encoded only once."""
    oversized_docs = oversized_docs.withColumn("digest", F.sha2("text", 256))
    split_fn = partial(_split_into_chunks, shared=shared, chunk_chars=chunk_chars)
    raw_chunks = map_batches(
        oversized_docs,
        split_fn,
        "digest string, chunk int, text string, start int, end int",
    )
    chunks = materialize(raw_chunks.distinct(), "chunks")

    schema = "digest string, chunk int, matrix array<double>, overhangs array<int>"
    matrices = map_batches(
        chunks, partial(_compute_chunk_matrices, shared=shared), schema
    ).groupBy("digest")
    sorted_matrices = matrices.agg(
        F.sort_array(F.collect_list(F.struct("chunk", "matrix", "overhangs"))).alias(
            "chunks"
        )
    )
    # Materialize so that scanning and encoding run in separate tasks; otherwise each core keeps two Python workers alive.
    shifts = materialize(
        map_batches(
            sorted_matrices,
            _scan,
            "digest string, chunk int, start_move int, end_move int",
        ),
        "moves",
    )

    start = F.col("start") + F.col("start_move")
    end = F.col("end") + F.col("end_move")
    aligned_chunks = chunks.join(shifts, ["digest", "chunk"]).withColumn(
        "text", F.col("text").substr(start + 1, end - start)
    )
    encoded_chunks = map_batches(
        aligned_chunks,
        partial(_encode_chunks, shared=shared),
        "digest string, chunk int, ids array<int>",
    )
    token_ids = F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"])
    encoded = encoded_chunks.groupBy("digest").agg(token_ids.alias("token_ids"))
    checked = encoded.withColumn(
        "round_trip",
        F.sha2(_decode_token_ids(F.col("token_ids"), shared), 256) == F.col("digest"),
    )
    return join_lookup(
        oversized_docs.select("doc_id", "digest"), checked, "digest"
    ).drop("digest")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each row into ``(doc_id, token_ids, n_tokens, round_trip)``.

    ``round_trip`` is true if decoding reproduces the text. The ids match the SentencePiece library for any
    ``chunk_chars``, with two exceptions: a literal U+2581 is encoded as bytes rather than as a space so that it
    round-trips, and exact score ties between a unigram model's paths may be broken differently.

    Null and empty texts produce no tokens. Invalid UTF-8 is replaced with U+FFFD. Rows with null or duplicate ids each
    produce an output row, and other columns are ignored.
    """
    if chunk_chars < 2 * vocabulary.reach:
        raise ValueError(
            f"a chunk must have at least {2 * vocabulary.reach} characters"
        )
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    # Check the byte length first because it does not require scanning the text.
    is_oversized = (F.octet_length("text") >= 2 * chunk_chars) & (
        F.length("text") >= 2 * chunk_chars
    )
    schema = "doc_id bigint, token_ids array<int>, round_trip boolean"
    unchunked = map_batches(
        texts.filter(~is_oversized), partial(_encode_unchunked, shared=shared), schema
    )
    encoded = unchunked.unionByName(
        _encode_oversized_texts(texts.filter(is_oversized), shared, chunk_chars)
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "round_trip",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``(doc_id, token_ids)`` rows into ``(doc_id, text)``.

    Null ``token_ids`` decode to null, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    shared = configure_for_texts(encoded.sparkSession).sparkContext.broadcast(
        vocabulary
    )
    return encoded.select(
        "doc_id", _decode_token_ids(F.col("token_ids"), shared).alias("text")
    )
