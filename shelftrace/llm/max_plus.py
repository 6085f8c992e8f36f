"""Viterbi decoding of piece lattices using matrix products in the (max, +) semiring.

The *states* at a text boundary are the pieces that cover the preceding character. A span's *transfer matrix* holds the
best path weight from each state at its start boundary to each state at its end boundary. The product is associative, so
a tree reduction finds the best state at every boundary. Each selected piece ends at a token boundary of the best path,
so the segments between those split points can be encoded independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftrace.llm.texts import expand_ranges, sizes_to_offsets, slices_by_weight
from shelftrace.llm.vocabulary import NO_PIECE, Vocabulary

# Span length as a multiple of the maximum piece length. Only words at least two spans long are split.
_SPAN_LENGTH_FACTOR = 8

# Number of positions processed per batch. Each uses about 100 bytes of working memory.
_MAX_CELLS = 1 << 18


class TransferMatrix(NamedTuple):
    """A span's transfer matrix and the number of characters each exit state's piece extends past the span."""

    matrix: np.ndarray
    overhangs: np.ndarray


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32).astype(np.int64)


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the (max, +) product of the transfer matrices of two adjacent spans."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_overhangs(transfers: Sequence[TransferMatrix]) -> np.ndarray:
    """Return how far the best path's piece extends past each of the consecutive spans that make up a text."""
    levels = [[transfer.matrix for transfer in transfers]]
    while len(levels[-1]) > 1:
        levels.append([reduce(product, pair) for pair in batched(levels[-1], 2)])
    (root_matrix,) = levels.pop()
    states = [0, root_matrix[0].argmax()]
    for matrices in reversed(levels):
        parent_states, states = states, [0]
        for pair, (entry_state, exit_state) in zip(
            batched(matrices, 2), pairwise(parent_states)
        ):
            if len(pair) == 2:
                states.append((pair[0][entry_state] + pair[1][:, exit_state]).argmax())
            states.append(exit_state)
    return np.array(
        [transfer.overhangs[state] for transfer, state in zip(transfers, states[1:])]
    )


def _viterbi_forward(
    vocabulary: Vocabulary,
    codes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    previous_pieces: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a vectorized Viterbi forward pass over many segments, each preceded by its entry in ``previous_pieces``.

    Returns each segment's offset into the DP table and, per cell (one per position), the best weight and the last piece
    of that path.
    """
    cell_offsets = sizes_to_offsets(ends - starts + 1)
    best_weights = np.full(cell_offsets[-1], -np.inf)
    last_pieces = np.full(cell_offsets[-1], NO_PIECE)
    cell_offsets = cell_offsets[:-1]
    best_weights[cell_offsets], last_pieces[cell_offsets] = 0, previous_pieces
    active = np.arange(len(starts))
    for step in range((ends - starts).max(initial=0)):
        active = active[starts[active] + step < ends[active]]
        reachable = active[best_weights[cell_offsets[active] + step] > -np.inf]
        match_indices, pieces = vocabulary.matches(
            codes, starts[reachable] + step, ends[reachable]
        )
        sources = cell_offsets[reachable[match_indices]] + step
        weights = best_weights[sources] + vocabulary.weights(
            last_pieces[sources], pieces
        )
        targets = sources + vocabulary.lengths[pieces]
        improved = np.flatnonzero(weights > best_weights[targets])
        best_weights[targets[improved]], last_pieces[targets[improved]] = (
            weights[improved],
            pieces[improved],
        )
    return cell_offsets, best_weights, last_pieces


class _BoundaryStates(NamedTuple):
    """The states at multiple boundaries, in an order that depends only on the text around each boundary."""

    offsets: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _build_boundary_states(
    vocabulary: Vocabulary,
    codes: np.ndarray,
    boundaries: np.ndarray,
    text_bounds: np.ndarray,
) -> _BoundaryStates:
    min_starts = np.maximum(boundaries - vocabulary.reach, text_bounds[:, 0])
    boundary_indices, starts = expand_ranges(min_starts, boundaries - min_starts)
    match_indices, pieces = vocabulary.matches(
        codes, starts, text_bounds[boundary_indices, 1]
    )
    states = np.stack(
        [
            boundary_indices[match_indices],
            pieces,
            starts[match_indices],
            starts[match_indices] + vocabulary.lengths[pieces],
        ]
    )
    initial_indices = np.flatnonzero(boundaries == text_bounds[:, 0])
    initial_states = np.stack(
        [
            initial_indices,
            np.full_like(initial_indices, NO_PIECE),
            boundaries[initial_indices],
            boundaries[initial_indices],
        ]
    )
    states = np.concatenate(
        (states[:, states[3] >= boundaries[states[0]]], initial_states), axis=1
    )
    boundary_indices, *columns = states[:, np.lexsort(states[::-1])]
    return _BoundaryStates(
        np.searchsorted(boundary_indices, np.arange(len(boundaries) + 1)), *columns
    )


def _compute_transfer_matrices(
    vocabulary: Vocabulary,
    codes: np.ndarray,
    spans: np.ndarray,
    text_bounds: np.ndarray,
) -> Iterator[TransferMatrix]:
    entries, exits = (
        _build_boundary_states(vocabulary, codes, boundaries, text_bounds)
        for boundaries in spans.T
    )
    heights = np.diff(entries.offsets)
    widths = np.diff(exits.offsets)
    for chunk in slices_by_weight(heights * (spans[:, 1] - spans[:, 0]), _MAX_CELLS):
        span_indices, rows = expand_ranges(entries.offsets[chunk], heights[chunk])
        span_indices += chunk.start
        cell_offsets, best_weights, last_pieces = _viterbi_forward(
            vocabulary,
            codes,
            entries.ends[rows],
            spans[span_indices, 1],
            entries.pieces[rows],
        )
        row_indices, columns = expand_ranges(
            exits.offsets[span_indices], widths[span_indices]
        )
        sources = (
            cell_offsets[row_indices]
            + exits.starts[columns]
            - entries.ends[rows[row_indices]]
        )
        weights = best_weights[sources] + vocabulary.weights(
            last_pieces[sources], exits.pieces[columns]
        )
        matrices = np.split(
            weights, sizes_to_offsets(heights[chunk] * widths[chunk])[1:-1]
        )
        for span, matrix in enumerate(matrices, chunk.start):
            overhangs = (
                exits.ends[exits.offsets[span] : exits.offsets[span + 1]]
                - spans[span, 1]
            )
            yield TransferMatrix(matrix.reshape(heights[span], widths[span]), overhangs)


def compute_segment_transfers(
    vocabulary: Vocabulary,
    codes: np.ndarray,
    segments: np.ndarray,
    text_bounds: np.ndarray,
) -> Iterator[tuple[np.ndarray, list[TransferMatrix]]]:
    """Split each segment into short spans and yield their end boundaries and transfer matrices.

    ``segments`` holds (start, end) rows indexing into ``codes``, each at least twice the maximum piece length.
    ``text_bounds`` holds the (start, end) of the text containing each segment.
    """
    span_length = _SPAN_LENGTH_FACTOR * vocabulary.reach
    span_counts = np.maximum((segments[:, 1] - segments[:, 0]) // span_length, 1)
    segment_indices, span_indices = expand_ranges(
        np.zeros_like(span_counts), span_counts
    )
    starts = segments[segment_indices, 0] + span_indices * span_length
    ends = np.where(
        span_indices + 1 < span_counts[segment_indices],
        starts + span_length,
        segments[segment_indices, 1],
    )
    transfers = _compute_transfer_matrices(
        vocabulary, codes, np.column_stack((starts, ends)), text_bounds[segment_indices]
    )
    for start, stop in pairwise(sizes_to_offsets(span_counts)):
        yield ends[start:stop], [next(transfers) for _ in range(start, stop)]


def _best_path_pieces(
    vocabulary: Vocabulary, codes: np.ndarray, split_points: np.ndarray
) -> np.ndarray:
    """Return the best-path piece starting at each character, or ``NO_PIECE``. ``split_points`` delimits the words."""
    words = np.column_stack((split_points[:-1], split_points[1:]))
    long_words = words[
        np.diff(split_points) >= 2 * _SPAN_LENGTH_FACTOR * vocabulary.reach
    ]
    if len(long_words):
        word_transfers = compute_segment_transfers(
            vocabulary, codes, long_words, long_words
        )
        split_points = np.unique(
            np.concatenate(
                [
                    split_points,
                    *(
                        boundaries + best_overhangs(transfers)
                        for boundaries, transfers in word_transfers
                    ),
                ]
            )
        )

    starts = split_points[:-1]
    positions = split_points[1:]
    cell_offsets, _, last_pieces = _viterbi_forward(
        vocabulary, codes, starts, positions, np.full(len(starts), NO_PIECE)
    )
    path_pieces = np.full(len(codes), NO_PIECE, np.int32)
    while len(starts):
        pieces = last_pieces[cell_offsets + positions - starts]
        positions = positions - vocabulary.lengths[pieces]
        path_pieces[positions] = pieces
        is_active = positions > starts
        starts = starts[is_active]
        positions = positions[is_active]
        cell_offsets = cell_offsets[is_active]
    return path_pieces


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    utf8_bytes = b"".join(words.cast(pa.large_binary()).to_pylist())
    path_pieces = _best_path_pieces(
        vocabulary,
        code_points(utf8_bytes.decode()),
        sizes_to_offsets(pc.utf8_length(words).to_numpy()),
    )
    data = np.frombuffer(utf8_bytes, np.uint8)
    is_lead_byte = data & 0xC0 != 0x80
    piece_per_byte = path_pieces[np.cumsum(is_lead_byte) - 1]
    is_byte_fallback = piece_per_byte == vocabulary.unknown
    emits_token = is_byte_fallback | (is_lead_byte & (piece_per_byte != NO_PIECE))
    offsets = sizes_to_offsets(emits_token)[
        sizes_to_offsets(pc.binary_length(words).to_numpy())
    ]
    return pa.LargeListArray.from_arrays(
        offsets,
        np.where(is_byte_fallback, vocabulary.byte_ids[data], piece_per_byte)[
            emits_token
        ],
    )


def encode_texts(vocabulary: Vocabulary, texts: Sequence[bytes]) -> pa.ListArray:
    """Return the best-path token ids for each text, which must be valid UTF-8 and already include its prefix.

    No piece extends from a word into the following spaces, so words (with their leading spaces) are deduplicated and
    encoded only once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_word_boundary = np.zeros(len(data) + 1, bool)
    is_word_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    is_word_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    dict_encoded = words.dictionary_encode()
    # Batch words of similar length so that short words do not wait for the longest one.
    sizes = pc.binary_length(dict_encoded.dictionary).to_numpy()
    size_order = np.argsort(sizes, kind="stable")
    batches = (
        dict_encoded.dictionary.take(size_order[chunk])
        for chunk in slices_by_weight(sizes[size_order], _MAX_CELLS)
    )
    encoded = pa.chunked_array(
        [_encode_words(vocabulary, batch) for batch in batches],
        pa.large_list(pa.int32()),
    )
    ids = encoded.combine_chunks().take(
        np.argsort(size_order)[dict_encoded.indices.to_numpy()]
    )
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy())[
        np.searchsorted(word_offsets, text_offsets)
    ]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.flatten())
