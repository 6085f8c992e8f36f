"""Array-based SentencePiece vocabulary, with weights that make its encoding the best path through a lattice.

For a unigram model, a piece's weight is its score. A BPE encoding is the unique segmentation in which no adjacent pair
would be merged if encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For BPE, a
piece therefore has weight 0 if it would not merge with the previous piece, and negative infinity otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelftrace.llm.texts import sizes_to_offsets

NO_PIECE = -1

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000

# Field numbers and enum values from the SentencePiece model protobuf.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _USER_SYMBOLS = 3, 31
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_UNIGRAM, _BPE = 1, 2


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. The SentencePiece API doesn't expose model options."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


@dataclass(frozen=True)
class _VectorizedIntMap:
    """An integer-keyed map with vectorized lookups and a default for missing keys."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[int, float], default: float) -> _VectorizedIntMap:
        return cls(
            pd.Index(np.fromiter(entries, np.int64)),
            np.array([*entries.values(), default]),
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(keys)]


def _merge_steps(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge score) for each BPE step on a piece.

    Returns an empty list if BPE never produces the piece.
    """
    symbols, steps = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_idx = merge_scores.index(max(merge_scores))
        if merge_scores[best_idx] == -np.inf:
            return []
        steps.append((symbols[0], symbols[-1], merge_scores[best_idx]))
        symbols[best_idx : best_idx + 2] = [symbols[best_idx] + symbols[best_idx + 1]]
    return [*steps, (piece, piece, -np.inf)]


@dataclass(frozen=True)
class _MergeTable:
    """The BPE merge steps of every piece, concatenated into flat arrays."""

    first_steps: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    next_scores: np.ndarray
    pair_scores: _VectorizedIntMap

    @classmethod
    def of(
        cls,
        steps_by_piece: Mapping[str, list],
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        size: int,
    ) -> _MergeTable:
        first_steps = np.zeros(size, np.int32)
        first_steps[[ids[piece] for piece in steps_by_piece]] = sizes_to_offsets(
            [len(steps) for steps in steps_by_piece.values()]
        )[:-1]
        heads, tails, next_scores = zip(
            *(
                (ids[a], ids[b], score)
                for steps in steps_by_piece.values()
                for a, b, score in steps
            )
        )
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        pair_scores = {
            ids[a] * size + ids[b]: scores[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        return cls(
            first_steps,
            np.int32(heads),
            np.int32(tails),
            np.float32(next_scores),
            _VectorizedIntMap.of(pair_scores, -np.inf),
        )

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of pairs with no cross-boundary merge. Merges are replayed by best score, then leftmost."""
        size = np.int64(len(self.first_steps))
        inverse, unique_pairs = pd.factorize(left_ids * size + right_ids)
        is_separate = np.zeros(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        left_step = self.first_steps[unique_pairs // size]
        right_step = self.first_steps[unique_pairs % size]
        while len(pending):
            boundary_score = self.pair_scores[
                self.tails[left_step] * size + self.heads[right_step]
            ]
            left_score = self.next_scores[left_step]
            right_score = self.next_scores[right_step]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_complete = np.maximum(left_score, right_score) == -np.inf
            is_separate[pending[is_complete & ~is_merged]] = True
            is_active = ~(is_complete | is_merged)
            left_first = left_score >= right_score
            pending = pending[is_active]
            left_step = (left_step + left_first)[is_active]
            right_step = (right_step + ~left_first)[is_active]
        return is_separate[inverse]


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, plus an extra ``unknown`` piece representing a character encoded with byte fallback."""

    spellings: list[bytes]
    lengths: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    prefix: str
    children: _VectorizedIntMap
    node_pieces: np.ndarray
    merges: _MergeTable | None

    @classmethod
    def from_model(cls, model: bytes) -> Vocabulary:
        """Load a unigram or BPE model. It must be lossless: byte fallback, no normalization and no user symbols."""
        processor = SentencePieceProcessor(model_proto=model)
        sections = dict(_fields(model))
        trainer, normalizer = (
            dict(_fields(sections.get(section, b"")))
            for section in (_TRAINER, _NORMALIZER)
        )
        size = len(processor)
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        byte_ids = [piece_id for piece_id in range(size) if processor.is_byte(piece_id)]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(size)
            if not any(is_special(piece_id) for is_special in special_checks)
        )
        ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        has_normalization = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZE_SPACES, True
        )
        if (
            model_type not in (_UNIGRAM, _BPE)
            or len(byte_ids) != 256
            or has_normalization
            or _USER_SYMBOLS in trainer
        ):
            raise ValueError(
                "only lossless unigram and BPE models with byte fallback are supported"
            )
        if any(" " in text.lstrip(" ") or not ids.keys() >= set(text) for text in ids):
            raise ValueError(
                "pieces must not span words, and each of their characters must be a piece"
            )

        scores = {text: processor.get_score(piece_id) for text, piece_id in ids.items()}
        piece_bytes = [b""] * size
        lengths = np.ones(size + 1, np.int64)
        weights = np.full(size + 1, min(scores.values()) - 10)
        for byte_value, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte_value])
        for text, piece_id in ids.items():
            piece_bytes[piece_id], lengths[piece_id], weights[piece_id] = (
                text.encode(),
                len(text),
                scores[text],
            )

        reachable_pieces, merges = ids, None
        if model_type == _BPE:
            reachable_pieces = {
                text: steps for text in ids if (steps := _merge_steps(text, scores))
            }
            merges = _MergeTable.of(reachable_pieces, ids, scores, size)
        prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        return cls(
            piece_bytes,
            lengths,
            weights,
            np.int32(byte_ids),
            prefix,
            *cls._trie(reachable_pieces, ids),
            merges,
        )

    @staticmethod
    def _trie(
        pieces: Mapping[str, object], ids: Mapping[str, int]
    ) -> tuple[_VectorizedIntMap, np.ndarray]:
        children, terminals = {}, {}
        for text in pieces:
            node = 0
            for character in text:
                node = children.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(children) + 1
                )
            terminals[node] = ids[text]
        return _VectorizedIntMap.of(children, 0), np.array(
            [terminals.get(node, NO_PIECE) for node in range(len(children) + 1)]
        )

    @property
    def unknown(self) -> int:
        return len(self.spellings)

    @cached_property
    def reach(self) -> int:
        """The maximum piece length, in characters."""
        return int(self.lengths.max())

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    def matches(
        self, code_points: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into ``starts``, piece id) arrays for pieces that begin at a start and end within its limit."""
        active = np.arange(len(starts))
        nodes = self.children[code_points[starts]]
        start_indices = [active]
        piece_ids = [np.where(nodes > 0, self.node_pieces[nodes], self.unknown)]
        for depth in range(1, self.reach):
            can_extend = (nodes > 0) & (starts[active] + depth < limits[active])
            active = active[can_extend]
            if not len(active):
                break
            nodes = self.children[
                nodes[can_extend] * _NUM_CODE_POINTS
                + code_points[starts[active] + depth]
            ]
            matched_ids = self.node_pieces[nodes]
            start_indices.append(active[matched_ids != NO_PIECE])
            piece_ids.append(matched_ids[matched_ids != NO_PIECE])
        return np.concatenate(start_indices), np.concatenate(piece_ids)

    def weights(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the lattice transition weight of each piece, given the previous piece."""
        if self.merges is None:
            return self.scores[piece_ids]
        weights = np.zeros(len(piece_ids))
        pair_indices = np.flatnonzero(
            (previous_ids != NO_PIECE)
            & (previous_ids != self.unknown)
            & (piece_ids != self.unknown)
        )
        weights[
            pair_indices[
                ~self.merges.stay_apart(
                    previous_ids[pair_indices], piece_ids[pair_indices]
                )
            ]
        ] = -np.inf
        return weights

    def decode(self, token_ids: pa.Array) -> list[bytes]:
        """Decode each list of token ids to bytes.

        Control ids and nulls decode to empty bytes; an out-of-vocabulary id raises an error.
        """
        token_bytes = self._spelling_array.take(token_ids.flatten()).fill_null(b"")
        token_offsets = sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        byte_offsets = np.frombuffer(
            token_bytes.buffers()[1], np.int64, len(token_bytes) + 1
        )[token_offsets]
        data = token_bytes.buffers()[2].to_pybytes()
        prefix = self.prefix.encode()
        return [
            data[start:end].removeprefix(prefix)
            for start, end in pairwise(byte_offsets)
        ]
