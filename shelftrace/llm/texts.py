"""NumPy byte and word representations of texts, for vectorized processing of thousands of documents at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 1 << 20

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last item, is below ``limit``."""
    slice_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(weights)[:-1] // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(weights)])
    )


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's 64-bit hash with the hash of its next element."""
    mixed = (prefix_hashes ^ (prefix_hashes >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return (mixed ^ (mixed >> 31)) + next_hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every n-gram of ``width`` elements, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, width):
        ngrams = combine_hashes(ngrams, hashes[shift : shift + count])
    return ngrams


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to bytes. Nulls become empty byte strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


class TextBlock:
    """A batch of texts concatenated into one buffer, each terminated by a newline."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def in_word(self) -> np.ndarray:
        """Mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start (inclusive) and end (exclusive) byte offsets of each word."""
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        return boundaries[0::2], boundaries[1::2]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.word_bounds[0], self.offsets)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        starts, ends = self.word_bounds
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(self.data[self.in_word]),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()

    @cached_property
    def word_codes(self) -> np.ndarray:
        """Dictionary code of each word. Codes are only comparable within this block."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """64-bit hash of each word, stable across blocks."""
        # ``to_pylist`` would wrap each word in an Arrow scalar first, which costs several times as much as hashing it.
        words = self._dictionary.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))[
            self.word_codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        end_text_indices = self.word_owners[width - 1 :]
        return np.flatnonzero(
            self.word_owners[: len(end_text_indices)] == end_text_indices
        )

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def count_words(self, selector: np.ndarray) -> np.ndarray:
        """Count the words selected by a boolean mask or index array in each text."""
        return np.bincount(self.word_owners[selector], minlength=len(self))


def text_blocks(
    batch: pa.RecordBatch | pa.Table, limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch | pa.Table, TextBlock]]:
    """Yield batch slices with about ``limit`` bytes of ``text``, each with its ``TextBlock``. Texts are never split."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
    for row_slice in slices_by_weight(sizes, limit):
        yield batch[row_slice], TextBlock(to_utf8_bytes(batch["text"][row_slice]))
