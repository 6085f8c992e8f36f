"""Subtrees of a corpus's word-level suffix tree, truncated one word past the minimum repeat length.

A suffix is encoded as a few 64-bit *labels*, each hashing its next words. Deeper labels cover more words because the
tree branches less there, and the last label is the single word after the window. As in ERA (Mansour et al., VLDB 2011),
a subtree is stored as its leaves in left-to-right order, plus the depth at which each leaf branches from the previous
one.

A *deep node* is a node whose path is a full window. All of its leaves except the earliest are repeats of that window.
A repeat is right-maximal if the leaf is the earliest under its child of the node, and left-maximal if it is the
earliest with its preceding word. Only those leaves are reported; all windows between the two ends are also repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from shelftrace.llm.texts import combine_hashes, ngram_hashes, run_start_mask

# Bit flags marking a leaf as the earliest in its deep node: overall, for its preceding word, or for its next word.
ORIGINAL, LEFT_END, RIGHT_END = 1, 2, 4
ALL_MARKS = ORIGINAL | LEFT_END | RIGHT_END

_PREFIX_DEPTHS = (1, 2, 5)


def label_depths(window: int) -> list[int]:
    """Return the cumulative number of words covered after each label of a suffix."""
    return [*(depth for depth in _PREFIX_DEPTHS if depth < window), window, window + 1]


def suffix_dtype(window: int) -> np.dtype:
    """Return the structured dtype of a suffix: start position, candidate marks, preceding word and labels."""
    position_fields = [("id_key", "<i8"), ("text_key", "<i8"), ("start", "<i4")]
    return np.dtype(
        [
            *position_fields,
            ("marks", "u1"),
            ("before", "<u8"),
            ("labels", "<u8", (len(label_depths(window)),)),
        ]
    )


def compute_suffix_labels(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return one row of labels for each suffix of ``word_hashes`` that begins at a position in ``starts``."""
    spans = pairwise([0, *label_depths(window)])
    return np.column_stack(
        [ngram_hashes(word_hashes, end - begin)[starts + begin] for begin, end in spans]
    )


class SuffixSubtree:
    """Suffix tree over a subset of suffixes. Duplicate input suffixes are merged into one leaf."""

    def __init__(self, suffixes: np.ndarray):
        suffixes = suffixes.take(
            np.lexsort((suffixes["start"], suffixes["text_key"], suffixes["id_key"]))
        )
        unique_indices = np.flatnonzero(
            run_start_mask(suffixes["id_key"], suffixes["text_key"], suffixes["start"])
        )
        self.suffixes = suffixes.take(unique_indices)
        self.suffixes["marks"] = np.bitwise_or.reduceat(
            suffixes["marks"], unique_indices
        )

        labels = np.ascontiguousarray(self.suffixes["labels"])
        # Each leaf is its suffix's index in corpus order, so the smallest leaf under a node is the earliest.
        self.leaves = np.argsort(
            labels.view(f"S{labels.shape[1] * labels.itemsize}").ravel()
        )
        paths = labels[self.leaves]
        self.height = labels.shape[1]
        self.branch_levels = np.zeros(len(paths), np.int8)
        self.branch_levels[1:] = np.logical_and.accumulate(
            paths[1:] == paths[:-1], axis=1
        ).sum(axis=1)

    def ancestors(self, level: int) -> np.ndarray:
        """Return the id of each suffix's ancestor node at a depth of ``level`` labels."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_levels < level) - 1
        return node_ids

    def marked_leaves(self) -> np.ndarray:
        """Keep each mark only on the earliest leaf of its class, and return the suffixes that still have a mark.

        Unmarked suffixes cannot affect a larger tree either, so a task can drop them before the shuffle.
        """
        deep_nodes = self.ancestors(self.height - 1)
        classes_by_mark = {
            ORIGINAL: deep_nodes,
            LEFT_END: deep_nodes * len(self.leaves)
            + pd.factorize(self.suffixes["before"])[0],
            RIGHT_END: self.ancestors(self.height),
        }
        earliest_marks = sum(
            mark * ~pd.Index(class_ids).duplicated()
            for mark, class_ids in classes_by_mark.items()
        )
        marks = self.suffixes["marks"] & earliest_marks
        marked = self.suffixes.compress(marks > 0)
        marked["marks"] = marks[marks > 0]
        return marked


@dataclass(frozen=True)
class PrefixPartition:
    """Hash partitioning of suffixes into ``groups`` groups by variable-length prefix.

    ``crowded[i]`` holds the sorted hashes of the skewed prefixes that are ``i + 1`` labels long.
    """

    groups: int = 1
    crowded: tuple[np.ndarray, ...] = ()

    def prefixes(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each suffix's shortest prefix not known to be skewed, and the indices of the suffixes
        that are skewed at every level.
        """
        prefixes = labels[:, 0].copy()
        skewed_indices = np.arange(len(labels))
        for level, skewed_prefixes in enumerate(self.crowded, start=1):
            nearest = skewed_prefixes.take(
                np.searchsorted(skewed_prefixes, prefixes[skewed_indices]), mode="clip"
            )
            skewed_indices = skewed_indices[nearest == prefixes[skewed_indices]]
            if level < labels.shape[1] - 1:
                prefixes[skewed_indices] = combine_hashes(
                    prefixes[skewed_indices], labels[skewed_indices, level]
                )
        return prefixes, skewed_indices

    def deal(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign suffixes to groups and return the suffixes with their group ids.

        A deep node that is itself skewed is split further: each leaf is emitted once per mark, keyed by the class in
        which that mark is resolved. A task sends at most one leaf per class.
        """
        prefixes, skewed_indices = self.prefixes(suffixes["labels"])
        if len(self.crowded) < suffixes["labels"].shape[1] - 1:
            return suffixes, prefixes % self.groups
        assigned = [np.delete(suffixes, skewed_indices)]
        keys = [np.delete(prefixes, skewed_indices)]
        subkeys_by_mark = {
            ORIGINAL: prefixes,
            LEFT_END: suffixes["before"],
            RIGHT_END: suffixes["labels"][:, -1],
        }
        for mark, subkeys in subkeys_by_mark.items():
            marked_indices = skewed_indices[
                suffixes["marks"][skewed_indices] & mark > 0
            ]
            assigned.append(suffixes.take(marked_indices))
            assigned[-1]["marks"] = mark
            keys.append(
                combine_hashes(prefixes[marked_indices], subkeys[marked_indices])
            )
        return np.concatenate(assigned), np.concatenate(keys) % self.groups
