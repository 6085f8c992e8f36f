"""Partition documents into a fixed number of shards, minimizing the largest shard without splitting any group.

Groups are sorted by hash, which also randomizes the corpus order, and each shard is a contiguous range of that order.
Binary search finds the minimum capacity at which greedy packing needs no more than the requested number of shards.

The search runs on *cells* (hash ranges with their total size) rather than on individual groups. It assumes that a cell
with multiple groups can be split anywhere, which gives a lower bound on the capacity. If all split points still fall on
cell boundaries, they are optimal. Otherwise Spark subdivides the cells around the split points and the search is
repeated. The number of cells therefore depends on the shard count and is nearly independent of corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.frames import document_key, materialize, unpack_rows
from shelftrace.operators.ordering import with_row_number

# Target number of sub-cells per refinement pass, across all cells being split.
CELLS_PER_PASS = 65_536

_HASH_BITS = 62


class HashCell(NamedTuple):
    """Totals for the groups in a hash range. ``low`` and ``high`` are the minimum and maximum observed hashes."""

    low: int
    high: int
    size: int
    rows: int


class _CumulativeSizeIndex:
    """Prefix sums over cell sizes. A position is the cumulative size of all preceding data."""

    def __init__(self, cells: Sequence[HashCell]):
        self.cells = cells
        self.borders = [0, *accumulate(cell.size for cell in cells)]
        self.total = self.borders[-1]

    def cell_at(self, position: int) -> int:
        return bisect_right(self.borders, position) - 1

    def nearest_cuts(self, position: int) -> tuple[int, int]:
        """Return the nearest positions at or before and at or after ``position`` not known to fall inside a group."""
        position = min(max(position, 0), self.total)
        cell_index = self.cell_at(position)
        if (
            self.borders[cell_index] == position
            or self.cells[cell_index].low < self.cells[cell_index].high
        ):
            return position, position
        return self.borders[cell_index], self.borders[cell_index + 1]

    def fits(self, num_shards: int, capacity: int) -> bool:
        position = 0
        for _ in range(num_shards):
            position = self.nearest_cuts(position + capacity)[0]
        return position == self.total

    def cuts(self, num_shards: int) -> list[int]:
        """Return the start position of every shard after the first, at the minimum capacity.

        Filling each shard to capacity would leave the last shards empty when one group is very large. Instead, each
        split point is the position closest to an even share of the remaining data, bounded by the forward and backward
        greedy split points.
        """
        capacity = bisect_left(
            range(self.total + 1),
            True,
            key=lambda capacity: self.fits(num_shards, capacity),
        )
        lower_bounds = [self.total]
        for _ in range(1, num_shards):
            lower_bounds.append(self.nearest_cuts(lower_bounds[-1] - capacity)[1])
        split_points = [0]
        for remaining in range(num_shards - 1, 0, -1):
            target = split_points[-1] + -(
                (split_points[-1] - self.total) // (remaining + 1)
            )
            before, after = self.nearest_cuts(target)
            nearest = (
                before
                if before > split_points[-1] and target - before <= after - target
                else after
            )
            split_points.append(
                min(
                    max(nearest, lower_bounds[remaining]),
                    self.nearest_cuts(split_points[-1] + capacity)[0],
                )
            )
        return split_points[1:]


def _bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` less than or equal to ``value``."""
    bounds_array = F.from_json(F.lit(str(list(bounds))), "array<bigint>")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(bounds).bit_length() or 1))]
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: acc
        + F.when(F.get(bounds_array, acc + stride - 1) <= value, stride).otherwise(0),
    )


def _split_cells(
    groups: DataFrame, cells: Sequence[HashCell], cells_per_pass: int
) -> list[HashCell]:
    """Subdivide the given cells and return the non-empty sub-cells."""
    splits_per_cell = max(cells_per_pass // len(cells), 16)
    widths = F.from_json(
        F.lit(str([(cell.high - cell.low) // splits_per_cell + 1 for cell in cells])),
        "array<bigint>",
    )
    bound_index = _bisect_right(
        [bound for cell in cells for bound in (cell.low, cell.high + 1)], F.col("hash")
    )
    groups_in_cells = groups.withColumn("place", bound_index).filter("place % 2 = 1")
    subcell_id = F.call_function(
        "div", F.col("hash"), F.get(widths, F.shiftright("place", 1))
    )
    subcell_stats = (
        groups_in_cells.groupBy("place", subcell_id)
        .agg(F.min("hash"), F.max("hash"), F.sum("size"), F.sum("rows"))
        .toArrow()
    )
    return [
        HashCell(*values)
        for values in zip(*(column.to_pylist() for column in subcell_stats.columns[2:]))
    ]


def _compute_shard_offsets(
    groups: DataFrame, num_shards: int, cells_per_pass: int
) -> list[int]:
    """Return the starting row offset of each shard."""
    cells, cells_to_split = [], [HashCell(0, (1 << _HASH_BITS) - 1, 0, 0)]
    while True:
        cells = sorted(
            {*cells}
            .difference(cells_to_split)
            .union(_split_cells(groups, cells_to_split, cells_per_pass))
        )
        size_index = _CumulativeSizeIndex(cells)
        split_points = size_index.cuts(num_shards)
        if all(
            size_index.borders[size_index.cell_at(point)] == point
            for point in split_points
        ):
            row_offsets = [0, *accumulate(cell.rows for cell in cells)]
            return [
                0,
                *(row_offsets[size_index.cell_at(point)] for point in split_points),
            ]
        # The next search will shift the split points slightly, so subdivide the neighbouring cells too.
        nearby_cells = {
            cell
            for point in split_points
            for cell in cells[
                max(size_index.cell_at(point) - 32, 0) : size_index.cell_at(point) + 33
            ]
        }
        cells_to_split = sorted(cell for cell in nearby_cells if cell.low < cell.high)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | str = "text",
    carry: Sequence[Column | str] = ("*",),
    cells_per_pass: int = CELLS_PER_PASS,
) -> DataFrame:
    """Return each row's ``carry`` columns with its ``size``, zero-based ``shard`` and zero-based, gapless ``slot``.

    A row's size is the UTF-8 byte length of its text plus one. Rows with the same ``group_key`` share a shard, and the
    largest shard is minimal over all contiguous splits of the sorted groups. The result does not depend on the input
    partitioning.

    A null text counts as zero bytes, and a null group key is treated as the empty string. An oversized group or text
    gets a shard large enough to hold it, and some shards stay empty if there are too few groups. Null ids sort last
    within their group, and duplicate rows each get their own slot. ``carry`` columns named ``size``, ``shard`` or
    ``slot`` are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group_text = F.coalesce(
        (F.col(group_key) if isinstance(group_key, str) else group_key).cast("string"),
        F.lit(""),
    )
    rows = docs.select(
        F.shiftrightunsigned(F.xxhash64(group_text), 64 - _HASH_BITS).alias("hash"),
        (F.zeroifnull(F.octet_length("text")).cast("bigint") + 1).alias("size"),
        *document_key(),
        F.struct(*carry).alias("row"),
    )
    numbered = with_row_number(rows, ["hash", "id_key", "text_key"])
    groups = materialize(
        numbered.groupBy("hash").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        ),
        "groups",
    )
    shard_offsets = _compute_shard_offsets(groups, num_shards, cells_per_pass)

    assigned = numbered.withColumn(
        "shard", _bisect_right(shard_offsets[1:], F.col("row_no") - 1)
    )
    slot = (
        F.col("row_no")
        - 1
        - F.get(F.from_json(F.lit(str(shard_offsets)), "array<bigint>"), "shard")
    )
    return unpack_rows(
        assigned, {"size": F.col("size"), "shard": F.col("shard"), "slot": slot}
    )


def write_shards(
    docs: DataFrame, num_shards: int, path: str, group_key: Column | str = "text"
) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    assigned = assign_shards(docs, num_shards, group_key).sortWithinPartitions(
        "shard", "slot"
    )
    assigned.write.partitionBy("shard").parquet(path)
