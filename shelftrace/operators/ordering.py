"""Row numbers and running totals along an order, without moving the rows, or one group of them, into one task.

The ordered rows are cut into *slices* by range partitioning. Each slice is worked on alone, and what the earlier slices
hold is added. Spark draws range bounds from a sample, so the slices are checkpointed to keep them the same for every
reader and every retry.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelftrace.operators.frames import alias_columns
from shelftrace.scratch import materialize_checkpoint

# Sort partitions target the maximum row count, but shrink as far as the minimum if cores would otherwise be idle.
MAX_PARTITION_ROWS = 2_000_000
MIN_PARTITION_ROWS = 25_000


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Into how many parts to sort that many rows. ``spark.sql.shuffle.partitions`` is the upper limit.

    Left to itself, Spark merges partitions by their compressed size. A hot key's rows are so alike that they look tiny,
    and would be put back into one task.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_PARTITION_ROWS
    )
    target_partitions = max(1, usable_cores, math.ceil(row_count / MAX_PARTITION_ROWS))
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def sort_then_enrich(
    df: DataFrame,
    order_by: Sequence[Column | str],
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``enrich(df)`` with each partition sorted by ``order_by``, sorting while the rows are still narrow.

    ``enrich`` must not shuffle. If it preserves ordering, as broadcast joins do, Spark skips the second sort.
    """
    # This no-op filter stops the optimizer from eliminating the first sort as redundant below a join.
    sorted_df = df.sortWithinPartitions(*order_by).filter(F.spark_partition_id() >= 0)
    return enrich(sorted_df).sortWithinPartitions(*order_by)


def sort_and_number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Sort by ``order_by``, which should have no ties, and add a 1-based row number as ``output_col``.

    Returns the sorted, numbered DataFrame and its row count.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sliced_df = materialize_checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    # Safe to collect: one row per partition.
    slice_stats = sorted(
        sliced_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 0)
    row_count = 0
    for slice_id, min_serial, slice_size in slice_stats:
        offsets[slice_id] = row_count + 1 - min_serial
        row_count += slice_size
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return (
        sliced_df.select(*df.columns, (F.col("_serial") + offset).alias(output_col)),
        row_count,
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Return the DataFrame from ``sort_and_number_rows`` without the row count."""
    return sort_and_number_rows(df, order_by, output_col)[0]


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, with ``rank_col`` as the first column.

    Each task emits only its local top ``n`` rows.
    """
    sortable_row = F.struct(F.struct(*order_by), F.struct("*").alias("row"))
    top_rows_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("rows"))
    )
    return top_rows_df.select(F.posexplode("rows.row")).select(
        (F.col("pos") + 1).cast("bigint").alias(rank_col), "col.*"
    )


def _running_sums(window: WindowSpec, weight_cols: Sequence[str]) -> dict[str, Column]:
    window_frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{weight}_{suffix}": F.zeroifnull(F.sum(weight).over(frame))
        for weight in weight_cols
        for suffix, frame in window_frames.items()
    }


def _compute_slice_offsets(
    sliced_df: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute, per group and slice, the offset that the group's other slices add to each running sum.

    Groups contained in a single slice are omitted.
    """
    offset_exprs = _running_sums(
        Window.partitionBy("_group").orderBy("_slice"), weight_cols
    )
    offset_exprs.update(
        {
            f"{weight}_total": offset_exprs[f"{weight}_total"] - F.col(weight)
            for weight in weight_cols
        }
    )
    return (
        sliced_df.groupBy("_group", "_slice")
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .withColumns(
            {
                "_carried": F.struct(*alias_columns(offset_exprs)),
                "_slices": F.count("*").over(Window.partitionBy("_group")),
            }
        )
        .filter("_slices > 1")
        .select("_group", "_slice", "_carried")
    )


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """For each weight column ``w``, add ``w_before`` (sum over the group's preceding rows) and ``w_total`` (group sum).

    ``order_col`` must be unique within a group, as it is in a table of value counts, and weights must not be null.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*group_by) if group_by else F.lit(0),
    }
    sliced_df = materialize_checkpoint(
        df.repartitionByRange(*group_by, order_col).withColumns(position_cols)
    )
    slice_count = max(sliced_df.rdd.getNumPartitions(), 1)

    sum_exprs = _running_sums(
        Window.partitionBy("_group", "_slice").orderBy(order_col), weight_cols
    )
    # Partition by slice id, since hash partitioning for the window would give some tasks several slices and others none.
    totals_df = sliced_df.repartitionById(slice_count, F.col("_slice")).withColumns(
        sum_exprs
    )
    if slice_count > 1:
        # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
        with_offsets_df = totals_df.join(
            F.broadcast(_compute_slice_offsets(sliced_df, weight_cols)),
            ["_group", "_slice"],
            "left",
        )
        totals_df = with_offsets_df.withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in sum_exprs}
        )
    return totals_df.select(*df.columns, *sum_exprs)
