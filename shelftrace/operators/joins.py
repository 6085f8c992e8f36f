"""Skew-tolerant joins and upserts."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.operators.frames import create_local_dataframe

# A join key that produces more output rows than this is split into grid cells.
ROWS_PER_GRID_CELL = 250

# A table may be broadcast if its measured size is within both this limit and the smallest heap divided by the divisor.
MAX_BROADCAST_BYTES = 256 << 20
_BROADCAST_HEAP_DIVISOR = 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast in bytes, based on driver and executor memory."""

    def get_heap_bytes(role: str) -> int:
        amount, unit = re.search(
            r"(\d+)([bkmgt]?)", spark.conf.get(f"spark.{role}.memory", "1g").lower()
        ).groups()
        return int(amount) * 1024 ** "bkmgt".index(unit or "m")

    return min(
        MAX_BROADCAST_BYTES,
        get_heap_bytes("driver") // _BROADCAST_HEAP_DIVISOR,
        get_heap_bytes("executor") // _BROADCAST_HEAP_DIVISOR,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of numeric and string columns fits within ``get_broadcast_limit``."""
    string_lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    size_bytes = (
        df.agg(F.sum(sum(string_lengths, F.lit(8 + 8 * len(df.columns))))).first()[0]
        or 0
    )
    return size_bytes <= get_broadcast_limit(df.sparkSession)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that was aggregated by ``join_keys``, using null-safe equality.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions across tasks.
    Skew join optimization only applies when both sides come directly from a shuffle, but a plain join would reuse
    the aggregate's partitioning. The null-safe condition hashes the keys differently, which forces a separate shuffle
    of the lookup table and keeps the join eligible for the optimization.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def get_max_grid_cells(spark: SparkSession) -> int:
    """Return the maximum number of cells that ``grid_join`` splits a key into.

    This also bounds the number of hot keys: a key outside that many of the largest is too small to skew a task.
    """
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def grid_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    hot_key_counts: Mapping[int, tuple[int, int]],
) -> DataFrame:
    """Left join two DataFrames, salting hot keys on both sides to spread their output across tasks.

    Spark detects skew from a join's input, which can be tiny even when the output is huge. Here each hot key is split
    into a grid: each left row is replicated across one grid row and each right row across one grid column, so every
    pair matches exactly once. ``hot_key_counts`` maps each hot key to its left and right row counts, and must have at
    most ``get_max_grid_cells`` entries.
    """
    spark, grid_shapes = left_df.sparkSession, []
    max_cells = get_max_grid_cells(spark)
    for key_value, (left_count, right_count) in hot_key_counts.items():
        num_cells = min(
            math.ceil(left_count * max(right_count, 1) / ROWS_PER_GRID_CELL), max_cells
        )
        grid_height = min(
            math.ceil(math.sqrt(num_cells * left_count / max(right_count, 1))),
            num_cells,
        )
        if num_cells > 1:
            grid_shapes.append(
                (key_value, grid_height, math.ceil(num_cells / grid_height))
            )
    if not grid_shapes:
        return left_df.join(right_df, join_key, "left")
    shapes_df = F.broadcast(
        create_local_dataframe(
            spark, grid_shapes, f"{join_key} bigint, _row_count int, _column_count int"
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.join(shapes_df, join_key).withColumn(
            salt_col, F.pmod(F.hash(*df.columns), F.col(f"{salt_col}_count"))
        )
        replicated_df = salted_df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}_count") - 1)),
        )
        return replicated_df.drop(f"{salt_col}_count").repartition(
            max_cells, join_key, "_row", "_column"
        )

    joined_df = salt_and_replicate(left_df, "_row", "_column").join(
        salt_and_replicate(right_df, "_column", "_row"),
        [join_key, "_row", "_column"],
        "left",
    )
    # Keep unmatched rows only in single-column grids, which is what a key with no right rows gets. In a wider grid,
    # an unmatched row is just a replica sent to an empty grid column.
    skewed_df = joined_df.filter("_row_count IS NOT NULL OR _column_count = 1")
    non_skewed_df = left_df.join(shapes_df, join_key, "left_anti").join(
        right_df.join(shapes_df, join_key, "left_anti"), join_key, "left"
    )
    return non_skewed_df.unionByName(skewed_df.select(*non_skewed_df.columns))


def upsert(target_df: DataFrame, source_df: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, inserting new keys and replacing the whole row for existing keys."""
    row_struct = F.struct(*target_df.columns)
    joined_df = target_df.select(*keys, row_struct.alias("_old")).join(
        source_df.select(*keys, row_struct.alias("_new")), keys, "full"
    )
    return joined_df.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")
