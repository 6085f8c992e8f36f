"""Pearson and Spearman correlations between columns, with pairwise deletion of nulls."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.frames import create_local_dataframe, union_by_name
from shelftrace.operators.joins import join_lookup
from shelftrace.operators.ordering import with_running_totals
from shelftrace.scratch import materialize_checkpoint


def _rank_column_values(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return a ``cells`` array per row, with each column's ``value`` and its ``ranks``, one per paired column.

    A value's rank depends on the paired column, because rows where that column is null are excluded. Each distinct
    value is counted per paired column, so one distributed running total yields all ranks. Ties get their average rank.
    """
    values_df = materialize_checkpoint(
        df.select(
            key_col,
            F.array(*(F.col(name).cast("double") for name in columns)).alias("values"),
        )
    )
    cells_df = values_df.select("*", F.posexplode("values").alias("column_no", "value"))
    count_cols = [f"with_{i}" for i in range(len(columns))]
    counts_df = (
        cells_df.filter(F.isnotnull("value"))
        .groupBy("column_no", "value")
        .agg(
            *(
                F.count(F.get("values", i)).alias(count_col)
                for i, count_col in enumerate(count_cols)
            )
        )
    )
    mean_ranks = F.array(
        *(
            F.col(f"{count_col}_before") + (F.col(count_col) + 1) / 2
            for count_col in count_cols
        )
    )
    ranks_df = with_running_totals(counts_df, ["column_no"], "value", count_cols)
    ranks_df = ranks_df.select("column_no", "value", mean_ranks.alias("ranks"))
    ranked_cells_df = join_lookup(
        cells_df.drop("values"), ranks_df, "column_no", "value", how="left"
    )
    return ranked_cells_df.groupBy(key_col).agg(
        F.sort_array(F.collect_list(F.struct("column_no", "value", "ranks"))).alias(
            "cells"
        )
    )


def _safe_correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def compute_correlations(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per pair of ``columns``. Both coefficients are null if either is constant over the pair's rows."""
    pairs = list(combinations(range(len(columns)), 2))
    cell_a = F.get("cells", "a")
    cell_b = F.get("cells", "b")
    index_arrays = (
        F.lit(indices).alias(side)
        for side, indices in zip("ab", map(list, zip(*pairs)))
    )
    observations_df = (
        _rank_column_values(df, key_col, columns)
        .select("cells", F.inline(F.arrays_zip(*index_arrays)))
        .select(
            "a",
            "b",
            cell_a["value"].alias("x"),
            cell_b["value"].alias("y"),
            F.get(cell_a["ranks"], "b").alias("x_rank"),
            F.get(cell_b["ranks"], "a").alias("y_rank"),
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    column_names = F.lit(list(columns))
    return (
        union_by_name(
            [
                observations_df,
                create_local_dataframe(df.sparkSession, pairs, "a int, b int"),
            ]
        )
        .groupBy(
            F.get(column_names, "a").alias("column_a"),
            F.get(column_names, "b").alias("column_b"),
        )
        .agg(
            F.count("x").alias("pair_count"),
            _safe_correlation("x", "y").alias("pearson"),
            _safe_correlation("x_rank", "y_rank").alias("spearman"),
        )
    )
