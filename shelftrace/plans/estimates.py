"""Approximate aggregates from mergeable sketches, for dashboards where exact results do not justify the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import calendar_date, week_start
from shelftrace.operators.frames import explode_records
from shelftrace.operators.quantiles import QUARTILES
from shelftrace.operators.sketches import approx_most_frequent, aggregate_sketches
from shelftrace.plans.sightings import (
    COUNTER,
    PRODUCT,
    TIME,
    dated,
    get_latest_per_product,
    join_known_products,
    select_product_columns,
)
from shelftrace.plans.snapshot import BESTSELLER_QUANTILE
from shelftrace.scratch import materialize_checkpoint

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_distinct_products(history: DataFrame, products: DataFrame) -> DataFrame:
    """Count rows and estimate distinct products per category by ``day``, by ``week`` and over ``all`` dates.

    The history is scanned once to build daily sketches, which are then merged for the coarser grains.
    """
    day = F.col("day")
    daily_sketches = materialize_checkpoint(
        join_known_products(dated(history), products, "category_id")
        .groupBy("category_id", calendar_date(F.col(TIME)).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(PRODUCT, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    period_starts = {"day": day, "week": week_start(day), "all": F.col("first_day")}
    return (
        daily_sketches.withColumn("first_day", daily_sketches.agg(F.min(day)).scalar())
        .select(
            "*",
            explode_records(
                {"grain": grain, "period_start": start}
                for grain, start in period_starts.items()
            ),
        )
        .groupBy("category_id", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_products"),
        )
    )


def estimate_price_quartiles(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return the exact count, minimum and maximum and the approximate quartiles of prices per category and date."""
    approx_quartiles = F.percentile_approx(
        "price", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_known_products(dated(prices), products, "category_id")
        .groupBy("category_id", calendar_date(F.col(TIME)).alias("price_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("price").alias("min_price"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )


def flag_bestsellers(
    sales: DataFrame, products: DataFrame, quantile: float = BESTSELLER_QUANTILE
) -> DataFrame:
    """Flag the products whose latest sales counter exceeds an approximate quantile of all products' counters."""
    counters = materialize_checkpoint(
        select_product_columns(products).join(
            get_latest_per_product(sales, COUNTER), PRODUCT, "left"
        )
    )
    threshold = aggregate_sketches(
        counters, F.percentile_approx(COUNTER, quantile, QUANTILE_ACCURACY)
    ).first()[0]
    is_bestseller = F.coalesce(F.col(COUNTER) > threshold, F.lit(False))
    return counters.withColumns(
        {"threshold": F.lit(threshold).cast("bigint"), "is_bestseller": is_bestseller}
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in more than ``min_support`` of the rows, with approximate counts.

    Runs in a single pass. Values with at least half that support may also be returned. The sketch is sized for an error
    of at most ``min_support / 8``, and the cutoff is halfway between ``min_support / 2`` and ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(30 / min_support)

    def estimate_top_values(name: str) -> Column:
        sketch = approx_most_frequent(F.col(name), top_k, max_items_tracked)
        return sketch.cast("array<struct<value_text: string, approx_count: bigint>>")

    sketches = explode_records(
        {
            "column_name": name,
            "values": estimate_top_values(name),
            "total_rows": F.count("*"),
        }
        for name in columns
    )
    candidates = aggregate_sketches(df, sketches).select(
        "column_name", F.inline("values"), "total_rows"
    )
    return candidates.filter(
        F.isnotnull("value_text")
        & (F.col("approx_count") >= F.col("total_rows") * 0.75 * min_support)
    )
