"""Current-state catalog snapshots: each product's latest price, sales, rating, seller and brand, plus three flags."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.json_values import parse_json
from shelftrace.functions.product_fields import author_names, badge_names, brand_name
from shelftrace.operators.frames import union_by_name
from shelftrace.operators.joins import ROWS_PER_GRID_CELL, grid_join, get_max_grid_cells
from shelftrace.operators.ordering import MIN_PARTITION_ROWS, choose_partition_count
from shelftrace.operators.picks import deduplicate_with_counts
from shelftrace.operators.quantiles import exact_quantiles
from shelftrace.plans.sightings import (
    COUNTER,
    PRODUCT,
    TIME,
    get_latest_per_product,
    get_latest_with_ties,
    join_known_products,
    select_product_columns,
)
from shelftrace.plans.views import View, with_seller
from shelftrace.schemas import HISTORY_TABLES, OBSERVATION_COLUMNS
from shelftrace.scratch import materialize_checkpoint
from shelftrace.session import map_concurrently
from shelftrace.sources.tables import Catalog

# A bestseller's sales exceed this quantile over the snapshot's rows. A high rating is at least this many stars.
BESTSELLER_QUANTILE = 0.75
HIGH_RATING_THRESHOLD = 4.5

UPDATE_TIME_COLUMNS = {
    "price_history": "last_price_update",
    "sales_history": "last_sales_update",
    "rating_history": "last_rating_update",
}
_PRODUCT_COLUMNS = ("short_description", "url_key", "category_id", "category_name")
_DETAIL_COLUMNS = ("seller_id", "brand", "badges")

# A row is skewed if its weight (number of copies) exceeds this multiple of the mean weight.
_SKEW_THRESHOLD = 4


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _bestseller_threshold(
    df: DataFrame, quantile: float, weight_column: str | None = None
) -> float | None:
    return (
        exact_quantiles(df, COUNTER, {"threshold": quantile}, weight=weight_column)
        .first()
        .threshold
    )


def _enrich_details(details: DataFrame, sellers: DataFrame) -> DataFrame:
    """Replace the JSON columns with the extracted brand, author and badge names, and add the seller columns."""
    parsed = details.withColumns(
        {name: parse_json(F.col(name)) for name in ("brand", "badges")}
    )
    name_columns = {
        "brand_name": brand_name(F.col("brand")),
        "authors": author_names(F.col("brand")),
        "badge_names": badge_names(F.col("badges")),
    }
    return with_seller(
        parsed.withColumns(name_columns).drop("brand", "badges"), sellers
    )


def _snapshot_columns(
    bestseller_threshold: float | None, high_rating_threshold: float
) -> list[Column | str]:
    return [
        PRODUCT,
        F.col("name").alias("product_name"),
        *_PRODUCT_COLUMNS,
        F.col("price").alias("current_price"),
        *(
            "original_price",
            "discount",
            "discount_rate",
            "quantity_sold",
            COUNTER,
            "rating_average",
            "review_count",
        ),
        *("seller_id", "seller_name", "seller_total_follower"),
        *UPDATE_TIME_COLUMNS.values(),
        *("brand_name", "authors", "badge_names"),
        (F.col("original_price") - F.col("price")).alias("price_drop_amount"),
        _null_to_false(F.col("discount_rate") > 0).alias("has_discount"),
        _null_to_false(F.col(COUNTER) > bestseller_threshold).alias("is_bestseller"),
        _null_to_false(F.col("rating_average") >= high_rating_threshold).alias(
            "high_rating"
        ),
    ]


def _split_copy_ranges(df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each row's ``first_copy`` to ``last_copy`` range into rows covering at most ``chunk_size`` copies."""
    exploded = df.withColumn(
        "first_copy",
        F.explode(F.sequence("first_copy", "last_copy", F.lit(chunk_size))),
    )
    return exploded.withColumn(
        "last_copy", F.least("last_copy", F.col("first_copy") + (chunk_size - 1))
    )


def _build_replicated_view(
    df: DataFrame, sort_columns: list[str], output_columns: list[Column | str]
) -> View:
    """Build a view that replicates each row ``weight`` times, distributing the copies of skewed rows across tasks.

    The sort balances tasks by row count, so rows are first split into chunks of at most half the mean weight. This at
    most triples the row count and limits each task to about 1.5 times its share of the copies. Only skewed rows are
    repartitioned before this split. The others cannot overload a task, so they skip that shuffle.
    """
    row_count, total_weight = df.agg(
        F.count("*"), F.coalesce(F.sum("weight"), F.lit(1))
    ).first()
    full_ranges = df.withColumns({"first_copy": F.lit(1), "last_copy": F.col("weight")})
    is_skewed = F.col("weight") > _SKEW_THRESHOLD * total_weight / max(row_count, 1)
    skewed_chunks = _split_copy_ranges(
        full_ranges.filter(is_skewed), max(MIN_PARTITION_ROWS, math.isqrt(total_weight))
    )
    repartitioned = skewed_chunks.repartition(
        choose_partition_count(df.sparkSession, total_weight)
    )
    chunks = _split_copy_ranges(
        union_by_name([full_ranges.filter(~is_skewed), repartitioned]),
        math.ceil(total_weight / max(2 * row_count, 1)),
    )
    return View(
        chunks,
        [*sort_columns, "first_copy"],
        lambda: total_weight,
        expand=lambda chunk_df: _split_copy_ranges(chunk_df, 1).select(*output_columns),
    )


def build_product_snapshot(
    catalog: Catalog,
    bestseller_quantile: float = BESTSELLER_QUANTILE,
    high_rating_threshold: float = HIGH_RATING_THRESHOLD,
) -> View:
    """Build exactly one row per product from its latest record in each history, ordered by category and product."""
    snapshot = select_product_columns(catalog.products, "name", *_PRODUCT_COLUMNS)
    for table, update_time_column in UPDATE_TIME_COLUMNS.items():
        latest = get_latest_per_product(
            catalog.table(table), *OBSERVATION_COLUMNS[table], TIME
        )
        snapshot = snapshot.join(
            latest.withColumnRenamed(TIME, update_time_column), PRODUCT, "left"
        )
    snapshot = snapshot.join(
        get_latest_per_product(catalog.details, *_DETAIL_COLUMNS), PRODUCT, "left"
    )
    snapshot = materialize_checkpoint(_enrich_details(snapshot, catalog.sellers))

    bestseller_threshold = _bestseller_threshold(snapshot, bestseller_quantile)
    return View(
        snapshot.select(
            *_snapshot_columns(bestseller_threshold, high_rating_threshold)
        ),
        ["category_id", PRODUCT],
        snapshot.count,
    )


def _get_history_variants(catalog: Catalog, table: str) -> DataFrame:
    """Return the distinct records (variants) a history table adds to the snapshot, each with its ``copies`` count."""
    if table not in UPDATE_TIME_COLUMNS:
        return materialize_checkpoint(
            deduplicate_with_counts(
                catalog.details.select("id", PRODUCT, *_DETAIL_COLUMNS)
            )
        )
    latest = deduplicate_with_counts(get_latest_with_ties(catalog.table(table)))
    return materialize_checkpoint(
        latest.withColumnsRenamed(
            {"id": f"{table}_id", TIME: UPDATE_TIME_COLUMNS[table]}
        )
    )


def _find_skewed_products(variants: dict[str, DataFrame]) -> dict[int, list[int]]:
    """Return the variant counts per history table for the products with the largest join fan-out."""
    tagged_keys = union_by_name(
        df.select(PRODUCT, F.lit(table).alias("history"))
        for table, df in variants.items()
    )
    counts = tagged_keys.groupBy(PRODUCT).agg(
        *(F.count_if(F.col("history") == name).alias(name) for name in variants)
    )
    fan_out = math.prod(F.greatest(name, F.lit(1)).cast("double") for name in variants)
    skewed_rows = (
        counts.filter(fan_out > ROWS_PER_GRID_CELL)
        .orderBy(fan_out.desc())
        .take(get_max_grid_cells(tagged_keys.sparkSession))
    )
    return {product_id: variant_counts for product_id, *variant_counts in skewed_rows}


def iter_variant_joins(catalog: Catalog) -> Iterator[DataFrame]:
    """Join products to each history's variants in turn, yielding each result. ``weight`` is a row's number of copies."""
    variants = map_concurrently(
        catalog.products.sparkSession,
        lambda table: _get_history_variants(catalog, table),
        HISTORY_TABLES,
    )
    skewed_products = _find_skewed_products(variants)
    result = select_product_columns(catalog.products).withColumn("weight", F.lit(1))
    for step, (table, right_df) in enumerate(variants.items()):
        if table not in UPDATE_TIME_COLUMNS:
            # Defer the wide product columns to this last join. Products without details get null detail columns.
            without_details = select_product_columns(catalog.products).join(
                right_df.select(PRODUCT).distinct(), PRODUCT, "left_anti"
            )
            enriched = _enrich_details(
                union_by_name([right_df, without_details]), catalog.sellers
            )
            right_df = join_known_products(
                enriched, catalog.products, "name", *_PRODUCT_COLUMNS
            )
        skewed_key_sizes = {
            key: (math.prod(count or 1 for count in counts[:step]), counts[step])
            for key, counts in skewed_products.items()
        }
        joined = grid_join(result, right_df, PRODUCT, skewed_key_sizes)
        result = joined.withColumn(
            "weight", F.col("weight") * F.coalesce("copies", F.lit(1))
        ).drop("copies")
        yield result


def build_detail_snapshot(
    catalog: Catalog,
    bestseller_quantile: float = BESTSELLER_QUANTILE,
    high_rating_threshold: float = HIGH_RATING_THRESHOLD,
) -> View:
    """Join each product's latest price, sales and rating records to all of its detail records.

    All ties at the latest timestamp are kept, so a product with ``d`` ties in each history and ``n`` detail rows gets
    ``d * d * d * n`` rows, and the bestseller threshold is computed over those rows. Most of them are duplicates,
    which are carried as a single weighted row through the joins, JSON parsing, quantile and sort, and only exploded
    at the very end. See ``build_product_snapshot`` for a compact alternative with one row per product.
    """
    *_, joined = iter_variant_joins(catalog)
    weighted_df = materialize_checkpoint(joined)
    columns = _snapshot_columns(
        _bestseller_threshold(weighted_df, bestseller_quantile, "weight"),
        high_rating_threshold,
    )
    return _build_replicated_view(
        weighted_df,
        ["category_id", PRODUCT, "id", *(f"{name}_id" for name in UPDATE_TIME_COLUMNS)],
        columns,
    )
