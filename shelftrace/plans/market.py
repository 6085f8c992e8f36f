"""Aggregate the period's sales by product, seller, brand, badge and discount, and group competing sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.json_values import parse_json
from shelftrace.functions.numbers import safe_ratio
from shelftrace.functions.product_fields import badge_codes, reporting_brand
from shelftrace.operators.components import find_connected_components
from shelftrace.operators.joins import join_lookup
from shelftrace.operators.quantiles import exact_quantiles
from shelftrace.plans.features import BEST_SELLER_COUNT, UNITS_SOLD, sales_target
from shelftrace.plans.sightings import PRODUCT, get_latest_per_product
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.tables import Catalog

DISCOUNT_BAND_WIDTH = 10


def _units_by_product(catalog: Catalog, *columns: str) -> DataFrame:
    target_df = sales_target(catalog.products, catalog.sales, "category_id", *columns)
    return target_df.select(PRODUCT, "category_id", *columns, UNITS_SOLD)


def _aggregate_totals(products: DataFrame, *group_by: str) -> DataFrame:
    return products.groupBy(*group_by).agg(
        F.count("*").alias("product_count"), F.sum(UNITS_SOLD).alias("units_sold")
    )


def _with_category_share(
    df: DataFrame, population_df: DataFrame, units_column: str
) -> DataFrame:
    """Add each row's share of its category's total ``units_column`` in ``population_df``."""
    totals = population_df.groupBy("category_id").agg(
        F.sum(units_column).alias("category_units")
    )
    share = safe_ratio(F.col(units_column), F.col("category_units"))
    return join_lookup(df, totals, "category_id").select(
        *df.columns, share.alias("category_share")
    )


def top_products_per_category(
    catalog: Catalog, count: int = BEST_SELLER_COUNT
) -> DataFrame:
    """Return the top ``count`` products in each category, with their share of its units sold."""
    products = materialize_checkpoint(_units_by_product(catalog, "name"))
    # Spark applies the row_number limit in each task before the shuffle, so a huge category does not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("category_id").orderBy(F.desc(UNITS_SOLD), PRODUCT)
    )
    top_products = products.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= count
    )
    top_products = top_products.select(
        PRODUCT, "category_id", F.col("sales_rank").cast("bigint"), "name", UNITS_SOLD
    )
    return _with_category_share(top_products, products, UNITS_SOLD)


def seller_scorecard(catalog: Catalog) -> DataFrame:
    """Return product and category counts, units sold and mean rating per seller, using each product's latest seller."""
    offers = (
        _units_by_product(catalog)
        .join(get_latest_per_product(catalog.details, "seller_id"), PRODUCT)
        .join(
            get_latest_per_product(catalog.ratings, "rating_average"), PRODUCT, "left"
        )
    )
    rating = F.col("rating_average")
    seller_metrics = offers.groupBy("seller_id").agg(
        F.count("*").alias("product_count"),
        F.count_distinct("category_id").alias("category_count"),
        F.sum(UNITS_SOLD).alias("units_sold"),
        F.avg(F.when(rating > 0, rating)).alias("mean_rating"),
    )
    sellers = catalog.sellers.select(
        "seller_id", "seller_name", "seller_total_follower"
    )
    return sellers.join(seller_metrics, "seller_id", "left").fillna(
        0, ["product_count", "category_count", "units_sold"]
    )


def brand_share(catalog: Catalog) -> DataFrame:
    """Return each brand's product count, units sold and category share. Books are grouped by their first author."""
    products = _units_by_product(catalog).join(
        get_latest_per_product(catalog.details, "brand"), PRODUCT, "left"
    )
    branded_products = products.withColumn(
        "brand_name", reporting_brand(parse_json(F.col("brand")))
    )
    brand_totals = materialize_checkpoint(
        _aggregate_totals(branded_products, "category_id", "brand_name")
    )
    return _with_category_share(brand_totals, brand_totals, "units_sold")


def badge_sales(catalog: Catalog) -> DataFrame:
    """For each badge code, compare the mean units sold of products that currently have it with all other products."""
    products = _units_by_product(catalog).join(
        get_latest_per_product(catalog.details, "badges"), PRODUCT, "left"
    )
    # Append a null code to every product to compute the catalog's grand totals in the same pass.
    codes = F.array_append(
        F.array_distinct(badge_codes(parse_json(F.col("badges")))),
        F.lit(None).cast("string"),
    )
    badge_totals = materialize_checkpoint(
        _aggregate_totals(
            products.withColumn("badge_code", F.explode(codes)), "badge_code"
        )
    )

    def get_total_without_badge(name: str) -> Column:
        return badge_totals.filter(F.isnull("badge_code")).select(
            name
        ).scalar() - F.col(name)

    return badge_totals.filter(F.isnotnull("badge_code")).withColumns(
        {
            "mean_units_with": F.col("units_sold") / F.col("product_count"),
            "mean_units_without": F.try_divide(
                get_total_without_badge("units_sold"),
                get_total_without_badge("product_count"),
            ),
        }
    )


def discount_band_sales(
    catalog: Catalog, band_width: int = DISCOUNT_BAND_WIDTH
) -> DataFrame:
    """Return product count, units sold and exact median units per category and band of the latest known discount."""
    rate = F.col("discount_rate")
    discounts = get_latest_per_product(
        catalog.prices.filter(F.isnotnull(rate)), "discount_rate"
    )
    group_keys = ("category_id", "band_start")
    products = _units_by_product(catalog).join(discounts, PRODUCT)
    banded_df = materialize_checkpoint(
        products.withColumn("band_start", rate - F.pmod(rate, band_width)).select(
            *group_keys, UNITS_SOLD
        )
    )
    return join_lookup(
        _aggregate_totals(banded_df, *group_keys),
        exact_quantiles(banded_df, UNITS_SOLD, {"median_units": 0.5}, group_keys),
        *group_keys,
    )


def seller_rival_groups(details: DataFrame) -> DataFrame:
    """Group sellers into connected components linked by shared products. A group's id is its smallest seller id.

    Each product links its sellers to the one with the smallest id (the hub), which gives the same components as linking
    all pairs.
    """
    offers = materialize_checkpoint(
        details.filter(F.col("seller_id") != 0).select(PRODUCT, "seller_id").distinct()
    )
    hubs = offers.groupBy(PRODUCT).agg(F.min("seller_id").alias("hub"))
    edges = materialize_checkpoint(
        join_lookup(offers, hubs, PRODUCT).groupBy("seller_id", "hub").count()
    )

    # Count each product only at its hub seller to avoid double counting.
    hub_product_count = F.sum(
        F.when(F.col("seller_id") == F.col("hub"), F.col("count"))
    )
    components = find_connected_components(edges, "seller_id", "hub").toDF(
        "seller_id", "root"
    )
    sellers = (
        edges.groupBy("seller_id")
        .agg(hub_product_count.alias("products"))
        .join(components, "seller_id", "left")
        .select(
            "seller_id", F.coalesce("root", "seller_id").alias("group_id"), "products"
        )
    )
    group_sizes = F.count("*").alias("group_sellers"), F.sum("products").alias(
        "group_products"
    )
    return join_lookup(
        sellers.drop("products"),
        sellers.groupBy("group_id").agg(*group_sizes),
        "group_id",
    )
