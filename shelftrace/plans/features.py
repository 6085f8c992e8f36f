"""Build the prediction target (units sold in the observed period) and its features.

The marketplace exposes only a cumulative count of units sold. The target is that counter's growth from the period's
first calendar date to its last timestamp. Each history table is aggregated to one row per product before any join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import to_hundredths
from shelftrace.functions.times import time_literal, whole_days_between
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.operators.ordering import get_top_n_rows
from shelftrace.plans.sightings import (
    COUNTER,
    PRODUCT,
    TIME,
    TIME_ORDER,
    select_product_columns,
)
from shelftrace.sources.tables import Catalog

UNITS_SOLD = "quantity_sold_in_period"
TARGET_COLUMNS = ("qty_old", "qty_new", UNITS_SOLD)
BEST_SELLER_COUNT = 10


@dataclass(frozen=True)
class Period:
    """The first and last timestamps of a sales history. Both are ``None`` if no row has a timestamp."""

    first: datetime | None
    last: datetime | None

    @property
    def end_of_first_day(self) -> datetime | None:
        return self.first and datetime.combine(self.first.date(), time.max)


def period_bounds(sales: DataFrame) -> DataFrame:
    """Return one row with the ``first_time`` and ``last_time`` of the sales history, including unknown products."""
    return sales.agg(F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time"))


def get_sales_period(sales: DataFrame) -> Period:
    """Collect the period bounds as constants, so Parquet predicate pushdown can skip the runs in between."""
    return Period(*period_bounds(sales).first())


def period_endpoints(sales: DataFrame, period: Period) -> DataFrame:
    """Return each product's maximum counter on the first date (``qty_old``) and at the last timestamp (``qty_new``)."""
    is_opening = F.col(TIME) <= time_literal(period.end_of_first_day)
    is_closing = F.col(TIME) == time_literal(period.last)
    counter = F.col(COUNTER)
    return (
        sales.filter(is_opening | is_closing)
        .groupBy(PRODUCT)
        .agg(
            F.max(F.when(is_opening, counter)).alias("qty_old"),
            F.max(F.when(is_closing, counter)).alias("qty_new"),
        )
    )


def sales_target(
    products: DataFrame, sales: DataFrame, *columns: str, period: Period | None = None
) -> DataFrame:
    """Return every product with the given product table ``columns`` and its units sold in the period.

    A product missing on the first date starts from a counter of 0, one missing from the last run has 0 units sold,
    and a counter that decreased gives negative units.
    """
    endpoints = period_endpoints(sales, period or get_sales_period(sales))
    opening_qty = F.coalesce("qty_old", F.lit(0))
    closing_qty = F.coalesce("qty_new", opening_qty)
    return (
        select_product_columns(products, *columns)
        .join(endpoints, PRODUCT, "left")
        .withColumns(
            {
                "qty_old": opening_qty,
                "qty_new": closing_qty,
                UNITS_SOLD: closing_qty - opening_qty,
            }
        )
    )


def price_endpoints(prices: DataFrame) -> DataFrame:
    """Return each product's own first (``price_old``) and last (``price_new``) price. Null timestamps sort last."""
    sort_key = F.struct(F.isnull(TIME), *TIME_ORDER)
    return prices.groupBy(PRODUCT).agg(
        F.min_by("price", sort_key).alias("price_old"),
        F.max_by("price", sort_key).alias("price_new"),
    )


def observed_endpoints(catalog: Catalog) -> DataFrame:
    """Return every product's counters and prices at the start and end of the period, without imputing nulls.

    ``target_basis`` indicates which counters were observed: ``both``, ``opening``, ``closing`` or ``none``. The sales
    target is measured rather than imputed only for ``both``.
    """
    has_opening = F.isnotnull("qty_old")
    has_closing = F.isnotnull("qty_new")
    basis = (
        F.when(has_opening & has_closing, "both")
        .when(has_opening, "opening")
        .when(has_closing, "closing")
        .otherwise("none")
    )
    return (
        select_product_columns(catalog.products)
        .join(
            period_endpoints(catalog.sales, get_sales_period(catalog.sales)),
            PRODUCT,
            "left",
        )
        .join(price_endpoints(catalog.prices), PRODUCT, "left")
        .withColumn("target_basis", basis)
    )


def get_max_ratings(ratings: DataFrame) -> DataFrame:
    """Return each product's maximum review count and maximum rating, which may come from different rows."""
    return ratings.groupBy(PRODUCT).agg(
        *(F.max(name).alias(name) for name in ("review_count", "rating_average"))
    )


def build_feature_table(
    catalog: Catalog, as_of: datetime, period: Period | None = None
) -> DataFrame:
    """Build one row per product with the target, price change, price elasticity and reviews per day.

    ``price_change_rate`` is a percentage. ``price_elasticity`` is the counter's relative growth over the relative price
    change; it is 0 if the opening counter is not positive, the price is unchanged, or the price rose from 0.
    ``review_density`` divides reviews by the product's age in whole days at ``as_of``, treating an age of 0 as 1.
    """
    joined_df = (
        sales_target(
            catalog.products, catalog.sales, "name", "created_at", period=period
        )
        .join(price_endpoints(catalog.prices), PRODUCT, "left")
        .join(get_max_ratings(catalog.ratings), PRODUCT, "left")
    )
    old_price = F.col("price_old")
    new_price = F.col("price_new")
    opening_qty = F.col("qty_old")
    price_change = F.try_divide(new_price - old_price, old_price)
    has_zero_elasticity = (
        (opening_qty <= 0) | (price_change == 0) | ((old_price == 0) & (new_price != 0))
    )
    elasticity = F.when(has_zero_elasticity, 0.0).otherwise(
        F.try_divide(F.try_divide(UNITS_SOLD, opening_qty), price_change)
    )
    review_count = F.coalesce("review_count", F.lit(0))
    age_days = whole_days_between(F.col("created_at"), time_literal(as_of))
    return joined_df.select(
        PRODUCT,
        "name",
        "created_at",
        *TARGET_COLUMNS,
        old_price,
        new_price,
        to_hundredths(price_change * 100).alias("price_change_rate"),
        to_hundredths(elasticity).alias("price_elasticity"),
        review_count.alias("review_count"),
        to_hundredths(
            review_count / F.when(age_days == 0, 1).otherwise(age_days)
        ).alias("review_density"),
    )


def rank_best_sellers(
    target_df: DataFrame, count: int = BEST_SELLER_COUNT
) -> DataFrame:
    """Return the top ``count`` rows by units sold, with ``sales_rank`` first. Ties go to the smaller product id."""
    return get_top_n_rows(
        target_df, [-F.col(UNITS_SOLD), F.col(PRODUCT)], count, "sales_rank"
    )


def rank_best_sellers_with_prices(
    catalog: Catalog, count: int = BEST_SELLER_COUNT
) -> DataFrame:
    """Return the period's best sellers with their first and last price, pushing their ids down to the price scan."""
    ranking = rank_best_sellers(
        sales_target(catalog.products, catalog.sales, "name"), count
    )
    top_rows = ranking.collect()
    prices = price_endpoints(
        catalog.prices.filter(F.col(PRODUCT).isin([row[PRODUCT] for row in top_rows]))
    )
    # Both sides of the join have at most ``count`` rows.
    joined_df = create_local_dataframe(
        ranking.sparkSession, top_rows, ranking.schema
    ).join(F.broadcast(prices), PRODUCT, "left")
    return (
        joined_df.select(*ranking.columns, "price_old", "price_new")
        .orderBy("sales_rank")
        .limit(count)
    )
