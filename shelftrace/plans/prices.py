"""How prices move, and how sales respond."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import calendar_date
from shelftrace.operators.fixed_effects import estimate_day_effects
from shelftrace.operators.frames import explode_records
from shelftrace.operators.picks import last_per_key
from shelftrace.operators.quantiles import exact_quantiles
from shelftrace.operators.timeline import Timeline
from shelftrace.plans.panels import consecutive_day_units
from shelftrace.plans.sightings import (
    PRODUCT,
    TIME,
    TIME_ORDER,
    filter_valid_counters,
    get_counter_readings,
    dated,
    join_known_products,
)
from shelftrace.scratch import stage_to_parquet
from shelftrace.sources.tables import Catalog

# A price is an outlier if it is this many times above or below the product's median.
OUTLIER_FACTOR = 3
RESPONSE_WINDOW = timedelta(hours=72)


def _flag_price_outliers(prices: DataFrame, factor: float) -> DataFrame:
    """Every sighting with its product's exact ``median_price`` and, for an outlier, its ``direction``."""
    # Once written, the medians have a known size, so the history is only shuffled if they are too many to broadcast.
    medians = stage_to_parquet(
        exact_quantiles(prices, "price", {"median_price": 0.5}, [PRODUCT]), "medians"
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return prices.join(medians, PRODUCT).withColumn("direction", direction)


def detect_price_outliers(
    prices: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """The sightings whose price is far from the product's usual one, such as a slip of the decimal point."""
    outliers = _flag_price_outliers(prices, factor).filter(F.isnotnull("direction"))
    return outliers.select("id", PRODUCT, TIME, "price", "median_price", "direction")


def filter_valid_prices(prices: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """The dated sightings with a positive price that is no outlier, with their calendar ``day``."""
    plausible = dated(_flag_price_outliers(prices, factor)).filter(
        "direction IS NULL AND price > 0"
    )
    return plausible.select(
        PRODUCT, *TIME_ORDER, "price", calendar_date(F.col(TIME)).alias("day")
    )


def _with_previous_price(prices: DataFrame, timeline: Timeline) -> DataFrame:
    """One price per product and run, the first loaded, beside the product's ``previous_price``."""
    per_run = (
        dated(prices).groupBy(PRODUCT, TIME).agg(F.min_by("price", "id").alias("price"))
    )
    return timeline.look_back(per_run, {"previous_price": F.col("price")})


def price_intervals(prices: DataFrame) -> DataFrame:
    """The stretches in which a product kept one price. Each lasts until the next begins, and the last is open."""
    timeline = Timeline.of(prices)
    price = F.col("price")
    previous = F.col("previous_price")
    time = F.col(TIME)
    # Runs are counted from the end, so an interval's length is its start's count less that of the next start.
    steps = timeline.look_ahead(
        _with_previous_price(prices, timeline), {"later_runs": F.lit(1)}, F.sum
    )
    starts = steps.filter(~price.eqNullSafe(previous)).withColumn(
        "runs_left", F.coalesce("later_runs", F.lit(0)) + 1
    )
    intervals = timeline.look_ahead(
        starts, {"valid_to": time, "next_runs_left": F.col("runs_left")}
    )
    return intervals.select(
        PRODUCT,
        time.alias("valid_from"),
        "valid_to",
        price,
        (F.col("runs_left") - F.coalesce("next_runs_left", F.lit(0))).alias(
            "sightings"
        ),
        previous,
        F.try_divide((price - previous) * 100, previous).alias("change_rate"),
    )


def price_change_response(
    prices: DataFrame, sales: DataFrame, window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Units sold in the ``window`` before and after each price change.

    ``units_before`` is null if the counter was first read too late for it, and ``units_after`` until a reading shows
    that the window is over.
    """
    timeline = Timeline.of(prices, sales)
    changed_at = F.col("changed_at")
    changes = (
        _with_previous_price(prices, timeline)
        .filter("price != previous_price")
        .withColumnsRenamed(
            {
                TIME: "changed_at",
                "previous_price": "price_before",
                "price": "price_after",
            }
        )
    )
    moments = {
        "start": changed_at - window,
        "change": changed_at,
        "end": changed_at + window,
    }
    questions = changes.select(
        "*",
        explode_records({"moment": name, TIME: time} for name, time in moments.items()),
    )

    change_columns = (PRODUCT, "changed_at", "price_before", "price_after")
    counters = (
        timeline.as_of(questions, get_counter_readings(sales), "counter")
        .groupBy(*change_columns)
        .agg(
            *(
                F.max(F.when(F.col("moment") == name, F.col("counter"))).alias(name)
                for name in moments
            )
        )
        .join(
            filter_valid_counters(sales)
            .groupBy(PRODUCT)
            .agg(F.max(TIME).alias("last_read")),
            PRODUCT,
            "left",
        )
    )
    return counters.select(
        *change_columns,
        (F.col("change") - F.col("start")).alias("units_before"),
        F.when(
            F.col("last_read") >= moments["end"], F.col("end") - F.col("change")
        ).alias("units_after"),
    )


def daily_price_index(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's price level per day, 100 on its first.

    An average would move whenever cheap or dear products enter or leave the listings. This index fits log prices with
    an effect per product and per day, so only changes within products count.
    """
    closing = last_per_key(filter_valid_prices(prices), [PRODUCT, "day"], TIME_ORDER)
    points = join_known_products(closing, products, "category_id").withColumn(
        "log_price", F.log("price")
    )
    return estimate_day_effects(
        points, "category_id", PRODUCT, "day", "log_price"
    ).select(
        "category_id",
        F.col("day").alias("price_date"),
        F.col("units").alias("product_count"),
        (F.exp("effect") * 100).alias("price_index"),
    )


def category_price_elasticity(catalog: Catalog) -> DataFrame:
    """Per category, the slope of log daily units on log price, with an intercept for every product.

    A point is a product and day with units sold, at the day's lowest plausible price. The elasticity is null if no
    product was seen at two prices.
    """
    lowest = (
        filter_valid_prices(catalog.prices)
        .groupBy(PRODUCT, "day")
        .agg(F.min("price").alias("price"))
    )
    points = (
        consecutive_day_units(catalog.sales)
        .filter("units > 0")
        .join(lowest, [PRODUCT, "day"])
    )
    log_price = F.log("price")
    log_units = F.log("units")
    count = F.count("*")
    varies = F.min("price") < F.max("price")
    per_product = points.groupBy(PRODUCT).agg(
        count.alias("points"),
        F.when(varies, F.covar_pop(log_price, log_units) * count).alias("covariation"),
        F.when(varies, F.var_pop(log_price) * count).alias("variation"),
    )
    return (
        join_known_products(per_product, catalog.products, "category_id")
        .groupBy("category_id")
        .agg(
            count.alias("product_count"),
            F.sum("points").alias("point_count"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )
