"""Regular time series built from irregularly spaced observations.

Observations are aggregated to one row per product and day before any daily window is applied, so the size of a window
partition is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelftrace.functions.numbers import sum_or_zero
from shelftrace.functions.sections import SECTIONS, Section
from shelftrace.functions.times import calendar_date, week_start
from shelftrace.operators.ordering import with_row_number
from shelftrace.operators.picks import (
    last_per_key,
    union_as_structs,
    aggregate_structs_per_key,
)
from shelftrace.operators.timeline import Timeline
from shelftrace.plans.series import OBSERVATION_KEY, SECTION, filter_to_sections
from shelftrace.plans.sightings import (
    COUNTER,
    PRODUCT,
    TIME,
    TIME_ORDER,
    get_counter_readings,
    get_daily_counters,
    dated,
    join_known_products,
)
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.tables import Catalog

_PANEL_COLUMNS = {
    "price_history": ("price", "discount_rate"),
    "sales_history": (COUNTER,),
    "rating_history": ("rating_average", "review_count"),
    "product_details": ("seller_id",),
}


def _product_day_window() -> WindowSpec:
    return Window.partitionBy(PRODUCT).orderBy("day")


def daily_units(sales: DataFrame) -> DataFrame:
    """Return ``get_daily_counters`` rows with the ``units`` sold since the product's ``previous_day`` with a counter."""
    previous_counter, previous_day = (
        F.lag(name).over(_product_day_window()) for name in ("counter", "day")
    )
    delta_columns = {
        "units": F.col("counter") - previous_counter,
        "previous_day": previous_day,
    }
    return get_daily_counters(sales).withColumns(delta_columns)


def consecutive_day_units(sales: DataFrame) -> DataFrame:
    """Return ``units`` only where the previous calendar day also has a counter, so each value covers a single day."""
    return (
        daily_units(sales)
        .filter(F.date_diff("day", "previous_day") == 1)
        .select(PRODUCT, "day", "units")
    )


def observation_panel(
    catalog: Catalog, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Combine the earliest price, sales, rating and seller observations per known product, date and section."""
    histories = {
        table_name: filter_to_sections(
            catalog.table(table_name).select(PRODUCT, *TIME_ORDER, *columns), sections
        )
        for table_name, columns in _PANEL_COLUMNS.items()
    }
    earliest_df = aggregate_structs_per_key(
        union_as_structs(histories, OBSERVATION_KEY, TIME_ORDER), OBSERVATION_KEY, F.min
    )
    value_columns = (
        f"{table_name}.{name}"
        for table_name, columns in _PANEL_COLUMNS.items()
        for name in columns
    )
    panel_df = join_known_products(earliest_df, catalog.products, "category_id")
    return panel_df.select(
        PRODUCT,
        F.col("date").alias("business_date"),
        SECTION,
        "category_id",
        *value_columns,
    )


def daily_product_panel(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per product and date from its first counter to its last, forward-filling counter and price."""
    dated_prices = dated(prices).select(
        PRODUCT, calendar_date(F.col(TIME)).alias("day"), "price", *TIME_ORDER
    )
    closing_prices = last_per_key(dated_prices, [PRODUCT, "day"], TIME_ORDER).drop(
        *TIME_ORDER
    )
    events = get_daily_counters(sales).join(closing_prices, [PRODUCT, "day"], "full")

    day = F.col("day")
    day_window = _product_day_window()
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_df = events.withColumns(
        {
            "observed": F.isnotnull("counter"),
            "next_event": F.lead(day).over(day_window),
            "last_day": F.max(F.when(F.isnotnull("counter"), day)).over(
                unbounded_window
            ),
            **{
                name: F.last(name, ignorenulls=True).over(day_window)
                for name in ("counter", "price")
            },
        }
    )
    # Expand each event to cover its own date and the gap before the next event.
    dates = F.sequence(day, F.least(F.date_sub("next_event", 1), "last_day"))
    is_gap = F.col("sales_date") != day
    return (
        filled_df.filter(F.isnotnull("counter") & (day <= F.col("last_day")))
        .withColumn("units", F.col("counter") - F.lag("counter").over(day_window))
        .withColumn("sales_date", F.explode(dates))
        .withColumns(
            {
                "observed": F.col("observed") & ~is_gap,
                "units": F.when(is_gap, 0).otherwise(F.col("units")),
            }
        )
        .select(PRODUCT, "sales_date", "observed", "counter", "units", "price")
    )


def category_sales_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold per category and date, with a rolling seven-calendar-day total and a cumulative total."""
    cumulative_window = Window.partitionBy("category_id").orderBy(
        F.unix_date("sales_date")
    )
    windows = {
        "units_7d": cumulative_window.rangeBetween(-6, 0),
        "units_to_date": cumulative_window,
    }
    return (
        join_known_products(
            daily_units(sales).filter(F.isnotnull("units")), products, "category_id"
        )
        .groupBy("category_id", F.col("day").alias("sales_date"))
        .agg(F.count("*").alias("product_count"), F.sum("units").alias("units"))
        .withColumns(
            {name: F.sum("units").over(window) for name, window in windows.items()}
        )
    )


def category_revenue(catalog: Catalog) -> DataFrame:
    """Compute weekly revenue per category, valuing each counter increase at the price as of the previous reading."""
    timeline = Timeline.of(catalog.prices, catalog.sales)
    run_prices = (
        dated(catalog.prices)
        .groupBy(PRODUCT, TIME)
        .agg(F.max_by("price", "id").alias("price"))
    )
    readings = timeline.as_of(get_counter_readings(catalog.sales), run_prices, "price")
    lagged_df = timeline.look_back(readings, {"previous": F.struct("counter", "price")})
    deltas_df = lagged_df.select(
        PRODUCT,
        TIME,
        (F.col("counter") - F.col("previous.counter")).alias("rise"),
        "previous.price",
    )
    delta = F.col("rise")
    return (
        join_known_products(
            deltas_df.filter(delta > 0), catalog.products, "category_id"
        )
        .groupBy(
            "category_id", week_start(calendar_date(F.col(TIME))).alias("week_start")
        )
        .agg(
            F.sum(delta).alias("units"),
            sum_or_zero(F.when(F.isnull("price"), delta)).alias("unpriced_units"),
            sum_or_zero(delta * F.col("price")).alias("revenue"),
        )
    )


def catalog_churn(prices: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped products per polled date, relative to the previous polled date."""
    listings = (
        dated(prices)
        .select(PRODUCT, calendar_date(F.col(TIME)).alias("day"))
        .distinct()
    )
    transitions = materialize_checkpoint(
        listings.withColumn("last_listed", F.lag("day").over(_product_day_window()))
        .groupBy("day", "last_listed")
        .count()
    )
    daily_totals = with_row_number(
        transitions.groupBy("day").agg(F.sum("count").alias("listed_count")), ["day"]
    )
    previous_totals = daily_totals.selectExpr(
        "row_no + 1 AS row_no", "day AS previous_day", "listed_count AS previous_count"
    )

    count = F.col("count")
    new_count = sum_or_zero(F.when(F.isnull("last_listed"), count))
    retained_count = sum_or_zero(
        F.when(F.col("last_listed") == F.col("previous_day"), count)
    )
    return (
        transitions.join(daily_totals.join(previous_totals, "row_no", "left"), "day")
        .groupBy(F.col("day").alias("listing_date"))
        .agg(
            F.sum(count).alias("listed_count"),
            new_count.alias("new_count"),
            retained_count.alias("kept_count"),
            (F.sum(count) - new_count - retained_count).alias("returned_count"),
            F.coalesce(F.max("previous_count") - retained_count, F.lit(0)).alias(
                "dropped_count"
            ),
        )
    )
