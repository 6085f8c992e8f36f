"""Forecast units sold: daily from each product's own time series, and weekly from one model across all products.

A forecast only uses data up to its *cutoff* date. The cutoff defaults to one week before the end of the data, so the
forecast can be backtested. Use the last date as the cutoff to forecast future sales.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import signed_log
from shelftrace.functions.times import calendar_date
from shelftrace.models.linear import LinearModel, compute_moments
from shelftrace.models.storage import load_model, save_model
from shelftrace.operators.frames import alias_columns, union_by_name
from shelftrace.plans.panels import daily_units
from shelftrace.plans.sightings import (
    PRODUCT,
    TIME,
    TIME_ORDER,
    filter_valid_counters,
    dated,
    join_known_products,
)
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.store import Store
from shelftrace.sources.tables import Catalog

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
# Exponential decay: the weight of a day's sales in a product's smoothed level halves every week.
HALF_LIFE_DAYS = 7

WEEKLY_INPUTS = (
    "weekly_level",
    "lifetime_units",
    "is_new",
    "lifetime_units_if_new",
    "log_price",
    "discount",
    "rating",
    "reviews",
)

# Without training data, the weekly model carries each product's level forward. The ridge fit shrinks towards this
# prior with the regularization strength below.
_PRIOR_SLOPES = {**dict.fromkeys(WEEKLY_INPUTS, 0.0), "weekly_level": 1.0}
_PRIOR_STRENGTH = 10.0
# Cap the decay to avoid weight underflow, and cap predictions to the range of a bigint counter.
_MAX_HALVINGS = 500
_MAX_LOG_UNITS = 43.0


def get_last_counter_date(sales_df: DataFrame) -> date | None:
    """Return the latest date with a valid sales counter for any product, or ``None`` if there is none."""
    return filter_valid_counters(sales_df).agg(calendar_date(F.max(TIME))).first()[0]


def get_backtest_cutoff(sales_df: DataFrame) -> date | None:
    """Return the latest cutoff whose full horizon can be evaluated against actuals."""
    last_date = get_last_counter_date(sales_df)
    return last_date and last_date - timedelta(days=HORIZON_DAYS)


def _build_daily_sales(sales_df: DataFrame) -> DataFrame:
    """Return daily counters with the ``units`` sold that day: null after a gap, and 0 if the counter decreased."""
    is_consecutive_day = F.date_diff("day", "previous_day") == 1
    return daily_units(sales_df).withColumn(
        "units", F.when(is_consecutive_day, F.greatest("units", F.lit(0)))
    )


def _decay_weight(cutoff: Column) -> Column:
    age_days = F.date_diff(cutoff, "day")
    return F.when(
        F.isnotnull("units") & (age_days >= 0),
        F.pow(0.5, F.least(age_days / HALF_LIFE_DAYS, F.lit(_MAX_HALVINGS))),
    )


def _smoothed_daily_level(cutoff: Column) -> Column:
    """Aggregate units up to the cutoff by exponential smoothing. The log scale dampens counter corrections."""
    return F.expm1(
        F.sum(_decay_weight(cutoff) * F.log1p("units")) / F.sum(_decay_weight(cutoff))
    )


def _value_on_day(day: Column, value_col: str) -> Column:
    return F.max(F.when(F.col("day") == day, F.col(value_col)))


def _log_error(estimate_col: str) -> Column:
    return F.log1p(estimate_col) - F.log1p("actual_units")


def forecast_daily_units(
    sales_df: DataFrame, output: Store, cutoff: date | None = None
) -> DataFrame:
    """Forecast each day of the horizon as the product's smoothed level, for products with daily units by the cutoff.

    Saves ``forecasts`` and ``errors``: the mean absolute log error of the forecast and of a naive last-value baseline.
    """
    cutoff_day = F.lit(cutoff or get_backtest_cutoff(sales_df)).cast("date")
    observed_day = F.when(
        F.isnotnull("units") & (F.col("day") <= cutoff_day), F.col("day")
    )
    actuals = F.array(
        *(
            _value_on_day(F.date_add(cutoff_day, offset), "units")
            for offset in range(1, HORIZON_DAYS + 1)
        )
    )
    products_df = (
        _build_daily_sales(sales_df)
        .groupBy(PRODUCT)
        .agg(
            _smoothed_daily_level(cutoff_day).alias("forecast_units"),
            F.max_by("units", observed_day).alias("last_units"),
            actuals.alias("actuals"),
        )
    )
    forecasts_df = materialize_checkpoint(
        products_df.filter(F.isnotnull("forecast_units"))
    ).select("*", F.posexplode("actuals").alias("position", "actual_units"))

    forecast_date = F.date_add(cutoff_day, F.col("position") + 1).alias("forecast_date")
    errors_df = forecasts_df.agg(
        F.count("actual_units").alias("scored_rows"),
        F.avg(F.abs(_log_error("forecast_units"))).alias("log_mae"),
        F.avg(F.abs(_log_error("last_units"))).alias("baseline_log_mae"),
    )
    saved = output.save(
        forecasts=forecasts_df.select(
            PRODUCT, forecast_date, "actual_units", "forecast_units"
        ),
        errors=errors_df,
    )
    log.info("Daily forecast: %s", saved.read("errors").first().asDict())
    return saved.read("forecasts")


def build_weekly_examples(catalog: Catalog, cutoff: date | None) -> DataFrame:
    """Build the ``WEEKLY_INPUTS`` and next week's units for each known product with a counter at the cutoff.

    The same pass builds examples for every earlier cutoff at weekly intervals. Histories are aggregated to one row per
    product and week, and a window over those rows computes running aggregates and forward-fills the latest values.
    """
    cutoff_day = F.lit(cutoff).cast("date")
    day = F.col("day")

    def select_observations(
        history_df: DataFrame, struct_name: str, *columns: str
    ) -> DataFrame:
        observation = F.struct(*TIME_ORDER, *columns).alias(struct_name)
        return dated(history_df).select(
            PRODUCT, calendar_date(F.col(TIME)).alias("day"), observation
        )

    history_dfs = [
        _build_daily_sales(catalog.sales),
        select_observations(catalog.prices, "offer", "price", "discount_rate"),
        select_observations(
            catalog.ratings, "review", "rating_average", "review_count"
        ),
    ]
    week_end = F.date_add(day, F.pmod(F.date_diff(cutoff_day, day), HORIZON_DAYS))
    weekly_aggs = {
        "counter": _value_on_day(F.col("cutoff_date"), "counter"),
        "weight": F.sum(_decay_weight(cutoff_day)),
        "weighted": F.sum(_decay_weight(cutoff_day) * F.log1p("units")),
        **{name: F.max(name) for name in ("offer", "review")},
    }
    daily_df = (
        union_by_name(history_dfs)
        .filter(day <= F.date_add(cutoff_day, HORIZON_DAYS))
        .withColumn("cutoff_date", week_end)
    )
    product_window = Window.partitionBy(PRODUCT).orderBy(F.unix_date("cutoff_date"))
    window_exprs = {
        "later_counter": F.max("counter").over(
            product_window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
        ),
        "level": F.expm1(
            F.sum("weighted").over(product_window)
            / F.sum("weight").over(product_window)
        ),
        **{name: F.max(name).over(product_window) for name in ("offer", "review")},
    }
    weekly_df = (
        daily_df.groupBy(PRODUCT, "cutoff_date")
        .agg(*alias_columns(weekly_aggs))
        .withColumns(window_exprs)
    )

    counter_delta = F.col("later_counter") - F.col("counter")
    log_lifetime_units = signed_log(F.col("counter"))
    is_new = F.isnull("level").cast("double")
    output_exprs = {
        "actual_units": F.when(counter_delta < 0, 0).otherwise(counter_delta),
        "weekly_level": signed_log(F.col("level") * HORIZON_DAYS),
        "lifetime_units": log_lifetime_units,
        "is_new": is_new,
        "lifetime_units_if_new": is_new * log_lifetime_units,
        "log_price": signed_log(F.col("offer.price")),
        "discount": signed_log(F.col("offer.discount_rate")),
        "rating": signed_log(F.col("review.rating_average")),
        "reviews": signed_log(F.col("review.review_count")),
    }
    examples_df = join_known_products(
        weekly_df.filter(F.isnotnull("counter")), catalog.products
    )
    return examples_df.filter(F.col("cutoff_date") <= cutoff_day).select(
        PRODUCT, "cutoff_date", *alias_columns(output_exprs)
    )


def train_weekly_model(
    examples_df: DataFrame, output: Store, cutoff: date | None
) -> Store:
    """Fit and save a ridge model of weekly log units, using ``build_weekly_examples`` rows that end by the cutoff."""
    train_df = examples_df.filter(
        (F.col("cutoff_date") < cutoff) & F.isnotnull("actual_units")
    )
    moments = compute_moments(
        train_df.withColumn("label", F.log1p("actual_units")), (*WEEKLY_INPUTS, "label")
    )
    if moments is None:
        log.warning(
            "There is no complete week to learn from, so the model extends each product's recent level"
        )
        return save_model(output, LinearModel(0.0, _PRIOR_SLOPES))
    return save_model(output, moments.fit_near(_PRIOR_SLOPES, "label", _PRIOR_STRENGTH))


def predict_weekly_units(
    examples_df: DataFrame, output: Store, cutoff: date | None
) -> DataFrame:
    """Predict the week after the cutoff from its ``build_weekly_examples`` rows, using the model saved in ``output``.

    Saves ``predictions`` and ``errors``: the root mean squared log error, with the standard deviation of the log
    actuals as a baseline.
    """
    scored_df = load_model(output).predict(
        examples_df.filter(F.col("cutoff_date") == cutoff)
    )
    predicted_units = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_UNITS))
    )
    predictions_df = materialize_checkpoint(
        scored_df.select(
            PRODUCT,
            "cutoff_date",
            "actual_units",
            predicted_units.alias("predicted_units"),
        )
    )
    errors_df = predictions_df.agg(
        F.count("actual_units").alias("scored_rows"),
        F.sqrt(F.avg(_log_error("predicted_units") ** 2)).alias("log_rmse"),
        F.stddev_pop(F.log1p("actual_units")).alias("baseline_log_rmse"),
    )
    saved = output.save(predictions=predictions_df, errors=errors_df)
    log.info("Weekly prediction: %s", saved.read("errors").first().asDict())
    return saved.read("predictions")


def forecast_weekly_units(
    catalog: Catalog, output: Store, cutoff: date | None = None
) -> DataFrame:
    """Train the weekly model and predict, checkpointing the examples so both steps share one scan of the histories."""
    cutoff = cutoff or get_backtest_cutoff(catalog.sales)
    examples_df = materialize_checkpoint(build_weekly_examples(catalog, cutoff))
    return predict_weekly_units(
        examples_df, train_weekly_model(examples_df, output, cutoff), cutoff
    )
