"""Detect events that distort a product's sales figures: counter decreases and seller changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.frames import alias_columns
from shelftrace.operators.timeline import Timeline
from shelftrace.plans.features import UNITS_SOLD, sales_target
from shelftrace.plans.sightings import PRODUCT, TIME, get_counter_readings, dated


def _classify_readings(sales: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each counter reading with its previous and next values, classifying any decrease in ``kind``."""
    counter = F.col("counter")
    previous_counter = F.col("previous_counter")
    readings = timeline.look_back(
        get_counter_readings(sales), {"previous_counter": counter}
    )
    recovers = F.col("next_counter") >= previous_counter
    kind = F.when(recovers, "glitch").when(~recovers, "recount").otherwise("undecided")
    return timeline.look_ahead(readings, {"next_counter": counter}).withColumn(
        "kind", F.when(counter < previous_counter, kind)
    )


def detect_counter_decreases(sales: DataFrame) -> DataFrame:
    """Return the readings where a product's cumulative sales counter is lower than its previous reading.

    ``kind`` is ``glitch`` if the next reading recovers to the previous level, ``recount`` if it does not, and
    ``undecided`` if there is no next reading yet. A glitch at either end of the period skews the sales target.
    """
    return _classify_readings(sales, Timeline.of(sales)).filter(F.isnotnull("kind"))


def reconcile_target(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each product's ``corrected_units``: its summed counter increases, ignoring glitch and undecided readings.

    The result exceeds the uncorrected target by ``recounted_units`` (permanent decreases) plus ``endpoint_units`` (the
    error from reading the counter only on the period's first date and at its last timestamp).
    """
    timeline = Timeline.of(sales)
    valid_counter = F.col("kept_counter")
    counter_if_valid = F.when(
        F.isnull("kind") | (F.col("kind") == "recount"), F.col("counter")
    )
    readings = timeline.look_back(
        _classify_readings(sales, timeline).withColumn(
            "kept_counter", counter_if_valid
        ),
        {"before": valid_counter},
    )
    delta = valid_counter - F.col("before")
    valid_time = F.when(F.isnotnull(valid_counter), F.col(TIME))
    counts = {
        "kept_readings": F.count(valid_counter),
        "dropped_readings": F.count_if(F.isnull(valid_counter)),
    }
    endpoints = {
        "first_counter": F.min_by(valid_counter, valid_time),
        "last_counter": F.max_by(valid_counter, valid_time),
    }
    sums = {
        "recounted_units": F.sum(F.when(delta < 0, -delta)),
        "corrected_units": F.sum(F.when(delta > 0, delta)),
    }
    counter_stats = readings.groupBy(PRODUCT).agg(
        *alias_columns(counts | endpoints | sums)
    )

    joined_df = (
        sales_target(products, sales, "name")
        .join(counter_stats, PRODUCT, "left")
        .fillna(0, [*counts, *sums])
    )
    endpoint_units = (
        F.col("corrected_units") - F.col("recounted_units") - F.col(UNITS_SOLD)
    ).alias("endpoint_units")
    return joined_df.select(
        PRODUCT, "name", *counts, *endpoints, UNITS_SOLD, endpoint_units, *sums
    )


def detect_seller_changes(details: DataFrame) -> DataFrame:
    """Return the crawl runs in which a product's seller changed. Runs without an offer are skipped.

    If a product has several sellers in one run, the row that was loaded first is used.
    """
    offers = dated(details).filter(F.col("seller_id") != 0)
    seller_per_run = offers.groupBy(PRODUCT, TIME).agg(
        F.min_by("seller_id", "id").alias("seller_id")
    )
    lag_columns = {
        "previous_seller_id": F.col("seller_id"),
        "previous_time": F.col(TIME),
    }
    return (
        Timeline.of(details)
        .look_back(seller_per_run, lag_columns)
        .filter("seller_id != previous_seller_id")
    )
