"""Polling coverage of the catalog by section, day and product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import floor_divide, sum_or_zero
from shelftrace.functions.sections import SECTIONS, Section
from shelftrace.functions.times import calendar_date
from shelftrace.operators.frames import explode_records, union_by_name
from shelftrace.plans.series import (
    OBSERVATION_KEY,
    SECTION,
    SLOT_KEY,
    filter_to_sections,
    with_slots,
)
from shelftrace.plans.sightings import PRODUCT, TIME, join_known_products
from shelftrace.scratch import materialize_checkpoint

HISTOGRAM_BINS = 50


def _count_column_names(sections: Sequence[Section]) -> list[str]:
    return [f"{section.name}_rows" for section in sections]


def _section_row_counts(sections: Sequence[Section]) -> list[Column]:
    names = _count_column_names(sections)
    return [
        F.count_if(F.col(SECTION) == section.label).alias(name)
        for section, name in zip(sections, names)
    ]


def section_distribution(
    history: DataFrame, products: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Count history rows and distinct known products in each section, in ``any`` section and in ``none``."""
    inside_count = F.count(SECTION).alias("inside")
    outside_count = F.count_if(F.isnull(SECTION)).alias("outside")
    per_product = (
        with_slots(history, sections)
        .groupBy(PRODUCT)
        .agg(*_section_row_counts(sections), inside_count, outside_count)
    )
    labels = [*(section.label for section in sections), "any", "none"]
    report_rows = (
        {
            SECTION: label,
            "row_count": sum_or_zero(count_column),
            "product_count": F.count_if(F.col(count_column) > 0),
        }
        for label, count_column in zip(labels, per_product.columns[1:])
    )
    return join_known_products(per_product, products).agg(explode_records(report_rows))


def daily_section_coverage(
    history: DataFrame, products: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Count known products' rows per calendar date and section, and flag and count the dates with every section."""
    count_columns = _count_column_names(sections)
    day = calendar_date(F.col(TIME)).alias("section_date")
    per_product = (
        filter_to_sections(history, sections)
        .groupBy(PRODUCT, day)
        .agg(*_section_row_counts(sections))
    )
    daily_df = materialize_checkpoint(
        join_known_products(per_product, products)
        .groupBy("section_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("complete", F.array_min(F.array(*count_columns)) > 0)
    )
    totals = {"complete_days": F.count_if("complete"), "observed_days": F.count("*")}
    return daily_df.withColumns(
        {name: daily_df.agg(total).scalar() for name, total in totals.items()}
    ).orderBy("section_date")


def _select_observation_keys(
    history: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """Return the distinct keys of the cleaned series, which are enough to count its rows."""
    return filter_to_sections(history, sections).select(*OBSERVATION_KEY).distinct()


def daily_record_counts(
    history: DataFrame, products: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Count the rows of the cleaned series per business date, by section and in total."""
    observations = join_known_products(
        _select_observation_keys(history, sections), products
    )
    totals = observations.groupBy("date").agg(
        *_section_row_counts(sections), F.count("*").alias("total_rows")
    )
    return totals.orderBy("date")


def observation_frequency(
    history: DataFrame, products: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Count products by their number of observations in the cleaned series."""
    per_product = (
        _select_observation_keys(history, sections)
        .groupBy(PRODUCT)
        .agg(F.count("*").alias("observations"))
    )
    return (
        join_known_products(per_product, products)
        .groupBy("observations")
        .agg(F.count("*").alias("product_count"))
    )


def observation_histogram(
    frequency_df: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build an equal-width histogram from the result of ``observation_frequency``, including empty bins.

    The last bin includes its upper edge. If all products have the same count, the range is widened by 0.5 on each side.
    """
    frequency_df = materialize_checkpoint(frequency_df)
    min_count, max_count = frequency_df.agg(
        F.min("observations"), F.max("observations")
    ).first()
    # Doubling the values keeps binning in integer arithmetic, so a count on an edge cannot round into the wrong bin.
    scaled_min, scaled_range = (
        (2 * min_count, 2 * (max_count - min_count))
        if min_count != max_count
        else (2 * (min_count or 0) - 1, 2)
    )

    bin_index = floor_divide(
        (F.col("observations") * 2 - scaled_min) * bins, scaled_range
    )
    binned_df = frequency_df.select(
        F.least(bin_index + 1, F.lit(bins)).alias("bin_no"), "product_count"
    )
    all_bins_df = frequency_df.sparkSession.range(
        1, 1 if min_count is None else bins + 1, numPartitions=1
    ).toDF("bin_no")

    def get_upper_edge(bin_no: Column) -> Column:
        return scaled_min / 2 + bin_no * (scaled_range / 2) / bins

    counts = (
        union_by_name([binned_df, all_bins_df])
        .groupBy("bin_no")
        .agg(sum_or_zero("product_count").alias("product_count"))
    )
    edges = get_upper_edge(F.col("bin_no") - 1).alias("bin_low"), get_upper_edge(
        F.col("bin_no")
    ).alias("bin_high")
    return counts.select("bin_no", *edges, "product_count").orderBy("bin_no")


def find_missing_sections(
    history: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Return the sections with no history rows on each business date from the first polled date to the last.

    ``whole_day`` flags dates that were not polled in any section, which the daily counts omit entirely.
    """
    polled_slots = materialize_checkpoint(
        filter_to_sections(history.select(TIME).distinct(), sections)
        .select(*SLOT_KEY)
        .distinct()
    )
    date_spine = polled_slots.agg(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")
    )
    daily_df = (
        union_by_name([polled_slots, date_spine])
        .groupBy("date")
        .agg(F.collect_set(SECTION).alias("polled"))
    )
    missing_section = F.explode(
        F.array_except(F.lit([section.label for section in sections]), "polled")
    )
    is_day_missing = F.array_size("polled") == 0
    return daily_df.select(
        F.col("date").alias("business_date"),
        missing_section.alias(SECTION),
        is_day_missing.alias("whole_day"),
    )
