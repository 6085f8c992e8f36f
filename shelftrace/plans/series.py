"""Clean a raw history table into a regular time series with one row per product, business date and crawl section.

Raw history tables contain duplicates: a run was loaded twice (a *replay*), a product was listed twice in a run, or a
section was crawled twice. In addition, night section crawls can start after midnight, so their calendar date can be
one day later than their business date.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import evaluate_once
from shelftrace.functions.numbers import sum_or_zero
from shelftrace.functions.sections import (
    SECTIONS,
    Section,
    business_date,
    section_label,
)
from shelftrace.functions.times import calendar_date, epoch_micros, time_of_day
from shelftrace.operators.frames import explode_records, alias_columns
from shelftrace.operators.picks import deduplicate_with_counts
from shelftrace.plans.sightings import PRODUCT, TIME, TIME_ORDER, select_product_columns

SECTION = "crawl_section"
SLOT_KEY = ("date", SECTION)
OBSERVATION_KEY = (PRODUCT, *SLOT_KEY)

# Which record to keep per observation key: the earliest, the latest, or ("alone") only a sole distinct record.
KeepStrategy = Literal["first", "last", "alone"]
_KEEP_AGGREGATES = {"first": F.min, "last": F.max, "alone": F.min}


def with_slots(history: DataFrame, sections: Sequence[Section] = SECTIONS) -> DataFrame:
    """Add each record's business ``date`` and its ``crawl_section``, which is null outside all sections."""
    micros = F.col("_micros")
    slot_columns = {
        "date": business_date(micros, sections),
        SECTION: section_label(micros, sections),
    }
    return (
        history.withColumn("_micros", evaluate_once(epoch_micros(F.col(TIME))))
        .withColumns(slot_columns)
        .drop("_micros")
    )


def filter_to_sections(
    history: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Return the records that fall within a crawl section, with their ``date`` and ``crawl_section``."""
    return with_slots(history, sections).filter(F.isnotnull(SECTION))


def group_observations(
    history: DataFrame,
    products: DataFrame | None = None,
    keep: KeepStrategy = "first",
    sections: Sequence[Section] = SECTIONS,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Group by product, date and section, returning the selected record as ``sighting`` along with record counts.

    No groups are filtered out, so the result can feed both ``build_series`` and ``summarize_cleaning_steps``. If
    ``products`` is given, product and category names are added and ``known`` flags whether the product exists. If ids
    are not unique, the ``tie_breakers`` columns order records with the same timestamp and id, nulls last.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {', '.join(_KEEP_AGGREGATES)}, not {keep!r}"
        )
    value_columns = [
        name for name in history.columns if name not in (PRODUCT, *TIME_ORDER)
    ]
    tie_break_keys = (
        F.struct(F.isnull(name), name).alias(f"_by_{name}") for name in tie_breakers
    )
    groups = (
        with_slots(deduplicate_with_counts(history), sections)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            _KEEP_AGGREGATES[keep](
                F.struct(*TIME_ORDER, *tie_break_keys, *value_columns)
            ).alias("picked"),
            F.sum("copies").alias("sightings"),
            F.count("*").alias("distinct_sightings"),
            F.count_if(calendar_date(F.col(TIME)) != F.col("date")).alias("moved_back"),
        )
    )

    name_columns, is_known = [], F.lit(True)
    if products is not None:
        product_lookup = select_product_columns(
            products, "name", "category_name"
        ).withColumn("listed", F.lit(True))
        groups = groups.join(product_lookup, PRODUCT, "left")
        name_columns = [F.col("name").alias("product_name"), "category_name"]
        is_known = F.isnotnull("listed")

    selected_record = F.struct(
        "picked.id",
        PRODUCT,
        *name_columns,
        *(f"picked.{name}" for name in (*value_columns, TIME)),
    )
    is_kept = F.col("distinct_sightings") == 1 if keep == "alone" else True
    result_columns = alias_columns(
        {"sighting": selected_record, "known": is_known, "kept": is_kept}
    )
    return groups.select(
        *OBSERVATION_KEY,
        *result_columns,
        "sightings",
        "distinct_sightings",
        "moved_back",
    )


def build_series(groups: DataFrame) -> DataFrame:
    """Return the cleaned series: each kept record with its business ``date``, section, calendar date and time of day."""
    timestamp = F.col(f"sighting.{TIME}")
    valid_groups = groups.filter(F.col("known") & F.col("kept") & F.isnotnull(SECTION))
    return valid_groups.select(
        "sighting.*",
        *SLOT_KEY,
        calendar_date(timestamp).alias("section_date"),
        time_of_day(timestamp).alias("time"),
    )


def summarize_cleaning_steps(groups: DataFrame) -> DataFrame:
    """Return one row per cleaning step, with the number of rows it removed or changed."""
    is_known = F.col("known")
    is_usable = is_known & F.isnotnull(SECTION)
    totals = groups.agg(
        sum_or_zero("sightings").alias("raw"),
        sum_or_zero(F.when(is_known, F.col("sightings"))).alias("known"),
        sum_or_zero(F.when(is_usable, F.col("sightings"))).alias("usable"),
        sum_or_zero(F.when(is_usable, F.col("distinct_sightings"))).alias("distinct"),
        sum_or_zero(F.when(is_usable, F.col("moved_back"))).alias("moved"),
        F.count_if(is_usable & F.col("kept")).alias("kept"),
    )
    steps = [
        ("known_product", "raw", "known"),
        ("in_section", "known", "usable"),
        ("replay_dedup", "usable", "distinct"),
        ("night_shift", "distinct", "distinct"),
        ("section_dedup", "distinct", "kept"),
    ]
    return totals.select(
        explode_records(
            {
                "step_no": F.lit(step_no).cast("bigint"),
                "step_name": name,
                "rows_before": F.col(before),
                "rows_after": F.col(after),
                "rows_removed": F.col(before) - F.col(after),
                "rows_changed": F.col("moved") if name == "night_shift" else 0,
            }
            for step_no, (name, before, after) in enumerate(steps, start=1)
        )
    )


def find_products_with_excess_rows(series: DataFrame) -> DataFrame:
    """Return products with more rows than the series has (date, section) slots. Empty for a cleaned series."""
    slot_count = series.select(*SLOT_KEY).distinct().agg(F.count("*")).scalar()
    return series.groupBy(PRODUCT).count().filter(F.col("count") > slot_count)


def count_duplicates_by_cause(
    history: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Count each slot's duplicate product rows by cause: exact copies, conflicting listings and extra runs."""
    distinct_records = filter_to_sections(deduplicate_with_counts(history), sections)
    counts_per_crawl = distinct_records.groupBy(*OBSERVATION_KEY, TIME).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants")
    )
    row_count = F.sum("rows")
    distinct_count = F.sum("variants")
    crawl_count = F.count("*")
    product_count = F.count_distinct(PRODUCT)
    return counts_per_crawl.groupBy(F.col("date").alias("business_date"), SECTION).agg(
        row_count.alias("row_count"),
        product_count.alias("product_count"),
        (row_count - distinct_count).alias("exact_copies"),
        (distinct_count - crawl_count).alias("conflicting_listings"),
        (crawl_count - product_count).alias("extra_run_rows"),
    )
