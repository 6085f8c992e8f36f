"""Streaming monitors for data collection: coverage per section and marketplace request outcomes.

Both need exact distinct counts regardless of late data, so each stores its underlying facts, partitioned by day, and
recomputes only the groups affected by a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.sections import SECTIONS, Section
from shelftrace.functions.times import calendar_date
from shelftrace.operators.frames import alias_columns, union_by_name
from shelftrace.operators.joins import upsert
from shelftrace.plans.responses import HTTP_OK, HTTP_THROTTLED
from shelftrace.plans.series import SECTION, filter_to_sections
from shelftrace.plans.sightings import PRODUCT, TIME
from shelftrace.schemas import REQUEST_KEYS
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.store import Append, Changes, Replace, Store
from shelftrace.streaming.sink import StreamJob, get_distinct_dates

SECTION_COVERAGE = "section_coverage"
FETCH_HEALTH = "fetch_health"

HEALTH_WINDOW = "5 minutes"


def _recompute_aggregates(
    store: Store,
    table: str,
    new_facts_df: DataFrame,
    group_cols: list[str],
    date_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Changes:
    """Append ``new_facts_df`` to the fact table for ``table``, then re-aggregate and upsert the affected groups."""
    facts_table = f"{table}_facts"
    new_facts_df = materialize_checkpoint(new_facts_df)
    # Safe to broadcast: groups are time buckets, so their number does not grow with data volume.
    affected_groups_df = F.broadcast(new_facts_df.select(*group_cols).distinct())
    stored_facts_df = store.read(
        facts_table,
        like=new_facts_df.schema,
        days=get_distinct_dates(new_facts_df, date_col),
    )
    counts_df = aggregate(
        new_facts_df.unionByName(
            stored_facts_df.join(affected_groups_df, group_cols, "left_semi")
        )
    )
    summary_df = upsert(store.read(table, like=counts_df.schema), counts_df, group_cols)
    return {
        facts_table: Append(new_facts_df, by_day=date_col),
        table: Replace(summary_df),
    }


def section_coverage_job(
    observations_df: DataFrame, sections: Sequence[Section] = SECTIONS
) -> StreamJob:
    """Maintain ``section_coverage``: row, distinct product and distinct run counts per business date and section."""
    group_cols = ["business_date", SECTION]
    sectioned_df = (
        filter_to_sections(observations_df, sections)
        .withColumnRenamed("date", "business_date")
        .select(*group_cols, PRODUCT, TIME)
    )

    def aggregate_coverage(facts_df: DataFrame) -> DataFrame:
        return facts_df.groupBy(*group_cols).agg(
            F.sum("count").alias("row_count"),
            F.count_distinct(PRODUCT).alias("product_count"),
            F.count_distinct(TIME).alias("run_count"),
        )

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        return _recompute_aggregates(
            store,
            SECTION_COVERAGE,
            batch_df.groupBy(*batch_df.columns).count(),
            group_cols,
            "business_date",
            aggregate_coverage,
        )

    return StreamJob(SECTION_COVERAGE, sectioned_df, process_batch)


def fetch_health_job(
    response_streams: Mapping[str, DataFrame], window: str = HEALTH_WINDOW
) -> StreamJob:
    """Maintain ``fetch_health``: request counts by outcome, per endpoint and time window.

    ``response_streams`` has one stream per endpoint. Responses are deduplicated, even across micro-batches.
    """
    group_cols = ["endpoint", "window_start"]
    status = F.col("status")

    def select_requests(endpoint: str) -> DataFrame:
        request_key = F.concat_ws("/", *REQUEST_KEYS[endpoint])
        columns = {
            "endpoint": endpoint,
            "window_start": F.window("fetched_at", window)["start"],
            "request": request_key,
        }
        return response_streams[endpoint].select(
            *alias_columns(columns), "run_id", status
        )

    def count_outcomes(requests_df: DataFrame) -> DataFrame:
        outcome_counts = {
            "request_count": F.count("*"),
            "ok_count": F.count_if(status == HTTP_OK),
            "throttled_count": F.count_if(status == HTTP_THROTTLED),
            "unanswered_count": F.count_if(F.isnull(status)),
            "other_count": F.count_if(~status.isin(HTTP_OK, HTTP_THROTTLED)),
        }
        return (
            requests_df.distinct()
            .groupBy(*group_cols)
            .agg(*alias_columns(outcome_counts))
        )

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        facts_df = batch_df.distinct().withColumn(
            "day", calendar_date(F.col("window_start"))
        )
        return _recompute_aggregates(
            store, FETCH_HEALTH, facts_df, group_cols, "day", count_outcomes
        )

    return StreamJob(
        FETCH_HEALTH,
        union_by_name(map(select_requests, response_streams)),
        process_batch,
    )
