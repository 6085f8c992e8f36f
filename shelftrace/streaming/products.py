"""Maintain tables with one row per product from streams of observations.

Both jobs merge each micro-batch into their stored state using max aggregations. These are independent of arrival order
and are partially aggregated before the shuffle, so hot products do not cause skew. A run observes nearly every
product, so overwriting the table costs about as much as reading the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import calendar_date
from shelftrace.operators.frames import explode_records
from shelftrace.operators.picks import union_as_structs, aggregate_structs_per_key
from shelftrace.plans.features import sales_target
from shelftrace.plans.sightings import COUNTER, PRODUCT, TIME, TIME_ORDER, dated
from shelftrace.plans.snapshot import UPDATE_TIME_COLUMNS
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.store import Changes, Replace, Store
from shelftrace.streaming.sink import StreamJob

CURRENT_STATE = "current_state"
SALES_TARGET = "sales_target"
_SALES_ENDPOINTS = "sales_ends"

_STATE_COLUMNS = {
    "price_history": ("price", "discount_rate"),
    "sales_history": (COUNTER,),
    "rating_history": ("rating_average", "review_count"),
}


def current_state_job(
    prices_df: DataFrame, sales_df: DataFrame, ratings_df: DataFrame
) -> StreamJob:
    """Maintain ``current_state``: each product's latest price, sales counter and rating, with their timestamps."""
    streams, output_cols = {}, []
    for stream_df, (table, columns) in zip(
        (prices_df, sales_df, ratings_df), _STATE_COLUMNS.items()
    ):
        streams[table] = dated(stream_df).select(PRODUCT, *TIME_ORDER, *columns)
        output_cols += [
            *(f"{table}.{name}" for name in columns),
            F.col(f"{table}.{TIME}").alias(UPDATE_TIME_COLUMNS[table]),
        ]

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        # Store the latest observations, including their ids, as auxiliary columns to merge with the next micro-batch.
        latest_df = aggregate_structs_per_key(
            store.read(CURRENT_STATE, like=batch_df.schema).union(batch_df),
            [PRODUCT],
            F.max,
        )
        state_df = latest_df.select("*", *output_cols).withColumnRenamed(
            "price", "current_price"
        )
        return {CURRENT_STATE: Replace(state_df, notes=list(_STATE_COLUMNS))}

    return StreamJob(
        CURRENT_STATE, union_as_structs(streams, [PRODUCT], TIME_ORDER), process_batch
    )


def _select_endpoint_observations(sales_df: DataFrame) -> DataFrame:
    """Return each product's observations with the highest counter on its first date and at its latest timestamp."""
    negated_epoch_day = -F.unix_date(calendar_date(F.col(TIME)))
    endpoints_df = sales_df.groupBy(PRODUCT).agg(
        F.max(F.struct(negated_epoch_day.alias("earliness"), COUNTER, TIME)).alias(
            "opening"
        ),
        F.max(F.struct(TIME, COUNTER)).alias("closing"),
    )
    exploded_endpoints = explode_records(
        {name: F.col(f"{endpoint}.{name}") for name in (TIME, COUNTER)}
        for endpoint in ("opening", "closing")
    )
    return endpoints_df.select(PRODUCT, exploded_endpoints)


def sales_target_job(sales_df: DataFrame, products_df: DataFrame) -> StreamJob:
    """Maintain ``sales_target``: units sold per product over a period that expands with the stream.

    However the period's boundaries move, only two observations per product can affect the result. These are stored as
    state, and each micro-batch recomputes the target from them.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        endpoints_df = materialize_checkpoint(
            _select_endpoint_observations(
                store.read(_SALES_ENDPOINTS, like=batch_df.schema).union(batch_df)
            )
        )
        return {
            _SALES_ENDPOINTS: Replace(endpoints_df),
            SALES_TARGET: Replace(sales_target(products_df, endpoints_df)),
        }

    return StreamJob(
        SALES_TARGET, dated(sales_df).select(PRODUCT, TIME, COUNTER), process_batch
    )
