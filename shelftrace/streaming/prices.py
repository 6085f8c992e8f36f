"""Build the cleaned price series and price-drop alerts from a stream of price observations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.sections import SECTIONS, Section
from shelftrace.operators.picks import first_per_key, last_per_key
from shelftrace.operators.timeline import Timeline
from shelftrace.plans.series import OBSERVATION_KEY, filter_to_sections
from shelftrace.plans.sightings import (
    PRODUCT,
    TIME,
    TIME_ORDER,
    dated,
    join_known_products,
)
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.store import Append, Changes, Replace, Store
from shelftrace.streaming.sink import StreamJob, get_distinct_dates

PRICE_SERIES = "price_series"
PRICE_DROPS = "price_drops"
_LAST_PRICES = "last_fresh_prices"

MIN_DROP_PERCENT = 10

_MIN_ID_SENTINEL = -(2**63)


def price_series_job(
    prices_df: DataFrame, products_df: DataFrame, sections: Sequence[Section] = SECTIONS
) -> StreamJob:
    """Maintain ``price_series``: the earliest observation per known product, business date and section.

    Each micro-batch is merged into the affected date partitions, so a late-arriving observation with an earlier
    timestamp replaces the stored one.
    """
    sectioned_df = filter_to_sections(prices_df, sections).select(
        *OBSERVATION_KEY, "id", TIME, "price", "discount_rate"
    )

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        stored_df = store.read(
            PRICE_SERIES,
            like=batch_df.schema,
            days=get_distinct_dates(batch_df, "date"),
        )
        earliest_df = first_per_key(
            stored_df.union(batch_df), OBSERVATION_KEY, TIME_ORDER
        )
        return {
            PRICE_SERIES: Replace(
                join_known_products(earliest_df, products_df), by_day="date"
            )
        }

    return StreamJob(PRICE_SERIES, sectioned_df, process_batch)


def price_drops_job(
    prices_df: DataFrame, min_drop_percent: int = MIN_DROP_PERCENT
) -> StreamJob:
    """Append to ``price_drops`` each in-order observation priced at least ``min_drop_percent`` below the previous one.

    An observation is *in order* if its timestamp is later than those of all earlier arrivals for its product. Only
    these are compared, which excludes replays, duplicate listings and late runs. Within a micro-batch, ids define the
    arrival order. A price of 0 raises no alert.

    Each product's latest in-order observation is stored in a state table and added to the next micro-batch as its first
    arrival. Unlike per-key streaming state, this lets a hot key be pre-aggregated to one row per run before the shuffle.
    """
    max_price_ratio = Fraction(100 - min_drop_percent, 100)
    price, arrival_id = F.col("price"), F.col("id")
    is_price_drop = (price > 0) & (
        price * max_price_ratio.denominator
        <= F.col("previous_price") * max_price_ratio.numerator
    )

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        state_df = store.read(_LAST_PRICES, like=batch_df.schema).withColumn(
            "id", F.lit(_MIN_ID_SENTINEL)
        )
        deduplicated_df = materialize_checkpoint(
            batch_df.unionByName(state_df)
            .groupBy(PRODUCT, TIME)
            .agg(
                F.min(arrival_id).alias("id"),
                F.min_by(price, arrival_id).alias("price"),
            )
        )
        timeline = Timeline.of(deduplicated_df)
        lookahead_df = timeline.look_ahead(
            deduplicated_df, {"first_later_arrival": arrival_id}, F.min
        )
        in_order_df = lookahead_df.filter(
            "first_later_arrival IS NULL OR id < first_later_arrival"
        ).select(*batch_df.columns)
        lagged_df = materialize_checkpoint(
            timeline.look_back(
                in_order_df, {"previous_price": price, "previous_time": F.col(TIME)}
            )
        )
        last_prices_df = last_per_key(
            lagged_df.select(*batch_df.columns), [PRODUCT], [TIME]
        )
        return {
            PRICE_DROPS: Append(lagged_df.filter(is_price_drop)),
            _LAST_PRICES: Replace(last_prices_df),
        }

    return StreamJob(
        PRICE_DROPS,
        dated(prices_df).select("id", PRODUCT, TIME, "price"),
        process_batch,
    )
