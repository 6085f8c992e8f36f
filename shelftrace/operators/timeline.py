"""Time-ordered window operations per key: lags, leads and as-of joins.

Callers first reduce their input to one or a few rows per key and timestamp. Even a hot key then has only about as many
rows as there are distinct timestamps, and while that number is modest, one window per key is both safe and the cheapest
plan. ``Timeline.of`` counts the distinct timestamps. If there are too many for one task, it splits the time range into
spans, so that each window covers one span of one key and is seeded with an aggregate of the preceding spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelftrace.functions.times import time_literal
from shelftrace.operators.frames import union_by_name
from shelftrace.scratch import materialize_checkpoint

MAX_TIMES_PER_SPAN = 1_000_000

Fold = Callable[[str], Column]


def nearest(column: str) -> Column:
    """Return a window aggregate that selects the nearest non-null value."""
    return F.last(column, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """Windows partitioned by ``key`` and ordered by the non-null ``time`` column, split into spans at ``cuts``.

    If the rows already have a span number that increases with time, pass that column's name as ``span`` instead.
    """

    key: str = "product_id"
    time: str = "crawl_timestamp"
    cuts: tuple[datetime, ...] = ()
    span: str | None = None

    @classmethod
    def of(
        cls,
        *history_dfs: DataFrame,
        key: str = "product_id",
        time: str = "crawl_timestamp",
    ) -> Timeline:
        """Build a timeline with at most roughly ``MAX_TIMES_PER_SPAN`` of the inputs' distinct timestamps per span."""
        timestamps_df = (
            union_by_name(df.select(time) for df in history_dfs).dropna().distinct()
        )
        num_spans = math.ceil(timestamps_df.count() / MAX_TIMES_PER_SPAN)
        if num_spans <= 1:
            return cls(key, time)
        probabilities = [i / num_spans for i in range(1, num_spans)]
        return cls(
            key,
            time,
            tuple(
                timestamps_df.agg(
                    F.percentile_approx(time, probabilities, 100 * num_spans)
                ).first()[0]
            ),
        )

    def look_back(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        agg_func: Fold = nearest,
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add each column in ``values``, aggregated over the key's earlier rows. ``then_by`` breaks timestamp ties."""
        return self._scan(
            df.withColumns(dict(values)), list(values), agg_func, F.asc, then_by
        )

    def look_ahead(
        self, df: DataFrame, values: Mapping[str, Column], agg_func: Fold = nearest
    ) -> DataFrame:
        """Add each column in ``values``, aggregated over the key's later rows."""
        return self._scan(
            df.withColumns(dict(values)), list(values), agg_func, F.desc, ()
        )

    def as_of(self, df: DataFrame, lookup_df: DataFrame, value: str) -> DataFrame:
        """Add ``value`` from the key's latest ``lookup_df`` row at or before each row's timestamp, or null if none.

        ``lookup_df`` must have at most one row per key and timestamp. The as-of join is implemented as a union and a
        time-ordered window, which avoids a range join.
        """
        events_df = union_by_name(
            [
                lookup_df.withColumn("_asks", F.lit(False)),
                df.withColumn("_asks", F.lit(True)),
            ]
        )
        filled_df = self.look_back(events_df, {value: F.col(value)}, then_by=["_asks"])
        return filled_df.filter("_asks").select(*df.columns, value)

    def _scan(
        self,
        df: DataFrame,
        value_cols: list[str],
        agg_func: Fold,
        sort_direction: Callable[[str], Column],
        then_by: Sequence[str],
    ) -> DataFrame:
        def aggregate_over(
            window: WindowSpec, frame_end: int = -1
        ) -> dict[str, Column]:
            return {
                name: agg_func(name).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                )
                for name in value_cols
            }

        order_by = [sort_direction(name) for name in (self.time, *then_by)]
        if not self.cuts and not self.span:
            return df.withColumns(
                aggregate_over(Window.partitionBy(self.key).orderBy(*order_by))
            )

        span_id = F.col(self.span) if self.span else self._span(0, len(self.cuts))
        with_span_df = materialize_checkpoint(df.withColumn("_span", span_id))
        span_window = Window.partitionBy(self.key, "_span")
        is_last_in_span = F.isnull(
            F.lead(self.time).over(span_window.orderBy(*order_by))
        )
        span_aggregates_df = with_span_df.withColumns(
            {
                **aggregate_over(span_window.orderBy(*order_by), 0),
                "_ends": is_last_in_span,
            }
        ).filter("_ends")
        cross_span_window = Window.partitionBy(self.key).orderBy(
            sort_direction("_span")
        )
        seeds_df = span_aggregates_df.select(
            self.key, "_span", *value_cols
        ).withColumns({**aggregate_over(cross_span_window), "_seed": F.lit(True)})
        result_df = union_by_name([with_span_df, seeds_df]).withColumns(
            aggregate_over(span_window.orderBy(F.asc_nulls_last("_seed"), *order_by))
        )
        return result_df.filter(F.isnull("_seed")).select(*df.columns)

    def _span(self, low: int, high: int) -> Column:
        """Return the number of ``cuts`` at or before the row's timestamp, by binary search from ``low`` to ``high``."""
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        is_before_cut = F.col(self.time) < time_literal(self.cuts[mid])
        return F.when(is_before_cut, self._span(low, mid)).otherwise(
            self._span(mid + 1, high)
        )
