"""Exactly-once delivery of micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelftrace.errors import MissingInputError
from shelftrace.sources.filesystem import Location
from shelftrace.sources.store import Changes, Store


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``step`` function that converts each micro-batch into changes to a store.

    The batch id is committed atomically with the changes, so a batch that Spark replays after a restart is detected
    and skipped. The streaming checkpoint is located inside the store to keep the two in sync.
    """

    name: str
    stream: DataFrame
    step: Callable[[DataFrame, Store], Changes]

    def start(self, store_path: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. It triggers every ``interval`` (e.g. ``"1 minute"``) or, if unset, stops once caught up."""
        store = Store.open(self.stream.sparkSession, store_path)
        checkpoint = Location(store.spark, f"{store.path}/_streams/{self.name}")
        if self._counter in store.counters and not checkpoint.exists():
            # Without the checkpoint, batch ids would restart at 0 and new batches would be skipped as already committed.
            raise MissingInputError(
                f"{store.path} holds batches of {self.name}, but {checkpoint.path} is gone"
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(
                lambda batch_df, batch_id: self._commit(batch_df, batch_id, store_path)
            )
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, store_path: str) -> Store:
        """Process all available data and return the resulting store version."""
        self.start(store_path).awaitTermination()
        return Store.open(self.stream.sparkSession, store_path)

    @property
    def _counter(self) -> str:
        return f"{self.name}.batch"

    def _commit(self, batch_df: DataFrame, batch_id: int, store_path: str) -> None:
        store = Store.open(batch_df.sparkSession, store_path)
        if batch_id > store.counters.get(self._counter, -1):
            store.commit(
                self.step(batch_df, store), {self._counter: batch_id}
            ).consolidate()


def get_distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct dates in ``date_col`` to the driver."""
    return [day for (day,) in df.select(date_col).distinct().collect()]
