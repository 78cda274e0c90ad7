"""Track a stream's maximum event time across micro-batches."""

from pyspark.sql import DataFrame

from roadtally.operators.timespans import get_max_timestamp
from roadtally.streaming.group import StreamGroup


class MaxEventTimeTracker:
    """Tracks the maximum event time, in epoch microseconds, that a query has seen as of each micro-batch.

    Values are persisted with the checkpoint, so a replayed micro-batch gets the same result as its first run.
    """

    def __init__(self, streams: StreamGroup, name: str):
        self._streams = streams
        self._name = name

    def after(self, batch_id: int) -> int | None:
        """Return the maximum event time as of an earlier micro-batch, or None if no rows had been seen."""
        return (
            self._streams.remember(f"{self._name}.{batch_id}", lambda: None)
            if batch_id >= 0
            else None
        )

    def advance(self, batch_id: int, batch_df: DataFrame, column: str) -> int | None:
        """Update the maximum event time from a micro-batch and return it."""

        def compute_max_event_time() -> int | None:
            return max(
                {self.after(batch_id - 1), get_max_timestamp(batch_df, column)}
                - {None},
                default=None,
            )

        return self._streams.remember(
            f"{self._name}.{batch_id}", compute_max_event_time
        )
