"""Run streaming queries that write each micro-batch to each table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.commits import Commit, Progress
from tierhouse.sources.tables import Table

_WRITER = "stream"


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a given checkpoint location and trigger interval.

    Without an ``interval``, such as ``"5 minutes"``, the query uses the ``availableNow`` trigger
    and stops after processing the input available at startup.
    """

    checkpoint_path: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Progress], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its commit progress.

        On restart, Spark retries the unfinished micro-batch with the same rows and batch id.
        Writes are idempotent: tables that already committed the batch skip it; the rest apply it.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is tied to the checkpoint, so it is stable across restarts. A new
            # checkpoint resets batch ids to 0 and gets a new query id.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(
                batch_df,
                Progress(f"{_WRITER} {query_id or self.checkpoint_path}", batch_id),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(on_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def has_streaming_writes(commit: Commit) -> bool:
    """Return whether a streaming query has written to the table since it was last rebuilt."""
    return any(writer.startswith(_WRITER) for writer in commit.progress)


def get_state_table(batch_df: DataFrame, table_path: str) -> Table:
    """Return the table under ``table_path`` that persists state between micro-batches."""
    return Table(
        batch_df.sparkSession, f"{table_path.rstrip('/')}/stream_state", batch_df.schema
    )
