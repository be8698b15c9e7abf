"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes to each table."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainmart.operators.merge import merge
from chainmart.sources.files import Folder
from chainmart.sources.tables import Table


class CheckpointMismatchError(RuntimeError):
    """Raised when the tables were written from a different checkpoint, so batch IDs aren't comparable."""


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint under `path`. Restarting it there resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Spark replays the batch if the call was interrupted."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. `trigger` is passed to `DataStreamWriter.trigger` and defaults to ``availableNow``."""
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.path}/_checkpoint"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def _position(self, batch_id: int) -> dict[str, Any]:
        """Return the stream ID and batch ID that are committed atomically with a batch's rows."""
        checkpoint = Folder(self.spark, f"{self.path}/_checkpoint")
        stream_id = (
            json.loads(checkpoint.read_text("metadata"))["id"]
            if checkpoint.contains("metadata")
            else None
        )
        return {"stream_id": stream_id, "batch_id": batch_id}

    def _has_applied(self, table: Table, batch_id: int) -> bool:
        """Check whether a batch is already committed. Spark only replays the last batch, so an older ID is an error."""
        committed = table.notes()
        position = self._position(batch_id)
        if committed and (
            committed.get("stream_id") != position["stream_id"]
            or committed["batch_id"] > batch_id
        ):
            raise CheckpointMismatchError(
                f"{table.path} is at {committed} but was sent {position}. Restore the checkpoint that belongs to it, or"
                " replay the stream into a new folder."
            )
        return committed == position

    def _merge_once(
        self,
        table: Table,
        batch_id: int,
        df: DataFrame,
        keys: Sequence[str],
        combine: Callable[..., DataFrame],
    ) -> None:
        if not self._has_applied(table, batch_id):
            merge(table, df, keys, combine, **self._position(batch_id))

    def _append_once(self, table: Table, batch_id: int, df: DataFrame) -> None:
        if not self._has_applied(table, batch_id):
            table.append(df, **self._position(batch_id))
