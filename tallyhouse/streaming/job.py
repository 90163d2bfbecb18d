"""Base class for streaming jobs, covering table and checkpoint locations and query startup."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import literal_rows
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.storage.files import Journal, list_names
from tallyhouse.storage.table import Table
from tallyhouse.streaming.batches import MicroBatch


class StreamJob(ABC):
    """A streaming job with its own warehouse directory. On restart, it resumes from the state stored there."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = warehouse.folder("streams", self.name)
        self.checkpoint = posixpath.join(self.folder, "_checkpoint")

    def table(
        self, name: str, key: Sequence[str] = (), cluster_by: str | None = None
    ) -> Table:
        return Table(
            self.spark, posixpath.join(self.folder, name), key, cluster_by=cluster_by
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `handle`."""
        return source

    @abstractmethod
    def handle(self, batch: MicroBatch) -> None:
        """Write a micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last batch."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or run indefinitely if `every` is an interval such as '1 minute'."""
        stream_id = self._stream_id()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.handle(
                    MicroBatch(batch_df, stream_id, batch_id)
                )
            )
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )

    def drain(self, source: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(source).awaitTermination()
        if not list_names(self.spark, posixpath.join(self.checkpoint, "commits")):
            # A source with no files triggers no batch, so process an empty one to create the job's tables.
            self.handle(
                MicroBatch(
                    literal_rows(self.spark, [], **dict(self.transform(source).dtypes)),
                    "empty",
                    -1,
                )
            )
        return self.read()

    def _stream_id(self) -> str:
        """Get or create the checkpoint's ID. Tables track batch numbers by this ID, as a new checkpoint resets them."""
        journal = Journal(self.spark, posixpath.join(self.checkpoint, "identity"))
        if not journal:
            journal.append({"stream_id": f"stream-{uuid4().hex}"})
        return journal.latest()["stream_id"]
