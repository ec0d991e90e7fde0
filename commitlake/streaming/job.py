"""Base class for streaming jobs, providing query startup and an input journal."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from commitlake.sources.changelog import ChangeLog
from commitlake.sources.scratch import scratch_scope
from commitlake.sources.tables import TableLayout
from commitlake.streaming.feeds import arriving_events


class StreamJob(ABC):
    """Incrementally update the table at `location` from a stream.

    `state` is a shared directory for the streaming checkpoint and the job's state tables, which
    must be kept together. A job restarted with the same two paths resumes from its checkpoint.
    """

    feed = staticmethod(arriving_events)
    """Create the job's input stream from the Spark session and the source layer's path."""

    def __init__(self, spark: SparkSession, location: str, state: str):
        self.spark = spark
        self.location = location
        self.state = state

    @abstractmethod
    def select(self, df: DataFrame) -> DataFrame:
        """Filter and project the input. This runs in the same query plan as the source."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from `select`. Spark may replay the last one after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, or if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.select(stream_df).writeStream.foreachBatch(
            self._apply_in_own_scratch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.state}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def journal(self, schema: StructType) -> ChangeLog:
        """Return the journal of distinct input records seen so far, partitioned by `date`."""
        journal_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        return ChangeLog(
            self.spark, f"{self.state}/seen", TableLayout(journal_schema, ("date",))
        )

    def _apply_in_own_scratch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
