"""Consumer groups: independent readers of the log, each with its own durable offset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.operators.logs import entry_id
from tickloom.schemas import LOG, LONG, STRING, schema
from tickloom.sources.table import Table
from tickloom.streaming.runner import QueryHandle, for_each_batch

START_OFFSET_SCHEMA = schema(stream_name=STRING, after=schema(id_ms=LONG, id_seq=LONG))


@dataclass(frozen=True)
class ConsumerGroup:
    """A group that stores its start offsets, checkpoint and delivered entries under ``path``."""

    spark: SparkSession
    path: str

    @property
    def inbox(self) -> Table:
        """The table of entries delivered so far, each exactly once."""
        return Table(self.spark, f"{self.path}/inbox", LOG)

    @property
    def _start(self) -> Table:
        return Table(self.spark, f"{self.path}/start", START_OFFSET_SCHEMA)

    def create_at_end_of(self, log: DataFrame) -> None:
        """Start a new group after each stream's latest entry. An existing group is unchanged.

        A group that was not created this way starts from the earliest entry.
        """
        self._start.seed(
            log.groupBy("stream_name").agg(F.max(entry_id()).alias("after"))
        )

    def start_delivery(self, log: DataFrame, follow: bool = False) -> QueryHandle:
        """Stream the log entries that the group has not yet received to its inbox."""
        is_after_start = col("after").isNull() | (entry_id() > col("after"))
        pending_df = log.join(self._start.read(), "stream_name", "left").filter(
            is_after_start
        )
        return for_each_batch(
            pending_df, self.inbox.append, f"{self.path}/checkpoint", follow
        )
