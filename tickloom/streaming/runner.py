"""Start streaming queries, retry their batches, and shut them down gracefully."""

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

WRITE_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 0.5
POLL_INTERVAL = "10 seconds"
STOP_GRACE_SECONDS = 60

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryHandle:
    """A started query. It ends after processing all available input, unless ``follows`` is set."""

    query: StreamingQuery
    follows: bool

    def stop(self) -> None:
        """Stop after the current batch. On timeout, it is interrupted and replayed on restart."""
        deadline = time.monotonic() + STOP_GRACE_SECONDS
        while self.query.status["isTriggerActive"] and time.monotonic() < deadline:
            time.sleep(0.05)
        self.query.stop()


@dataclass(frozen=True)
class LiveTable:
    """A function to ``read`` a table's current snapshot, and the query that updates the table."""

    read: Callable[[], DataFrame]
    run: QueryHandle

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows."""
        await_termination(self.run)
        return self.read()


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    follow: bool,
) -> QueryHandle:
    """Call ``write_batch(batch_df, load)`` for every micro-batch, with up to three attempts.

    ``load`` is an idempotency key: unique per batch and stable across retries and replays. Tables
    skip loads that they have already committed, so each batch takes effect exactly once.
    """

    def write_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            try:
                write_batch(batch_df, f"{query_id}#{batch_id}")
                return
            except Exception:
                if attempt == WRITE_ATTEMPTS:
                    raise
                logger.warning(
                    "batch %d failed and will be tried again", batch_id, exc_info=True
                )
                time.sleep(RETRY_DELAY_SECONDS)

    writer = stream_df.writeStream.foreachBatch(write_with_retries).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
    return QueryHandle(writer.trigger(**trigger).start(), follow)


def await_termination(*handles: QueryHandle) -> None:
    """Wait for the queries to terminate, and stop them all if one fails.

    If any query is in follow mode, SIGINT or SIGTERM triggers a graceful shutdown. Otherwise the
    signal aborts the program as usual, so that partial output is never mistaken for a final result.
    """
    try:
        with _capture_stop_signals(
            listen=any(handle.follows for handle in handles)
        ) as stop_requested:
            while not stop_requested.is_set():
                if all([handle.query.awaitTermination(0.5) for handle in handles]):
                    return
        for handle in handles:
            handle.stop()
    finally:
        for handle in handles:
            if handle.query.isActive:
                handle.query.stop()


@contextmanager
def _capture_stop_signals(listen: bool) -> Iterator[threading.Event]:
    stop_requested = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signals = (signal.SIGINT, signal.SIGTERM) if listen and is_main_thread else ()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
