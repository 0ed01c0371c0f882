"""Jobs that inspect, deliver and trim the message log."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.functions.times import epoch_ms
from tickloom.operators import logs
from tickloom.plans.defaults import REPORT_TIME
from tickloom.schemas import LOG, STOCK_STREAM
from tickloom.sources import warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input, stream_input
from tickloom.sources.message_log import MessageLog
from tickloom.streaming.groups import ConsumerGroup
from tickloom.streaming.runner import await_termination
from tickloom.streaming.timeouts import ACK_TIMEOUT_MS, start_timeout_alerts_stream


def log_summary(
    spark: SparkSession, data_dir: str, *, max_size: int = logs.MAX_SIZE
) -> DataFrame:
    """Return each stream's length, first and last ID, and size limit."""
    return logs.summarize_streams(read_input(spark, data_dir, "stream_log"), max_size)


def log_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    stream_name: str = STOCK_STREAM,
    limit: int = 100,
) -> DataFrame:
    """Return the latest entries of a stream, newest first."""
    return logs.tail(read_input(spark, data_dir, "stream_log"), stream_name, limit)


def log_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unacknowledged entries, flagging those that precede their stream's highest ack."""
    log, acks = (
        read_input(spark, data_dir, name) for name in ("stream_log", "log_acks")
    )
    return logs.pending_entries(log, acks)


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer backlog and lag per stream and minute."""
    log, acks = (
        read_input(spark, data_dir, name) for name in ("stream_log", "log_acks")
    )
    return logs.backlog_by_minute(log, acks)


def log_retain_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_size: int = logs.MAX_SIZE,
    slack: int = logs.TRIM_SLACK,
) -> DataFrame:
    """Trim each stream to its latest ``max_size`` entries once it exceeds ``max_size + slack``."""
    log = _ensure_log_written(spark, data_dir, output_dir)
    log.trim(logs.get_retention_cutoffs(log.read(), max_size, slack))
    return log.read().select(LOG.names)


def log_retain_pending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim each stream up to its oldest pending entry, so no unprocessed entries are lost."""
    log = _ensure_log_written(spark, data_dir, output_dir)
    log.trim(
        logs.get_first_pending_ids(log.read(), read_input(spark, data_dir, "log_acks"))
    )
    return log.read().select(LOG.names)


def log_delete_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream_name: str = STOCK_STREAM,
) -> DataFrame:
    """Delete a stream from the log if it exists, leaving other streams unchanged."""
    log = _ensure_log_written(spark, data_dir, output_dir)
    log.delete_stream(stream_name)
    return log.read().select(LOG.names)


def stream_log_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live_since: datetime = REPORT_TIME,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Deliver the log to two consumer groups: ``archive`` in full, ``live`` from ``live_since``."""
    base_dir = resolve_output_dir(spark, output_dir)
    groups = {
        name: ConsumerGroup(spark, f"{base_dir}/groups/{name}")
        for name in ("archive", "live")
    }
    log = read_input(spark, data_dir, "stream_log")
    groups["live"].create_at_end_of(log.filter(col("id_ms") < epoch_ms(live_since)))

    entries = stream_input(spark, data_dir, "stream_log", max_files)
    await_termination(
        *[group.start_delivery(entries, follow) for group in groups.values()]
    )
    delivered_dfs = [
        group.inbox.read().select(lit(name).alias("group_name"), "*")
        for name, group in groups.items()
    ]
    return reduce(DataFrame.unionByName, delivered_dfs)


def stream_ack_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_ms: int = ACK_TIMEOUT_MS,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a table of alerts for entries not acknowledged within ``timeout_ms``."""
    log, acks = (
        stream_input(spark, data_dir, name, max_files)
        for name in ("stream_log", "log_acks")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/ack_alerts"
    return (
        start_timeout_alerts_stream(log, acks, path, timeout_ms, follow)
        .result()
        .drop("day")
    )


def _ensure_log_written(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> MessageLog:
    log = warehouse.log_table(spark, resolve_output_dir(spark, output_dir))
    log.seed(read_input(spark, data_dir, "stream_log"))
    return log
