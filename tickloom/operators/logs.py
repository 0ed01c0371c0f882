"""Operators on the message log table: ids, summaries, acknowledgements and retention.

An entry's id is ``(id_ms, id_seq)``, compared numerically and unique within its stream. There are
only a few streams, so to avoid skew, full entries are never grouped by stream alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.numbers import floor_div, floor_to_multiple
from tickloom.functions.times import MINUTE_MS
from tickloom.operators.ranking import (
    filter_latest_candidates,
    latest_period_bounds,
    top_k,
    top_k_per_group,
)
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.schemas import ENTRY_KEY, STOCK_STREAM, TRADE_STREAM, EntryId
from tickloom.sources.reuse import broadcast_if_small, materialize

MAX_SIZE = 2_000
TRIM_SLACK = 1_000
BATCH_SIZE = 100


def entry_id() -> Column:
    """Return the entry id as a comparable struct."""
    return struct("id_ms", "id_seq")


def is_after(after_id: EntryId) -> Column:
    """Return a predicate for ids greater than ``after_id`` that can be pushed down to the scan."""
    id_ms, id_seq = col("id_ms"), col("id_seq")
    return (id_ms > after_id.id_ms) | (
        (id_ms == after_id.id_ms) & (id_seq > after_id.id_seq)
    )


def format_entry_id(id_struct: Column) -> Column:
    """Format an entry id as ``id_ms-id_seq``."""
    return concat(
        id_struct["id_ms"].cast("string"), lit("-"), id_struct["id_seq"].cast("string")
    )


def filter_stream(log: DataFrame, stream_name: str) -> DataFrame:
    """Return the entries of one stream."""
    return log.filter(col("stream_name") == stream_name)


def _newest_first() -> list[Column]:
    return [desc("id_ms"), desc("id_seq")]


def last_id(entries: DataFrame) -> EntryId | None:
    """Return the highest entry id, or ``None`` if there are no entries."""
    latest_row = entries.select("id_ms", "id_seq").orderBy(_newest_first()).first()
    return latest_row and EntryId(*latest_row)


def assign_entry_ids(
    frames: DataFrame, stream_name: str, after_id: EntryId | None
) -> DataFrame:
    """Assign ids to frames in arrival order, all greater than ``after_id``.

    An id is the arrival millisecond and a sequence number within it. Frames that arrived before
    ``after_id`` are clamped to its millisecond, so that key may be heavily skewed.
    """
    id_ms = unix_millis("received_at")
    first_seq = lit(0)
    if after_id:
        id_ms = greatest(id_ms, lit(after_id.id_ms))
        first_seq = when(col("id_ms") == after_id.id_ms, after_id.id_seq + 1).otherwise(
            0
        )
    numbered_df = with_preceding_aggregates(
        frames.withColumn("id_ms", id_ms),
        ["id_ms"],
        ["received_at", "frame_id"],
        total={"earlier": lit(1)},
    )
    return numbered_df.select(
        "frame_id",
        lit(stream_name).alias("stream_name"),
        "id_ms",
        (col("earlier") + first_seq).alias("id_seq"),
        "payload",
    )


def tail(log: DataFrame, stream_name: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` entries of one stream, with a 1-based ``position``."""
    return top_k(
        filter_latest_candidates(filter_stream(log, stream_name), "id_ms", limit),
        _newest_first(),
        limit,
    )


def summarize_streams(
    log: DataFrame,
    max_size: int = MAX_SIZE,
    expected_streams: Sequence[str] = (TRADE_STREAM, STOCK_STREAM),
) -> DataFrame:
    """Return each stream's length, first and last id, including empty ``expected_streams``."""
    placeholders = log.sparkSession.range(1).select(
        explode(lit(list(expected_streams))).alias("stream_name")
    )
    entries = log.select("stream_name", entry_id().alias("entry"))
    return (
        entries.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("stream_name")
        .agg(
            count("entry").alias("length"),
            format_entry_id(F.min("entry")).alias("first_id"),
            format_entry_id(F.max("entry")).alias("last_id"),
            lit(max_size).alias("max_size"),
        )
    )


def pending_ids(log: DataFrame, acks: DataFrame) -> DataFrame:
    """Return the ids that no consumer has acknowledged."""
    return log.select(ENTRY_KEY).join(
        acks.select(ENTRY_KEY).distinct(), ENTRY_KEY, "left_anti"
    )


def pending_entries(log: DataFrame, acks: DataFrame) -> DataFrame:
    """Return unacknowledged entries, with ``passed_over`` set if a later entry was acknowledged.

    The anti join uses ids only, so payloads are shuffled only if the pending ids are too large to
    broadcast.
    """
    max_acked_ids = acks.groupBy("stream_name").agg(F.max(entry_id()).alias("reached"))
    has_later_ack = coalesce(col("reached") > entry_id(), lit(False))
    return (
        log.join(broadcast_if_small(pending_ids(log, acks)), ENTRY_KEY, "left_semi")
        .join(max_acked_ids, "stream_name", "left")
        .select(*ENTRY_KEY, has_later_ack.alias("passed_over"), "payload")
    )


def get_retention_cutoffs(
    log: DataFrame, max_size: int = MAX_SIZE, slack: int = TRIM_SLACK
) -> dict[str, EntryId]:
    """Return the cutoff id that retains the latest ``max_size`` entries of each oversized stream.

    A stream is oversized if it has more than ``max_size + slack`` entries.
    """
    ids = log.select(ENTRY_KEY)
    stream_bounds = latest_period_bounds(
        ids, ["stream_name"], floor_to_multiple(col("id_ms"), MINUTE_MS), max_size
    )
    oversized_streams = broadcast_if_small(
        stream_bounds.filter(col("group_rows") > max_size + slack)
    )
    candidate_ids = ids.join(oversized_streams, "stream_name").filter(
        col("id_ms") >= col("reach")
    )
    latest_ids = top_k_per_group(
        candidate_ids, ["stream_name"], _newest_first(), max_size + 1
    )
    last_dropped_ids = (
        latest_ids.filter(col("position") > max_size).select(ENTRY_KEY).collect()
    )
    return {
        name: EntryId(id_ms, id_seq + 1) for name, id_ms, id_seq in last_dropped_ids
    }


def get_first_pending_ids(log: DataFrame, acks: DataFrame) -> dict[str, EntryId]:
    """Return the oldest pending id of each stream that has one."""
    oldest_ids = (
        pending_ids(log, acks).groupBy("stream_name").agg(F.min(entry_id())).collect()
    )
    return {name: EntryId(*id_struct) for name, id_struct in oldest_ids}


def union_entries_and_acks(log: DataFrame, acks: DataFrame) -> DataFrame:
    """Union log entries and acknowledgements into rows of id, ``is_logged`` and ``acked_at``."""
    entries = log.select(*ENTRY_KEY, lit(True).alias("is_logged"))
    timestamped_acks = acks.filter(col("acked_at").isNotNull())
    ack_rows = timestamped_acks.select(
        *ENTRY_KEY, lit(False).alias("is_logged"), "acked_at"
    )
    return entries.unionByName(ack_rows, allowMissingColumns=True)


def merge_ack_state(df: DataFrame) -> DataFrame:
    """Reduce ``union_entries_and_acks`` output to one row per id, keeping the earliest ack."""
    return df.groupBy(ENTRY_KEY).agg(
        bool_or("is_logged").alias("is_logged"), F.min("acked_at").alias("acked_at")
    )


def backlog_by_minute(log: DataFrame, acks: DataFrame) -> DataFrame:
    """Count appended and acknowledged entries per stream and minute, with the running backlog."""
    entries = merge_ack_state(union_entries_and_acks(log, acks)).filter("is_logged")
    appended_ms = col("id_ms")
    acked_ms = unix_millis("acked_at")
    effective_ack_ms = when(acked_ms.isNotNull(), greatest(acked_ms, appended_ms))
    append_event = struct(appended_ms.alias("ms"), lit(None).cast("long").alias("lag"))
    ack_event = struct(
        effective_ack_ms.alias("ms"), (effective_ack_ms - appended_ms).alias("lag")
    )
    minute = timestamp_millis(floor_to_multiple(col("ms"), MINUTE_MS))
    minute_stats = (
        entries.select("stream_name", inline(array(append_event, ack_event)))
        .filter(col("ms").isNotNull())
        .groupBy("stream_name", minute.alias("minute_start"))
        .agg(
            count_if(col("lag").isNull()).alias("appended"),
            count("lag").alias("settled"),
            F.max("lag").alias("max_lag_ms"),
        )
    )
    backlog_delta = col("appended") - col("settled")
    return with_preceding_aggregates(
        materialize(minute_stats),
        ["stream_name"],
        ["minute_start"],
        total={"waiting": backlog_delta},
    ).select(
        "stream_name",
        "minute_start",
        "appended",
        "settled",
        (col("waiting") + backlog_delta).alias("backlog"),
        "max_lag_ms",
    )


def assign_strict_batches(
    validated_df: DataFrame, batch_size: int = BATCH_SIZE, first_batch_no: int = 1
) -> DataFrame:
    """Add ``batch_no`` in id order, and ``first_bad_id`` for batches with a rejected entry."""
    numbered_df = with_preceding_aggregates(
        validated_df, [], ["id_ms", "id_seq"], total={"earlier": lit(1)}
    )
    batched_df = numbered_df.withColumn(
        "batch_no", floor_div(col("earlier"), batch_size) + first_batch_no
    )
    bad_id = when(col("reason").isNotNull(), entry_id())
    first_bad_id = F.min(bad_id).over(Window.partitionBy("batch_no"))
    return batched_df.withColumn("first_bad_id", first_bad_id).drop("earlier")


def summarize_batches(batched_df: DataFrame) -> DataFrame:
    """Return one row per strict batch. ``stored`` is true exactly when no entry was rejected."""
    return batched_df.groupBy("batch_no").agg(
        format_entry_id(F.min(entry_id())).alias("first_id"),
        format_entry_id(F.max(entry_id())).alias("last_id"),
        count("*").alias("entry_count"),
        count("reason").alias("bad_count"),
        format_entry_id(F.min("first_bad_id")).alias("first_bad_id"),
        (count("reason") == 0).alias("stored"),
    )


def build_acks(entries: DataFrame, consumer: str) -> DataFrame:
    """Build acknowledgement rows for ``entries`` with the current timestamp."""
    return entries.select(
        *ENTRY_KEY,
        lit(consumer).alias("consumer"),
        current_timestamp().alias("acked_at"),
    )
