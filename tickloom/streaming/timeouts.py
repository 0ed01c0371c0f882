"""Alerts for log entries that were not acknowledged in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, when

from tickloom.functions.times import MINUTE_MS, date_of_ms
from tickloom.operators.logs import union_entries_and_acks, merge_ack_state
from tickloom.schemas import DATE, ENTRY_KEY, LONG, STRING, schema
from tickloom.sources.table import Table
from tickloom.streaming.merged import MergeOnReadTable, build_clock_update, clock_ms
from tickloom.streaming.runner import LiveTable, for_each_batch

ACK_TIMEOUT_MS = MINUTE_MS
ALERTS_SCHEMA = schema(
    stream_name=STRING, id_ms=LONG, id_seq=LONG, deadline_ms=LONG, day=DATE
)


def start_timeout_alerts_stream(
    log: DataFrame,
    acks: DataFrame,
    path: str,
    timeout_ms: int = ACK_TIMEOUT_MS,
    follow: bool = False,
) -> LiveTable:
    """Start a stream that emits one alert per entry not acknowledged by its deadline.

    An alert fires once the log's event time passes the deadline. Only unmatched entries and acks
    are kept in state, and they may arrive in either order: an alert is retracted if an on-time ack
    arrives late. Only retractions rewrite a daily alert partition; new alerts are appended.
    """
    spark = log.sparkSession
    deadline_ms = col("id_ms") + timeout_ms
    on_time_acks_df = acks.filter(col("acked_at") <= timestamp_millis(deadline_ms))
    events_df = union_entries_and_acks(log, on_time_acks_df)
    state_table = Table(
        spark,
        f"{path}/_unmatched",
        _get_unmatched_rows(events_df).schema,
        "day",
        ENTRY_KEY,
    )
    unmatched_table = MergeOnReadTable(state_table, _get_unmatched_rows)
    alerts_table = Table(spark, path, ALERTS_SCHEMA, "day", ENTRY_KEY)

    def update_alerts(batch_df: DataFrame, load_id: str) -> None:
        min_id_ms, max_id_ms, max_logged_ms = batch_df.agg(
            F.min("id_ms"), F.max("id_ms"), F.max(when(col("is_logged"), col("id_ms")))
        ).first()
        if min_id_ms is None:
            return
        unmatched_table.add(batch_df, load_id, high=max_id_ms)

        acked_keys_df = batch_df.filter(~col("is_logged")).select(ENTRY_KEY).distinct()
        retracted_df = alerts_table.read(since=min_id_ms).join(
            acked_keys_df, ENTRY_KEY, "left_semi"
        )
        if affected_partitions := alerts_table.partitions_of(retracted_df):
            alerts_table.rewrite(
                lambda df: df.join(acked_keys_df, ENTRY_KEY, "left_anti"),
                affected_partitions,
            )

        # Skip entries before since_ms: earlier batches evaluated them and this one cannot affect them.
        prev_clock_ms = clock_ms(alerts_table)
        clock_update = build_clock_update(alerts_table, max_logged_ms)
        since_ms = (
            min_id_ms
            if prev_clock_ms is None
            else min(min_id_ms, prev_clock_ms - timeout_ms)
        )
        is_overdue = (col("id_ms") >= since_ms) & (
            deadline_ms < lit(clock_update["clock_ms"])
        )
        overdue_df = unmatched_table.read(since_ms).filter(
            col("is_logged") & is_overdue
        )
        newly_overdue_df = overdue_df.join(
            alerts_table.read(since=since_ms), ENTRY_KEY, "left_anti"
        )
        new_alerts_df = newly_overdue_df.withColumn("deadline_ms", deadline_ms)
        MergeOnReadTable(alerts_table).add(
            new_alerts_df, load_id, high=clock_update["clock_ms"], notes=clock_update
        )

    return LiveTable(
        alerts_table.read,
        for_each_batch(events_df, update_alerts, f"{path}/_checkpoint", follow),
    )


def _get_unmatched_rows(rows: DataFrame) -> DataFrame:
    is_matched = col("is_logged") & col("acked_at").isNotNull()
    return (
        merge_ack_state(rows)
        .filter(~is_matched)
        .withColumn("day", date_of_ms(col("id_ms")))
    )
