"""Liquidation cascades, updated incrementally from the futures feed."""

from pyspark.sql import DataFrame

from tickloom.operators.cascades import (
    MAX_CASCADE_GAP_MS,
    aggregate_partial_cascades,
    merge_cascades,
)
from tickloom.operators.futures import LIQUIDATION_KEY, filter_liquidation_frames
from tickloom.sources.reuse import cached
from tickloom.sources.table import Table
from tickloom.streaming.counted import DeduplicationStore, time_range_aggs
from tickloom.streaming.merged import MergeOnReadTable
from tickloom.streaming.runner import LiveTable, for_each_batch


def start_cascades_stream(
    frames: DataFrame,
    path: str,
    max_gap_ms: int = MAX_CASCADE_GAP_MS,
    follow: bool = False,
) -> LiveTable:
    """Maintain all cascades, including open ones. A late liquidation may still merge two of them.

    Each batch writes partial cascades for its own liquidations only. These are merged with adjacent
    cascades on read and during compaction.
    """
    liquidations = filter_liquidation_frames(frames).select(LIQUIDATION_KEY)
    dedup_store = DeduplicationStore(
        liquidations, f"{path}/_counted", LIQUIDATION_KEY, "liquidation_time"
    )
    table_schema = aggregate_partial_cascades(liquidations).schema
    table = Table(
        frames.sparkSession, path, table_schema, "end_date", ["symbol", "start_time"]
    )
    cascades_table = MergeOnReadTable(
        table, lambda partial_df: merge_cascades(partial_df, max_gap_ms)
    )

    def process_batch(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df):
            time_range = batch_df.agg(*time_range_aggs("liquidation_time")).first()
            with dedup_store.counting(batch_df, time_range, load) as new_df:
                cascades_table.add(aggregate_partial_cascades(new_df, max_gap_ms), load)

    return LiveTable(
        cascades_table.read,
        for_each_batch(liquidations, process_batch, f"{path}/_checkpoint", follow),
    )
