"""Producers: append validated frames to the message log, in batch or streaming mode."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.logs import TRIM_SLACK, assign_entry_ids, get_retention_cutoffs
from tickloom.operators.payloads import filter_accepted, rejected
from tickloom.sources import warehouse
from tickloom.sources.reuse import cached
from tickloom.streaming.runner import QueryHandle, for_each_batch


@dataclass(frozen=True)
class Producer:
    """Appends frames to one stream of the log in ``folder``, and quarantines rejected frames.

    ``screen`` selects the frames that belong to the stream and adds a ``reason`` to invalid ones.
    If ``max_size`` is set, a stream that exceeds it by more than ``slack`` is trimmed to that many
    entries, consumed or not. Frame ids must be unique, and a stream supports one producer at a
    time. Once a stream is trimmed, write to it with either ``append`` or ``start``, not both:
    neither tracks the files that the other has processed.
    """

    screen: Callable[[DataFrame], DataFrame]
    stream_name: str
    folder: str
    max_size: int | None = None
    slack: int = TRIM_SLACK

    def append(self, source_df: DataFrame, load: str = "") -> None:
        """Append one load idempotently, skipping processed files and frames already in the log.

        As long as frame ids increase across loads, this check opens none of the log's data files.
        """
        spark = source_df.sparkSession
        name = self.stream_name
        log = warehouse.log_table(spark, self.folder)
        quarantine_table = warehouse.frame_quarantine_table(
            spark, self.folder, f"{name}_producer"
        )
        frames, new_files = quarantine_table.unloaded(source_df)
        validated_df = self.screen(frames)

        # Finding the minimum id requires a scan of the frames, so skip it for a new stream.
        min_frame_id = (
            frames.agg(F.min("frame_id")).first()[0] if log.has_segments(name) else None
        )
        if min_frame_id is not None:
            validated_df = validated_df.join(
                log.frames_from(name, min_frame_id), "frame_id", "left_anti"
            )
        with cached(validated_df) as cached_df:
            log.append(
                assign_entry_ids(filter_accepted(cached_df), name, log.last_id(name)),
                load,
            )
            # This commit must come second because it also marks the input files as processed.
            quarantine_table.append(rejected(cached_df), load, sources=new_files)
        if self.max_size is not None:
            log.trim(
                get_retention_cutoffs(log.entries_of(name), self.max_size, self.slack)
            )

    def start(self, frames: DataFrame, follow: bool = False) -> QueryHandle:
        """Start a streaming query that appends frames to the log."""
        checkpoint_path = f"{self.folder}/checkpoints/{self.stream_name}_producer"
        return for_each_batch(frames, self.append, checkpoint_path, follow)
