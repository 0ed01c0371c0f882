"""The persisted message log. Its files are immutable: trimming only advances a stream's first id.

Batch and streaming reads filter on the same first ids, so they see the same entries, and a lagging
consumer finds every retained entry in its original file. The log is partitioned into *segments*,
one per stream and day, and a segment that lies entirely before its stream's first id is superseded.
"""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, from_json, greatest, lit, struct

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import DAY_MS
from tickloom.schemas import EntryId
from tickloom.sources.table import CommitMetadata, Commit, TablePart, Table

NO_FRAME_ID = -(2**63)


class MessageLog(Table):
    """A table of log entries that tracks each stream's first and last id in its commit metadata."""

    def read(
        self, partitions: Collection[str] | None = None, since: int | None = None
    ) -> DataFrame:
        """Read the retained entries. With ``since``, skip files that have only earlier frame ids."""
        return (
            super().read(partitions, since).filter(self._is_retained()).drop("segment")
        )

    def entries_of(self, stream_name: str) -> DataFrame:
        """Read the retained entries of one stream, scanning only its segments."""
        return self.read(self._segments(stream_name))

    def has_segments(self, stream_name: str) -> bool:
        """Return whether a stream has any stored segments, without opening data files."""
        return bool(self._segments(stream_name))

    def frames_from(self, stream_name: str, min_frame_id: int) -> DataFrame:
        """Return frame ids >= ``min_frame_id`` in a stream's segments, including trimmed entries."""
        entries_df = super().read(self._segments(stream_name), since=min_frame_id)
        return entries_df.select("frame_id").filter(col("frame_id") >= min_frame_id)

    def stream(self, **options: object) -> DataFrame:
        """Stream the currently retained entries and all entries appended later."""
        return super().stream(**options).filter(self._is_retained()).drop("segment")

    def last_id(self, stream_name: str) -> EntryId | None:
        """Return the highest id ever assigned in a stream, so ids are not reused after a trim."""
        stored_id = self.head().notes.get(f"last:{stream_name}")
        return stored_id and EntryId(*stored_id)

    def append(self, rows: DataFrame, load: str = "") -> None:
        """Append entries, recording each stream's last id and the batch's maximum frame id."""
        if self.head().holds(load):
            return
        segment = concat_ws("-", "stream_name", greatest(_epoch_day(), lit(0)))
        staging_dir = self._stage(rows.withColumn("segment", segment))
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_dir}/data")
        by_stream = staged_df.dropna(subset=["id_ms", "id_seq"]).groupBy("stream_name")
        max_ids = by_stream.agg(
            F.max(struct("id_ms", "id_seq")), F.max("frame_id")
        ).collect()
        last_ids = {
            f"last:{name}": max(max_id, self.last_id(name) or max_id)
            for name, max_id, _ in max_ids
        }
        max_frame_id = max(
            (frame_id for *_, frame_id in max_ids if frame_id is not None),
            default=NO_FRAME_ID,
        )
        self._commit(
            staging_dir,
            CommitMetadata(
                load, high=max_frame_id, notes={k: list(v) for k, v in last_ids.items()}
            ),
        )

    def trim(self, first_ids: Mapping[str, EntryId]) -> None:
        """Atomically drop the entries before the given id in each named stream."""
        base_commit = self.head()
        current_ids = _get_first_ids(base_commit)
        advanced_ids = {
            name: new_id
            for name, new_id in first_ids.items()
            if name not in current_ids or new_id > current_ids[name]
        }

        def is_expired(part: TablePart) -> bool:
            name, _, day = part.partition.rpartition("-")
            if name not in advanced_ids:
                return False
            is_fully_trimmed = advanced_ids[name] > tuple(
                base_commit.notes[f"last:{name}"]
            )
            return is_fully_trimmed or int(day) < advanced_ids[name].id_ms // DAY_MS

        if advanced_ids:
            notes = {
                f"first:{name}": list(first_id)
                for name, first_id in advanced_ids.items()
            }
            expired_parts = list(filter(is_expired, self.parts(base_commit)))
            self._commit(
                self._new_staging(),
                CommitMetadata(notes=notes),
                base_commit,
                expired_parts,
            )

    def delete_stream(self, stream_name: str) -> None:
        """Drop all entries of a stream, if it has any."""
        if last_id := self.last_id(stream_name):
            self.trim({stream_name: EntryId(last_id.id_ms, last_id.id_seq + 1)})

    def _segments(self, stream_name: str) -> set[str]:
        return {
            name for name in self.partitions() if name.rpartition("-")[0] == stream_name
        }

    def _is_retained(self) -> Column:
        first_ids = {
            name: entry_id._asdict()
            for name, entry_id in _get_first_ids(self.head()).items()
        }
        if not first_ids:
            return lit(True)
        map_schema = "map<string, struct<id_ms: long, id_seq: long>>"
        first_id = from_json(lit(json.dumps(first_ids)), map_schema)[col("stream_name")]
        return first_id.isNull() | (struct("id_ms", "id_seq") >= first_id)


def _epoch_day() -> Column:
    return floor_div(col("id_ms"), DAY_MS)


def _get_first_ids(commit: Commit) -> dict[str, EntryId]:
    parsed_notes = ((*key.split(":", 1), value) for key, value in commit.notes.items())
    return {
        name: EntryId(*value)
        for prefix, name, value in parsed_notes
        if prefix == "first"
    }
