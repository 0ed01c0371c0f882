"""Merge-on-read tables: each batch appends partial rows, which are merged at read time.

A batch thus writes only its own changes. Small parts are compacted periodically, and a daily
partition is fully compacted once it closes, so a row is written about three times regardless of the
number of batches per day.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from tickloom.sources.table import APPEND, TablePart, Table

FOLDED_PARTS = 48

# The previous day's partition stays open because it still receives late rows.
OPEN_DAYS = 2


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of partial rows with an associative, commutative, schema-preserving ``merge``."""

    stored: Table
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, partial_df: DataFrame, load: str = "", **metadata: object) -> None:
        """Append a batch's partial rows and compact if needed. Arguments match ``Table.append``."""
        self.stored.append(self.merge(partial_df), load, **metadata)
        self.stored.compact(_select_parts_to_compact, self.merge)

    def read(self, since: int | None = None) -> DataFrame:
        """Read the merged rows. With ``since``, rows before that time may be incomplete."""
        return self.merge(self.stored.read(since=since))


def clock_ms(table: Table) -> int | None:
    """Return the maximum event time seen by a table's stream. Unlike a watermark, it drops no rows."""
    return table.head().notes.get("clock_ms")


def build_clock_update(table: Table, batch_max_ms: int | None) -> dict[str, int | None]:
    """Build the commit notes that advance a table's clock to ``batch_max_ms``, if that is later."""
    timestamps = [ts for ts in (clock_ms(table), batch_max_ms) if ts is not None]
    return {"clock_ms": max(timestamps, default=None)}


def _select_parts_to_compact(parts: list[TablePart]) -> list[TablePart]:
    latest_commit = max((part.commit for part in parts), default=None)
    partition_key = attrgetter("partition")
    parts_by_day = [
        list(group)
        for _, group in groupby(
            sorted(parts, key=partition_key, reverse=True), partition_key
        )
    ]
    to_compact = []
    for day_index, day_parts in enumerate(parts_by_day):
        uncompacted_parts = [part for part in day_parts if part.commit.endswith(APPEND)]
        is_closed = day_index >= OPEN_DAYS and all(
            part.commit != latest_commit for part in day_parts
        )
        if is_closed and len(day_parts) > 1:
            to_compact += day_parts
        elif len(uncompacted_parts) >= FOLDED_PARTS:
            to_compact += uncompacted_parts
    return to_compact
