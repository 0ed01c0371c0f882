"""Deduplicate a stream across batches, however late or often duplicates arrive."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from tickloom.functions.times import epoch_ms_to_date, utc_date
from tickloom.schemas import DATE, schema
from tickloom.sources.reuse import materialize
from tickloom.sources.table import Table
from tickloom.streaming.merged import MergeOnReadTable


def time_range_aggs(time_col: Column | str) -> list[Column]:
    """Return aggregate expressions for the minimum and maximum time, in epoch milliseconds."""
    return [unix_millis(F.min(time_col)), unix_millis(F.max(time_col))]


class DeduplicationStore:
    """Stores the keys processed by earlier batches in a table partitioned by event date."""

    def __init__(
        self, rows: DataFrame, path: str, key: Sequence[str], time_col: str
    ) -> None:
        self._key, self._time = list(key), time_col
        table_schema = schema(
            rows.select(*dict.fromkeys([*key, time_col])).schema, day=DATE
        )
        self.table = Table(rows.sparkSession, path, table_schema, "day", [time_col])

    @contextmanager
    def counting(
        self, batch_df: DataFrame, time_range: Sequence[int | None], load: str
    ) -> Iterator[DataFrame]:
        """Yield the batch's new rows, deduplicated, and record their keys if the caller succeeds.

        ``time_range`` is the result of ``time_range_aggs``. A duplicate has the same timestamp as
        its original, so only keys from the start of that range onward are read.
        """
        earliest_ms, latest_ms = time_range
        if earliest_ms is None:
            yield batch_df.limit(0)
            return
        is_recent = col(self._time) >= timestamp_millis(lit(earliest_ms))
        seen_keys_df = self.table.read(since=earliest_ms).filter(is_recent)
        new_df = materialize(
            batch_df.dropDuplicates(self._key).join(
                seen_keys_df, self._key, "left_anti"
            )
        )
        yield new_df
        dated_df = new_df.withColumn("day", utc_date(self._time))
        MergeOnReadTable(self.table).add(dated_df, load, high=latest_ms)

    def forget_days_before(self, cutoff_ms: int) -> None:
        """Expire the keys of days that ended at or before ``cutoff_ms``."""
        self.table.forget(
            lambda part: part.partition < epoch_ms_to_date(cutoff_ms).isoformat()
        )
