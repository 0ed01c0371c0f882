"""A file-based table with atomic commits, so that an interrupted job leaves no partial result.

Spark writes each change to a staging folder. Renaming that folder to the next version in ``_log``
commits it, so only one concurrent writer can claim a version. The data then moves to its final
location::

    agg_trades/commit=00000001-append/trade_date=2024-03-01/part-....parquet

Nothing is overwritten or deleted: a rewrite only stops referencing the folders that it replaces. No
write lists the table's history, so its cost does not grow with the number of commits. The file
system must support atomic folder renames, as Spark's streaming checkpoints also require.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    regexp_extract,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType

from tickloom.sources import files

APPEND, REWRITE = "append", "rewrite"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A full manifest of the table's parts is written at this commit interval and on every rewrite.
LISTING_INTERVAL = 32


class ConcurrentRewriteError(RuntimeError):
    """Another job rewrote the table after this one had read it. Nothing was changed."""


class TablePart(NamedTuple):
    """A folder of data files within a table, and its maximum timestamp or id, if known."""

    folder: str
    high: int | None = None

    @property
    def commit(self) -> str:
        """The folder name of the commit that wrote the part. Names sort in commit order."""
        return self.folder.partition("/")[0]

    @property
    def partition(self) -> str:
        """The partition value as a string, or an empty string if the table is unpartitioned."""
        value = unquote(self.folder.partition("/")[2].partition("=")[2])
        return "" if value == NULL_PARTITION else value


@dataclass(frozen=True)
class Commit:
    """One version of a table: the parts that it added and the accumulated writer metadata."""

    version: int = 0
    last_rewrite: int = 0
    added: Sequence[Sequence] = ()
    last_batches: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The commit's data folder, relative to the table path."""
        operation = REWRITE if self.version == self.last_rewrite else APPEND
        return f"commit={self.version:08d}-{operation}"

    @property
    def last_listing(self) -> int:
        """The latest version, up to and including this one, that has a full manifest."""
        return max(self.last_rewrite, self.version - self.version % LISTING_INTERVAL)

    def holds(self, load: str) -> bool:
        """Return whether the given load id has already been committed."""
        return any(
            self.last_batches.get(writer, -1) >= n
            for writer, n in _parse_load_id(load).items()
        )


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata recorded with a commit.

    A write whose ``load`` id is already committed is skipped, which makes retries idempotent. The
    id is any name, or ``writer#number`` for a writer's batches, of which only the last is tracked.
    ``sources`` are the input files to mark as processed. ``high`` is an upper bound on a timestamp
    or id column, used for data skipping. ``notes`` are small JSON values that later commits inherit.
    """

    load: str = ""
    sources: Collection[str] = ()
    high: int | None = None
    notes: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, at most one partition column, and sorted files."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def head(self) -> Commit:
        """Find the latest commit by binary search. A table that does not exist has version 0."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._entry(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        if not version:
            return Commit()
        commit = self._commit_at(version)
        self._move_into_place(commit)
        return commit

    def parts(self, head: Commit | None = None) -> list[TablePart]:
        """Return the table's active parts as of the given commit, by default the latest."""
        head = head or self.head()
        manifest_version = head.last_listing
        entries = (
            files.read_json(self.spark, f"{self._entry(manifest_version)}/parts.json")
            if manifest_version
            else []
        )
        for version in range(manifest_version + 1, head.version + 1):
            entries += (
                head if version == head.version else self._commit_at(version)
            ).added
        return [TablePart(*part) for part in entries]

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition value, as a string, to its data folders."""
        folders_by_partition: dict[str, list[str]] = {}
        for part in self.parts():
            folders_by_partition.setdefault(part.partition, []).append(
                f"{self.path}/{part.folder}"
            )
        return folders_by_partition

    def superseded_folders(self) -> list[str]:
        """Return the folders that are no longer referenced, for a retention policy to delete.

        Do not delete any that a running query or a lagging stream may still read.
        """
        all_paths = files.glob(self.spark, self._parts_in(f"{self.path}/commit=*"))
        active_folders = {part.folder for part in self.parts()}
        return [
            path
            for path in all_paths
            if path[path.rindex("commit=") :] not in active_folders
        ]

    def read(
        self, partitions: Collection[str] | None = None, since: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally of some partitions. A missing table reads as empty.

        With ``since``, parts whose ``high`` is below it are skipped.
        """
        parts = _filter_by_partitions(self.parts(), partitions)
        if since is not None:
            parts = [part for part in parts if part.high is None or part.high >= since]
        return self._read(parts).select(self.schema.names)

    def read_with_files(self) -> DataFrame:
        """Read the current snapshot with each row's file metadata in a ``file`` struct column."""
        return self._read(self.parts()).select(
            *self.schema.names, col("_metadata").alias("file")
        )

    def stream(self, **options: object) -> DataFrame:
        """Stream existing and future appends. Rewritten rows are never redelivered."""
        file_schema = StructType(
            [column for column in self.schema if column.name != self.partition_by]
        )
        reader = self.spark.readStream.options(**self.options, **options)
        append_glob = self._parts_in(f"{self.path}/commit=*-{APPEND}")
        df = reader.load(append_glob, self.file_format, file_schema)
        if not self.partition_by:
            return df
        # A stream discovers partition columns only if files exist at startup, so parse the path.
        encoded = regexp_extract("_metadata.file_path", r"=([^/=]*)/[^/]*$", 1)
        decoded = url_decode(url_decode(F.replace(encoded, lit("+"), lit("%252B"))))
        partition_value = when(decoded == NULL_PARTITION, "").otherwise(decoded)
        partition_type = self.schema[self.partition_by].dataType
        return df.withColumn(
            self.partition_by, partition_value.try_cast(partition_type)
        )

    def clustered(self, rows: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Repartition by range so that each table partition gets few, even-sized, ordered files."""
        if not self.partition_by:
            return rows
        return rows.repartitionByRange(self.partition_by, *self.sort_by, *tie_breakers)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. With one per day, the set is small."""
        values_df = rows.select(self.partition_by).distinct()
        return {
            row[0]
            for row in values_df.select(col(self.partition_by).cast("string")).collect()
        }

    def unloaded(self, source_df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return the rows and paths of the input files that no commit has marked as processed."""
        input_paths = source_df.inputFiles()
        source_manifests = input_paths and files.glob(
            self.spark, f"{self.path}/_log/*/sources.txt"
        )
        if not source_manifests:
            return source_df, set(input_paths)
        paths_df = self.spark.createDataFrame(pa.table({"value": input_paths}))
        unprocessed_df = paths_df.join(
            self.spark.read.text(source_manifests), "value", "left_anti"
        )
        new_paths = {row.value for row in unprocessed_df.collect()}
        # The first filter prunes processed files; the second distinguishes files of the same name.
        has_new_name = col("_metadata.file_name").isin(
            {path.rsplit("/", 1)[1] for path in new_paths}
        )
        return (
            source_df.filter(has_new_name).filter(input_file_name().isin(new_paths)),
            new_paths,
        )

    def seed(self, rows: DataFrame, **metadata: object) -> bool:
        """Create the table with these rows unless it exists. Return whether it was created."""
        is_absent = not self.head().version
        if is_absent:
            self.append(rows, "seed", **metadata)
        return is_absent

    def append(self, rows: DataFrame, load: str = "", **metadata: object) -> None:
        """Append rows, creating the table if needed. See ``CommitMetadata`` for other arguments."""
        if not (load and self.head().holds(load)):
            self._commit(self._stage(rows), CommitMetadata(load, **metadata))

    def append_absent(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table."""
        self.append(rows.join(self.read(), list(key), "left_anti"))

    def replace(self, rows: DataFrame, load: str = "", **metadata: object) -> None:
        """Overwrite the table with ``rows``."""
        base = self.head()
        if not base.holds(load):
            self._commit(
                self._stage(rows),
                CommitMetadata(load, **metadata),
                base,
                self.parts(base),
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        load: str = "",
        **metadata: object,
    ) -> None:
        """Rewrite the given partitions, by default all, by applying ``transform`` to their rows.

        Concurrently appended rows are preserved.
        """
        base = self.head()
        if not base.holds(load):
            parts = _filter_by_partitions(self.parts(base), partitions)
            staging_path = self._stage(
                transform(self._read(parts).select(self.schema.names))
            )
            self._commit(staging_path, CommitMetadata(load, **metadata), base, parts)

    def compact(
        self,
        select_parts: Callable[[list[TablePart]], list[TablePart]],
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact the selected parts, if any, by applying ``merge`` to their rows."""
        base = self.head()
        if parts := select_parts(self.parts(base)):
            upper_bounds = [part.high for part in parts]
            staging_path = self._stage(
                self.clustered(merge(self._read(parts).select(self.schema.names)))
            )
            self._commit(
                staging_path,
                CommitMetadata(
                    high=None if None in upper_bounds else max(upper_bounds)
                ),
                base,
                parts,
            )

    def forget(self, is_expired: Callable[[TablePart], bool]) -> None:
        """Drop expired parts in a metadata-only commit, without reading or writing any rows."""
        base = self.head()
        if parts := list(filter(is_expired, self.parts(base))):
            self._commit(self._new_staging(), CommitMetadata(), base, parts)

    def _entry(self, version: int) -> str:
        return f"{self.path}/_log/{version:08d}"

    def _commit_at(self, version: int) -> Commit:
        return Commit(
            **files.read_json(self.spark, f"{self._entry(version)}/commit.json")
        )

    def _parts_in(self, folder_glob: str) -> str:
        return (
            f"{folder_glob}/{self.partition_by}=*" if self.partition_by else folder_glob
        )

    def _read(self, parts: Sequence[TablePart]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        if not parts:
            return reader.load([]).limit(0)
        folders = [f"{self.path}/{part.folder}" for part in parts]
        df = reader.options(**self.options, basePath=self.path).load(folders)
        if (
            self.partition_by
            and self.schema[self.partition_by].dataType == StringType()
        ):
            # Spark reads an empty-string partition value back as null.
            return df.withColumn(
                self.partition_by, coalesce(self.partition_by, lit(""))
            )
        return df

    def _new_staging(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _stage(self, rows: DataFrame) -> str:
        staging_path = self._new_staging()
        partition_cols = [self.partition_by] if self.partition_by else []
        rows = rows.select([name for name in self.schema.names if name in rows.columns])
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = rows.write.format(self.file_format).options(**self.options)
        writer.save(f"{staging_path}/data", partitionBy=partition_cols or None)
        return staging_path

    def _commit(
        self,
        staging_path: str,
        metadata: CommitMetadata,
        base: Commit | None = None,
        replaced_parts: Sequence[TablePart] = (),
    ) -> None:
        """Commit a staging folder as an append or, given ``base``, as a rewrite of its parts."""
        if metadata.sources:
            files.write_text(
                self.spark, f"{staging_path}/sources.txt", "\n".join(metadata.sources)
            )
        written_paths = files.glob(self.spark, self._parts_in(f"{staging_path}/data"))
        subfolders = [
            path[path.rindex("/") :] if self.partition_by else ""
            for path in written_paths
        ]

        while not (head := self.head()).holds(metadata.load):
            if base and head.last_rewrite > base.version:
                raise ConcurrentRewriteError(
                    f"{self.path} was rewritten during this rewrite"
                )
            version = head.version + 1
            last_rewrite = version if base else head.last_rewrite
            folder = Commit(version, last_rewrite).folder
            added_parts = [
                TablePart(folder + name, metadata.high) for name in subfolders
            ]
            last_batches = {**head.last_batches, **_parse_load_id(metadata.load)}
            commit = Commit(
                version,
                last_rewrite,
                added_parts,
                last_batches,
                {**head.notes, **metadata.notes},
            )
            files.write_json(self.spark, f"{staging_path}/commit.json", asdict(commit))
            if commit.last_listing == version:
                retained_parts = sorted(set(self.parts(head)) - set(replaced_parts))
                files.write_json(
                    self.spark,
                    f"{staging_path}/parts.json",
                    retained_parts + added_parts,
                )
            try:
                files.publish_folder(self.spark, staging_path, self._entry(version))
            except FileExistsError:
                continue
            self._move_into_place(commit)
            return

    def _move_into_place(self, commit: Commit) -> None:
        """Move committed data to its final path. If the writer stopped first, the next reader does."""
        data_path = f"{self._entry(commit.version)}/data"
        files.move_if_present(self.spark, data_path, f"{self.path}/{commit.folder}")


def overwrite_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


def _parse_load_id(load: str) -> dict[str, int]:
    writer, _, batch_id = load.partition("#")
    return {writer: int(batch_id or 0)} if load else {}


def _filter_by_partitions(
    parts: list[TablePart], partitions: Collection[str] | None
) -> list[TablePart]:
    return [
        part for part in parts if partitions is None or part.partition in partitions
    ]
