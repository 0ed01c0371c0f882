"""An incremental suffix index, stored as LSM-style levels of sparse suffix arrays.

Only the suffixes at *anchors* are indexed. Every window of ``min_bytes`` selects one anchor (its
minimizer) from its own content, so two identical windows have anchors at the same position, whose
suffixes share at least their first ``key_bytes``. Such key collisions are called *ties*, and every
long match contains one.

Suffixes are sharded by that key prefix, and each shard is processed by one task. A new batch is
sorted into a suffix array and merge-scanned against each level for ties. It then becomes level 0,
and two levels of equal rank are merged into one of the next rank, like a carry in a binary counter
(Bentley and Saxe, 1980). After n batches there are at most log2(n) + 1 levels, and each suffix has
been rewritten at most that many times.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import HASH_MULTIPLIER, minimizers, iter_batch_rows, run_starts
from tickloom.llm.corpus import document_key, text_bytes
from tickloom.llm.joins import get_shuffle_partitions
from tickloom.sources import files

SHARD_TEXT_BYTES = 8 * 2**20
WINDOWS_AT_ONCE = 2**16
SUFFIXES_AT_ONCE = 2**18

# A row holds either one level of a shard or its ties, so that each can be read without the other.
LEVEL_COLUMNS = (
    "shard int, level int, keys binary, documents array<long>, offsets array<int>"
)
TIE_COLUMNS = "tied_documents array<long>, tied_offsets array<int>"
STATE_FILE = "_state.json"


@dataclass(frozen=True)
class SuffixSamplingConfig:
    """The minimum match length and the length of the suffix sort key, both in bytes."""

    min_bytes: int = 200
    key_bytes: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.key_bytes <= self.min_bytes:
            raise ValueError("key_bytes has to be from 8 to min_bytes")

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.min_bytes - self.key_bytes

    def anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each anchor with the start offsets of the first and last windows that select it."""
        num_windows = len(text) - self.min_bytes + 1
        for chunk_start in range(0, num_windows, WINDOWS_AT_ONCE):
            chunk_size = min(WINDOWS_AT_ONCE, num_windows - chunk_start)
            ngrams = np.ndarray(chunk_size + self.reach, "<u8", text, chunk_start, (1,))
            anchor_offsets, first_starts = minimizers(
                ngrams * HASH_MULTIPLIER, self.reach + 1
            )
            last_starts = np.append(first_starts[1:], chunk_size) - 1
            yield from zip(
                *(
                    (offsets + chunk_start).tolist()
                    for offsets in (anchor_offsets, first_starts, last_starts)
                )
            )


class SuffixArray(NamedTuple):
    """Suffixes stored as parallel arrays of key prefix, document key and byte offset."""

    keys: np.ndarray
    documents: np.ndarray
    offsets: np.ndarray

    def take(self, selector: np.ndarray) -> "SuffixArray":
        """Select suffixes by index array or boolean mask."""
        return SuffixArray(*(column[selector] for column in self))

    def sorted(self) -> tuple["SuffixArray", "SuffixArray"]:
        """Return one suffix per key in lexicographic order, and all suffixes that share a key."""
        ordered = self.take(np.argsort(self.keys))
        starts = run_starts(ordered.keys)
        run_lengths = np.diff(starts, append=len(ordered.keys))
        return ordered.take(starts), ordered.take(
            np.repeat(run_lengths > 1, run_lengths)
        )

    def scan(self, level: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found in ``level`` and their indices. Both must be sorted."""
        positions = np.searchsorted(level.keys, self.keys)
        is_tied = positions < len(level.keys)
        is_tied[is_tied] = level.keys[positions[is_tied]] == self.keys[is_tied]
        return is_tied, positions[is_tied]

    def merged(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two sorted suffix arrays."""
        positions = np.searchsorted(self.keys, other.keys)
        return SuffixArray(
            *(np.insert(left, positions, right) for left, right in zip(self, other))
        )


@dataclass(frozen=True)
class SuffixIndex:
    """A leveled suffix index stored in ``folder``. Supports only one writer at a time.

    Each load writes its new ties and changed levels to one subfolder, which is renamed into place
    once complete. The first load fixes the number of ``shards``, by default from its own size; set
    it explicitly for an index that will grow far beyond that.
    """

    spark: SparkSession
    folder: str
    sampling: SuffixSamplingConfig = SuffixSamplingConfig()
    shards: int | None = None

    def add(self, docs: DataFrame, num_batches: int = 1) -> None:
        """Index new documents, split into ``num_batches`` batches of roughly equal size."""
        if num_batches < 1:
            raise ValueError("a load needs at least one batch")
        texts = docs.select(document_key(), text_bytes())
        last_load = max(self._loads(), default=0)
        state = self._state(last_load, texts)
        key_bytes = self.sampling.key_bytes
        batch_ids = range(last_load, last_load + num_batches)
        schema = StructType.fromDDL(f"{LEVEL_COLUMNS}, {TIE_COLUMNS}")

        def process_shard(key: tuple, incoming: pa.Table, stored: pa.Table) -> pa.Table:
            shard = {"shard": key[0].as_py()}
            rows = [
                shard | row
                for row in _update_shard(incoming, stored, key_bytes, batch_ids)
            ]
            return pa.Table.from_pylist(rows, to_arrow_schema(schema))

        # Ties found map-side have a null key and can pass through any shard.
        tie_hash = when(col("key").isNull(), xxhash64("document", "offset"))
        shard = pmod(tie_hash.otherwise(xxhash64("key")), lit(state["shards"])).cast(
            "int"
        )
        incoming = (
            _extract_suffixes(texts, self.sampling)
            .withColumn("shard", shard)
            .groupBy("shard")
        )
        updates = incoming.cogroup(self.levels().groupBy("shard")).applyInArrow(
            process_shard, schema
        )

        staging_path = f"{self.folder}/_staging/{uuid.uuid4().hex}"
        updates.write.parquet(staging_path, compression="zstd")
        files.write_json(self.spark, f"{staging_path}/{STATE_FILE}", state)
        files.publish_folder(
            self.spark, staging_path, self._load_folder(batch_ids.stop)
        )

    def levels(self) -> DataFrame:
        """Return the current levels, one row per shard and level. Level k holds 2^k batches."""
        loads = self._loads()
        total_batches = max(loads, default=0)
        levels = self._read([], LEVEL_COLUMNS)
        for rank in (
            rank
            for rank in range(total_batches.bit_length())
            if total_batches >> rank & 1
        ):
            source_load = min(
                load for load in loads if load >= total_batches >> rank << rank
            )
            stored = self._read([source_load], LEVEL_COLUMNS)
            levels = levels.union(stored.filter(col("level") == rank))
        return levels

    def ties(self) -> DataFrame:
        """Return the ``document`` key and ``offset`` of every tied suffix, possibly duplicated."""
        stored = self._read(self._loads(), TIE_COLUMNS)
        pairs = stored.select(inline(arrays_zip(*stored.columns)))
        return pairs.toDF("document", "offset")

    def _loads(self) -> list[int]:
        """Return the cumulative batch count after each load."""
        paths = files.glob(self.spark, f"{self.folder}/batches=*")
        return [int(path.rsplit("=", 1)[1]) for path in paths]

    def _load_folder(self, load: int) -> str:
        return f"{self.folder}/batches={load}"

    def _state(self, load: int, texts: DataFrame) -> dict:
        if not load:
            return asdict(self.sampling) | {
                "shards": self.shards or _estimate_shard_count(texts)
            }
        state = files.read_json(self.spark, f"{self._load_folder(load)}/{STATE_FILE}")
        if state != state | asdict(self.sampling):
            raise ValueError(f"{self.folder} was built with {state}")
        return state

    def _read(self, loads: Iterable[int], columns: str) -> DataFrame:
        return self.spark.read.schema(columns).parquet(*map(self._load_folder, loads))


def _estimate_shard_count(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(total_bytes // SHARD_TEXT_BYTES, 4 * get_shuffle_partitions(texts))


def _extract_suffixes(texts: DataFrame, sampling: SuffixSamplingConfig) -> DataFrame:
    """Extract anchor suffixes, deduplicating keys map-side so frequent passages cause no skew."""
    key_bytes = sampling.key_bytes

    def build_record_batch(
        keys: list[bytes], documents: list[int], offsets: list[int]
    ) -> pa.RecordBatch:
        suffixes = SuffixArray(
            np.frombuffer(b"".join(keys), f"S{key_bytes}"),
            np.array(documents, np.int64),
            np.array(offsets, np.int32),
        )
        distinct, tied = suffixes.sorted()
        fixed_width_keys = pa.Array.from_buffers(
            pa.binary(key_bytes),
            len(distinct.keys),
            [None, pa.py_buffer(distinct.keys.tobytes())],
        )
        null_keys = pa.nulls(len(tied.keys), pa.binary())
        columns = {
            "key": pa.concat_arrays([fixed_width_keys.cast(pa.binary()), null_keys]),
            "document": np.append(distinct.documents, tied.documents),
            "offset": np.append(distinct.offsets, tied.offsets),
        }
        return pa.record_batch(columns)

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, offsets = [], [], []
        for document, text in iter_batch_rows(batches):
            for anchor, _, _ in sampling.anchors(text):
                keys.append(text[anchor : anchor + key_bytes])
                documents.append(document)
                offsets.append(anchor)
                if len(keys) == SUFFIXES_AT_ONCE:
                    yield build_record_batch(keys, documents, offsets)
                    keys, documents, offsets = [], [], []
        yield build_record_batch(keys, documents, offsets)

    return texts.mapInArrow(sample_suffixes, "key binary, document long, offset int")


def _update_shard(
    incoming: pa.Table, stored: pa.Table, key_bytes: int, batch_ids: range
) -> Iterator[dict]:
    """Merge the given batches into one shard's levels; yield its new ties and changed levels."""

    def to_suffix_array(
        keys: bytes, documents: pa.Array, offsets: pa.Array
    ) -> SuffixArray:
        prefixes = np.frombuffer(keys, f"S{key_bytes}")
        return SuffixArray(prefixes, documents.to_numpy(), offsets.to_numpy())

    keyed = incoming.filter(pc.field("key").is_valid())
    map_side_ties = incoming.filter(pc.field("key").is_null())
    suffixes = to_suffix_array(
        b"".join(keyed["key"].to_pylist()), keyed["document"], keyed["offset"]
    )
    ties = [(map_side_ties["document"].to_numpy(), map_side_ties["offset"].to_numpy())]
    levels = {
        level.as_py(): to_suffix_array(keys.as_py(), documents.values, offsets.values)
        for level, keys, documents, offsets in zip(
            stored["level"], stored["keys"], stored["documents"], stored["offsets"]
        )
    }

    changed_ranks = set()
    for batch_id in batch_ids:
        in_batch = suffixes.documents % len(batch_ids) == batch_id - batch_ids.start
        batch, tied = suffixes.take(in_batch).sorted()
        ties.append(tied[1:])
        for level in levels.values():
            is_tied, match_indices = batch.scan(level)
            ties += [batch.take(is_tied)[1:], level.take(match_indices)[1:]]
            # Keep the suffix already in the level as the only entry for this key.
            batch = batch.take(~is_tied)
        rank = 0
        while batch_id >> rank & 1:
            batch = levels.pop(rank).merged(batch) if rank in levels else batch
            rank += 1
        levels[rank] = batch
        changed_ranks.add(rank)

    yield dict(zip(["tied_documents", "tied_offsets"], map(np.concatenate, zip(*ties))))
    for rank in changed_ranks & levels.keys():
        yield levels[rank]._asdict() | {
            "level": rank,
            "keys": levels[rank].keys.tobytes(),
        }
