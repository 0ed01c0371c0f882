"""Exact deduplication by Grace hashing. Texts that differ only in whitespace are duplicates.

Each task first deduplicates locally and spills the result to shared storage. The spilled records
are then hash-partitioned into buckets. A bucket that fits in memory is deduplicated with an
open-addressing hash table that compares full contents, so a hash collision cannot merge distinct
texts. Oversized buckets are merged, spilled and repartitioned with a different hash.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import slices_by_size
from tickloom.llm.corpus import WHITESPACE, document_id, text_or_empty
from tickloom.llm.joins import group_by_bucket, choose_bucket_count, can_broadcast
from tickloom.sources.reuse import materialize_to_parquet

BUCKET_BYTES = 16 * 2**20
RECORD_OVERHEAD_BYTES = 200

# Only texts about as large as a bucket reach this depth; their buckets are then processed as is.
MAX_DEPTH = 8

PREFERENCE = [
    ("length", "descending"),
    *[(n, "ascending") for n in ("doc_id", "lot", "record")],
]
MERGED_COLUMNS = """
    record long, doc_id long, length int, lot long, bytes long,
    digest binary, keeper long, keep_id long, group_size long
"""


class ContentHashTable:
    """An open-addressing hash table with linear probing, sized for a known number of insertions."""

    def __init__(self, max_insertions: int) -> None:
        self._slots: list[tuple[bytes, int] | None] = [None] * (2 * max_insertions + 1)

    def first_with(self, content: bytes, code: int, index: int) -> int:
        """Return the index first stored for this content, inserting ``index`` if it is absent."""
        slot = code % len(self._slots)
        while entry := self._slots[slot]:
            if entry[0] == content:
                return entry[1]
            slot = (slot + 1) % len(self._slots)
        self._slots[slot] = (content, index)
        return index


class _DedupPass(NamedTuple):
    """The output of one pass: all records after the local merge, and the merged buckets that fit."""

    spilled: DataFrame
    settled: DataFrame


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, with all their columns unchanged."""
    settled = reduce(
        DataFrame.union,
        [dedup_pass.settled for dedup_pass in _build_passes(docs, bucket_bytes)],
    )
    return settled.filter(col("record") == col("keeper")).select("row.*")


def group_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    In each group of duplicates, the text with the most code points is kept, with ties broken by the
    smallest id. The digest is the SHA-256 of the text with whitespace removed.

    Null, empty and blank texts are duplicates of each other. Null ids sort last. Exactly one of a
    set of identical rows is kept. Texts are compared in full, even if larger than ``bucket_bytes``.
    Other columns are ignored regardless of their names. Empty input produces an empty result.
    """
    group_cols = ["keeper", "keep_id", "group_size"]
    resolved = None
    for spilled, settled in reversed(
        _build_passes(docs.select("doc_id", "text"), bucket_bytes)
    ):
        assignments = settled.select("record", *group_cols)
        if resolved:
            assignments = assignments.union(resolved.select(assignments.columns))
        # A record represents at most one hash table's worth of rows, so this join has no hot keys.
        merged = spilled.select(
            "record", "doc_id", "digest", col("keeper").alias("merged_into")
        )
        resolved = merged.join(
            assignments.withColumnRenamed("record", "merged_into"), "merged_into"
        )
    is_kept = col("record") == col("keeper")
    return resolved.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _build_passes(docs: DataFrame, bucket_bytes: int) -> list[_DedupPass]:
    # Record ids are read only after they are spilled, so task retries cannot make them inconsistent.
    records = docs.select(
        monotonically_increasing_id().alias("record"),
        document_id(),
        length(text_or_empty()).alias("length"),
        xxhash64("text").alias("lot"),
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "bytes"
        ),
        lit(1).cast("long").alias("group_size"),
        struct("*").alias("row"),
    )
    schema = StructType.fromDDL(MERGED_COLUMNS).add("row", docs.schema.toNullable())

    def merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["bytes"].to_numpy(), bucket_bytes):
                yield from _merge_duplicates(pa.table(batch[chunk])).to_batches()

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return _merge_duplicates(bucket).cast(to_arrow_schema(schema))

    passes = []
    while records:
        spilled = materialize_to_parquet(records.mapInArrow(merge_locally, schema))
        survivors = spilled.filter(col("record") == col("keeper"))
        in_memory_buckets, records = _partition(survivors, len(passes), bucket_bytes)
        passes.append(
            _DedupPass(spilled, in_memory_buckets.applyInArrow(merge_bucket, schema))
        )
    return passes


def _partition(
    records: DataFrame, depth: int, bucket_bytes: int
) -> tuple[GroupedData, DataFrame | None]:
    """Hash-partition records. Return the buckets that fit in memory, and any overflow records."""
    total_bytes = records.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = choose_bucket_count(records, 2 * total_bytes // bucket_bytes)
    bucket = pmod(xxhash64(lit(depth), "digest"), lit(num_buckets))
    records = records.withColumn("bucket", bucket.cast("int"))

    sizes = records.groupBy("bucket").agg(
        F.sum("bytes").alias("all"), F.max("bytes").alias("most")
    )
    oversized = materialize_to_parquet(
        sizes.filter(col("all") - col("most") > bucket_bytes).select("bucket")
    )
    if depth == MAX_DEPTH or oversized.isEmpty():
        return group_by_bucket(records, "bucket", num_buckets), None
    oversized = broadcast(oversized) if can_broadcast(oversized) else oversized
    # Hashing cannot split one text's duplicates. Range partitioning can, and keeps them adjacent to merge.
    overflow = records.join(oversized, "bucket", "left_semi").repartitionByRange(
        "digest", "record"
    )
    within_limit = records.join(oversized, "bucket", "left_anti")
    return group_by_bucket(
        within_limit, "bucket", num_buckets
    ), overflow.sortWithinPartitions("digest")


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Map each record to the preferred one with equal content. Only that record retains ``row``."""
    texts = (
        pc.struct_field(records["row"], "text").cast(pa.large_binary()).fill_null(b"")
    )
    contents = [text.translate(None, WHITESPACE) for text in texts.to_pylist()]
    digests = [_digest(content) for content in contents]

    hash_table = ContentHashTable(len(contents))
    keeper_idx = np.empty(len(contents), np.int64)
    for index in pc.sort_indices(records, PREFERENCE).to_pylist():
        keeper_idx[index] = hash_table.first_with(
            contents[index], int.from_bytes(digests[index][:8]), index
        )

    group_sizes = np.zeros(len(keeper_idx), np.int64)
    np.add.at(group_sizes, keeper_idx, records["group_size"].to_numpy())
    passthrough_cols = {
        name: records[name] for name in ("record", "doc_id", "length", "lot", "bytes")
    }
    merged_cols = {
        "digest": pa.array(digests, pa.binary()),
        "keeper": records["record"].take(keeper_idx),
        "keep_id": records["doc_id"].take(keeper_idx),
        "group_size": group_sizes[keeper_idx],
        "row": records["row"].take(
            pa.array(keeper_idx, mask=keeper_idx != np.arange(len(keeper_idx)))
        ),
    }
    return pa.table(passthrough_cols | merged_cols)


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()
