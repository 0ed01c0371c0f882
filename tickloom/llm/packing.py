"""Pack tokenised documents into training sequences without splitting those that fit in one.

Uses best-fit decreasing bin packing, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024): pieces are sorted longest first, and each goes to the fullest sequence it fits in.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    octet_length,
    pandas_udf,
    sort_array,
    struct,
)
from pyspark.sql.types import AtomicType
from tokenizers import Tokenizer

from tickloom.llm.arrays import map_partition_rows
from tickloom.llm.corpus import document_id, text_bytes
from tickloom.llm.encoding import ID_FORMATS, Encoder

MAX_SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PIECES_PER_SHARD = 50_000
ESTIMATED_BYTES_PER_TOKEN = 4

PLACEMENT_COLUMNS = ["sequence_id", "offset"]


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Each node records whether any sequence has a remaining capacity in its range, so a best-fit
    lookup takes O(log capacity) time regardless of how many sequences are open.
    """

    def __init__(self, capacity: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._is_used = [False] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._next_id = first_id

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence or a new one; return ``(sequence_id, offset)``."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens is no part of {self._capacity}"
            )
        if remaining := self._least_room(length):
            sequence_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_id = self._next_id
            self._next_id += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining

    def _least_room(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._is_used[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._is_used[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._is_used[node] = bool(self._with_room[remaining])
        while node := node // 2:
            self._is_used[node] = self._is_used[2 * node] or self._is_used[2 * node + 1]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    id_bytes: int | None = None,
) -> DataFrame:
    """Tokenise full texts, append ``end_id``, and split only those longer than ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its token ``ids``. These are little-endian unsigned integers of ``id_bytes``
    bytes each, by default 2 if the vocabulary fits and otherwise 4.

    A null or empty text yields only ``end_id``. Document ids may be null, and duplicate rows each
    yield their own pieces. Other columns are ignored regardless of name. Empty input returns an
    empty result.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    max_token_id = max(end_id, *tokenizer.get_vocab().values())
    id_width = id_bytes or min(size for size in ID_FORMATS if max_token_id < 256**size)
    # Broadcast the tokenizer so that it is built once per worker rather than once per task.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(broadcast_tokenizer.value, id_width)
        encode = encoder.fastest().encode
        end_token = encoder.as_bytes([end_id])
        for doc_id, text in rows:
            tokens = encode(text) + end_token
            for piece_index, start in enumerate(
                range(0, len(tokens) // id_width, max_tokens)
            ):
                ids = tokens[start * id_width : (start + max_tokens) * id_width]
                yield doc_id, piece_index, start, len(ids) // id_width, ids

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partition_rows(
        docs.select(document_id(), text_bytes()), tokenize_partition, schema
    )


def estimate_shard_count(docs: DataFrame, max_tokens: int = MAX_SEQUENCE_TOKENS) -> int:
    """Estimate the shard count for about ``PIECES_PER_SHARD`` pieces each, without tokenising."""
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return (
        num_docs + (total_bytes or 0) // (ESTIMATED_BYTES_PER_TOKEN * max_tokens)
    ) // PIECES_PER_SHARD + 1


def pack_pieces(
    pieces_df: DataFrame, num_shards: int, max_tokens: int = MAX_SEQUENCE_TOKENS
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece of ``length`` 1 to ``max_tokens``.

    Pieces are repartitioned round-robin into ``num_shards`` shards, regardless of id or length, and
    each shard is packed in one task. Each shard is a representative sample of lengths, so sharding
    costs about one extra sequence per shard. Only lengths are sent to Python; tokens stay in the JVM.

    Every piece is placed, including duplicate rows, with ties in length broken by the other
    columns. Those columns are passed through, but existing ``sequence_id`` and ``offset`` columns
    are replaced.
    """

    @pandas_udf("sequence_id long, offset long")
    def best_fit(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(
            max_tokens, first_id=TaskContext.get().partitionId() << 32
        )
        for lengths in batches:
            yield pd.DataFrame(map(sequences.place, lengths), columns=PLACEMENT_COLUMNS)

    pieces_df = pieces_df.drop(*PLACEMENT_COLUMNS)
    # Break ties deterministically so that a recomputed shard produces the same packing.
    data_types = [field.dataType for field in pieces_df.schema]
    tiebreakers = [
        pieces_df[i]
        for i, data_type in enumerate(data_types)
        if isinstance(data_type, AtomicType)
    ]
    sorted_df = pieces_df.repartition(num_shards).sortWithinPartitions(
        desc("length"), *tiebreakers
    )
    # Placement depends on preceding rows, so Spark must not move filters or sorts across the UDF.
    placement = best_fit.asNondeterministic()("length").alias("place")
    return sorted_df.select(struct("*").alias("piece"), placement).select(
        "piece.*", "place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
