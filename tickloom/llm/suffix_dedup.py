"""Exact substring deduplication: remove every long byte string that repeats in the corpus.

The suffix index identifies tied anchors. Only those suffixes are sorted to full depth here, in both
directions from the anchor. The longest common prefixes (LCP) of adjacent entries then determine
exactly which windows repeat, by comparing bytes rather than hashes.

A window's *shift* is the distance from its start to its anchor. For a range of shifts, the *core*
is the bytes common to all the windows, and the *context* is the text they cover. Contexts are
partitioned by core. When a core is a hot key, for example at the edge of a very common passage, the
shift range is split. The subranges have longer cores, which separate the contexts and reduce skew.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import map_partition_rows, merge_spans, remove_spans
from tickloom.llm.corpus import document_id, document_key, text_bytes
from tickloom.llm.joins import group_by_bucket, find_hot_keys, choose_bucket_count
from tickloom.llm.suffix_index import SuffixSamplingConfig, SuffixIndex
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.reuse import materialize_to_parquet

BATCHES = 6
LANE_CONTEXTS = 20_000
REMEMBERED_CONTEXTS = 100_000

# A core is hot if it has CROWD_HITS distinct contexts in a CROWD_SAMPLE fraction of the documents.
CROWD_SAMPLE = 0.015
CROWD_HITS = 12
CUTS_PER_CROWD = 6

CONTEXT_COLUMNS = """
    core long, document long, doc_id long, start int, end int, anchor int, context binary
"""
CLEANED_COLUMNS = """
    doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary
"""


def remove_repeated_strings(
    docs: DataFrame,
    sampling: SuffixSamplingConfig = SuffixSamplingConfig(),
    num_batches: int = BATCHES,
) -> DataFrame:
    """Index ``docs`` in batches in the shared directory, then apply ``remove_indexed_repeats``."""
    index = SuffixIndex(
        docs.sparkSession, resolve_output_dir(docs.sparkSession, None), sampling
    )
    index.add(docs, num_batches)
    return remove_indexed_repeats(docs, index)


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs at another position in ``docs``.

    All of ``docs`` must already be indexed, in any number of loads. Each output row has ``doc_id``,
    the UTF-8 length ``n_bytes``, the maximal ``removed`` spans, and the ``kept`` bytes, which may
    contain partial characters. Duplicates are detected on the original input, may overlap, may
    occur within one text, and never span texts. All occurrences are removed, so no tie-breaking is
    needed.

    A null text is treated as empty, and texts are never truncated. Ids may be null or duplicated; a
    duplicate row counts as another occurrence of its text. Other columns are ignored regardless of
    name. Empty input produces an empty result.
    """
    texts = docs.select(document_key(), document_id(), text_bytes())
    ties, sampling = index.ties(), index.sampling
    num_buckets = choose_bucket_count(docs, ties.count() // LANE_CONTEXTS)

    def compare_contexts(contexts: pa.Table) -> pa.Table:
        return _find_repeated_spans(contexts, sampling)

    # Both joins have the same left side and join key, so Spark shuffles the texts only once.
    anchors = ties.groupBy("document").agg(collect_set("offset").alias("anchors"))
    contexts = _extract_contexts(
        texts.join(anchors, "document"), sampling, _find_hot_cores(texts, sampling)
    )
    bucketed_df = contexts.withColumn(
        "lane", pmod("core", lit(num_buckets)).cast("int")
    ).drop("core")
    spans = (
        group_by_bucket(bucketed_df, "lane", num_buckets)
        .applyInArrow(compare_contexts, "owner long, owner_id long, start int, end int")
        .groupBy("owner", "owner_id")
        .agg(collect_set(array("start", "end")).alias("spans"))
    )
    doc_id_matches = coalesce(col("doc_id") == col("owner_id"), lit(True))
    texts_with_spans = texts.join(
        spans, (col("document") == col("owner")) & doc_id_matches, "left"
    )
    return map_partition_rows(
        texts_with_spans.select("doc_id", "text", "spans"),
        _remove_duplicate_spans,
        CLEANED_COLUMNS,
    )


def _find_hot_cores(texts: DataFrame, sampling: SuffixSamplingConfig) -> set[int]:
    """Return a bounded set of frequent cores. It affects only load balancing, not the result."""
    sample = materialize_to_parquet(texts.sample(CROWD_SAMPLE, seed=0))
    sample = sample.withColumn("anchors", lit(None).cast("array<int>"))
    hot_cores: set[int] = set()
    num_shifts = sampling.reach + 1
    while num_shifts > 1:
        contexts = _extract_contexts(sample, sampling, frozenset(hot_cores))
        distinct_contexts = contexts.select("core", xxhash64("context")).distinct()
        detected_cores = {
            row.core
            for row in find_hot_keys(distinct_contexts, "core", CROWD_HITS).collect()
        }
        if not detected_cores:
            break
        hot_cores |= detected_cores
        num_shifts = -(-num_shifts // CUTS_PER_CROWD)
    return hot_cores


def _extract_contexts(
    texts: DataFrame, sampling: SuffixSamplingConfig, hot_cores: Collection[int]
) -> DataFrame:
    """Extract the contexts of each text's ``anchors``, or of all its anchors if that is null.

    Each window belongs to one context. A context that a task has already seen twice is a known
    duplicate, and the first two occurrences represent it in the comparison. Later occurrences are
    emitted as spans without their bytes and can go to any task.
    """
    window_size = sampling.min_bytes

    def split_contexts(
        text: bytes,
        anchor: int,
        anchor_shifts: range,
        shifts: range,
        seen_counts: Counter,
    ) -> Iterator[tuple]:
        """Yield (start, end, core) for ``anchor_shifts`` within ``shifts``.

        The core is None for known duplicates.
        """
        min_shift = max(anchor_shifts[0], shifts[0])
        max_shift = min(anchor_shifts[-1], shifts[-1])
        if min_shift > max_shift:
            return
        start = anchor - max_shift
        end = anchor - min_shift + window_size
        key = len(shifts), text[start:end]
        seen_counts[key] += 1
        core = (
            xxh3_64_intdigest(
                text[anchor - shifts[0] : anchor - shifts[-1] + window_size]
            )
            >> 1
        )
        if seen_counts[key] > 2:
            yield start, end, None
        elif core in hot_cores and len(shifts) > 1:
            step = -(-len(shifts) // CUTS_PER_CROWD)
            for low, high in pairwise([*shifts[::step], shifts.stop]):
                yield from split_contexts(
                    text, anchor, anchor_shifts, range(low, high), seen_counts
                )
        else:
            yield start, end, core

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen_counts: Counter[tuple[int, bytes]] = Counter()
        for document, doc_id, text, anchors in rows:
            selected_anchors = range(len(text)) if anchors is None else set(anchors)
            duplicate_spans = []
            for anchor, first, last in sampling.anchors(text):
                if anchor not in selected_anchors:
                    continue
                anchor_shifts = range(anchor - last, anchor - first + 1)
                for start, end, core in split_contexts(
                    text, anchor, anchor_shifts, range(sampling.reach + 1), seen_counts
                ):
                    if core is None:
                        duplicate_spans.append((start, end))
                    else:
                        yield core, document, doc_id, start, end, anchor, text[
                            start:end
                        ]
                if len(seen_counts) > REMEMBERED_CONTEXTS:
                    seen_counts.clear()
            for start, end in merge_spans(duplicate_spans):
                yield document, document, doc_id, start, end, None, None

    input_df = texts.select("document", "doc_id", "text", "anchors")
    return map_partition_rows(
        input_df, process_partition, CONTEXT_COLUMNS, batch_rows=4096
    )


def _find_repeated_spans(rows: pa.Table, sampling: SuffixSamplingConfig) -> pa.Table:
    """Return the span covered by each context's repeated windows.

    All windows in a context contain its anchor, so they form a single contiguous span.
    """
    column_names = ["owner", "owner_id", "start", "end"]
    is_known_duplicate = pc.field("context").is_null()
    known_spans = rows.filter(is_known_duplicate).select(
        ["document", "doc_id", "start", "end"]
    )
    rows = rows.filter(~is_known_duplicate)
    anchors = rows["anchor"].to_numpy()
    prefix_lengths = anchors - rows["start"].to_numpy()
    suffix_lengths = rows["end"].to_numpy() - anchors
    contexts = list(zip(rows["context"].to_pylist(), prefix_lengths.tolist()))
    suffixes = _SortedStrings(
        [context[offset:] for context, offset in contexts], sampling.min_bytes
    )
    reversed_prefixes = _SortedStrings(
        [context[:offset][::-1] for context, offset in contexts], sampling.min_bytes
    )

    min_shifts = np.full(len(contexts), -1, np.int32)
    max_shifts = np.zeros(len(contexts), np.int32)
    for shift in range(sampling.reach + 1):
        suffix_depth = sampling.min_bytes - shift
        candidates = np.flatnonzero(
            (prefix_lengths >= shift) & (suffix_lengths >= suffix_depth)
        )
        window_keys = suffixes.classes(suffix_depth, candidates) * (
            len(contexts) + 1
        ) + reversed_prefixes.classes(shift, candidates)
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        duplicates = candidates[counts[inverse] > 1]
        min_shifts[duplicates[min_shifts[duplicates] < 0]] = shift
        max_shifts[duplicates] = shift

    span_columns = [
        rows["document"],
        rows["doc_id"],
        anchors - max_shifts,
        anchors - min_shifts + sampling.min_bytes,
    ]
    detected_spans = pa.table(span_columns, column_names).filter(min_shifts >= 0)
    return pa.concat_tables(
        [pa.table(known_spans.columns, column_names), detected_spans]
    )


class _SortedStrings:
    """Lexicographic ranks and LCP array for strings of at most ``width`` bytes."""

    def __init__(self, strings: list[bytes], width: int) -> None:
        order = sorted(range(len(strings)), key=strings.__getitem__)
        sorted_strings = [strings[index] for index in order]
        lengths = np.array(list(map(len, sorted_strings)), np.int64)
        byte_matrix = (
            np.array(sorted_strings, f"S{width + 1}")
            .view(np.uint8)
            .reshape(-1, width + 1)
        )
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, width] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self._common = np.append(0, lcp)
        self._ranks = np.argsort(order)

    def classes(self, depth: int, indices: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for the strings at ``indices``, by first ``depth`` bytes."""
        return np.cumsum(self._common < depth)[self._ranks[indices]]


def _remove_duplicate_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, spans in rows:
        removed_spans = merge_spans(spans or ())
        yield doc_id, len(text), removed_spans, remove_spans(text, removed_spans)
