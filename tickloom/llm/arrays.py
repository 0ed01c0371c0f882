"""Small NumPy and Arrow steps that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The odd integer nearest to 2^64 over the golden ratio, the usual multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def map_partition_rows(
    rows: DataFrame,
    step: Callable[[Iterator[tuple]], Iterable[tuple]],
    columns: str,
    batch_rows: int = 256,
) -> DataFrame:
    """Run a generator over the rows of each partition. They travel both ways in Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in batched(step(iter_batch_rows(batches)), batch_rows):
            yield pa.record_batch(list(map(list, zip(*made))), schema=schema)

    return rows.mapInArrow(in_batches, columns)


def iter_batch_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 256
) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, of which only a few are in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into runs whose sizes, apart from each run's last, stay within ``limit``."""
    cuts = run_starts((np.cumsum(sizes) - sizes) // limit)
    return [slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)])]


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values starts."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def minimizers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that hold the least hash of some window, and the first window of each.

    Windows of equal content choose the same place within them, wherever they lie. On random
    hashes, 2 of every ``width + 1`` places are chosen.
    """
    least = hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    first_windows = run_starts(least)
    return (least[first_windows] & LOW_32_BITS_MASK).astype(np.int64), first_windows


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that half-open spans cover, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def remove_spans(text: str | bytes, runs: Iterable[tuple[int, int]]) -> str | bytes:
    """What is left of a text once these ordered, disjoint spans are cut out."""
    edges = [0, *chain.from_iterable(runs), len(text)]
    return text[:0].join(text[start:end] for start, end in batched(edges, 2))
