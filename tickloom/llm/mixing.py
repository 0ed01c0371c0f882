"""Mix sources to target weights by systematic sampling.

Each document has an expected copy count of ``target / source size``. Within a source, a cumulative
sum of these counts starts at a random offset, and a document is emitted once for every integer that
its interval crosses. Its copy count is therefore always the floor or ceiling of the expected count.
Documents are ordered by size, so long and short ones are both sampled at the right rate and the
sampled word count stays close to the target.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.corpus import text_or_empty, word_count
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.sources.reuse import materialize_to_parquet

SIZE_CLASSES_PER_DOUBLING = 8

# Sum expected copies as exact decimals so that rounding errors cannot add or drop a copy.
COPIES_DECIMAL_TYPE = "decimal(24, 10)"


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine how many words to sample from each source.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order, null last. The overall budget
    is ``total`` times the corpus word count. Each source is capped at ``max_epochs`` times its own
    word count, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its ``copies`` count from ``plan_mix``."""
    sampled_df = _sample_documents(docs, struct("*"), config)
    return sampled_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes and targets are word counts over the full texts. The result is deterministic for the same
    rows and seed, regardless of partitioning.

    A null or empty text has size 0, and a source with no words contributes nothing. Null is treated
    as a separate source. Ids may be null, and duplicate rows count as separate documents. Documents
    of equal size are ordered by hash. Other columns are ignored regardless of name. Empty input
    returns an empty result.
    """
    sampled_df = _sample_documents(docs, struct("doc_id", "source"), config)
    return sampled_df.select("row.*", "size", "source_size", "target", "copies")


def _sample_documents(docs: DataFrame, payload: Column, config: MixConfig) -> DataFrame:
    """Return each document's ``payload`` as ``row``, with its sampling statistics and copy count.

    Document columns outside ``payload`` are not shuffled. The prefix sum runs in two stages, across
    cells and then within each cell, so no single task processes a whole source. A cell is one salt
    bucket of one size class. The number of salts grows with the square root of the row count, which
    keeps both the cells per source and the rows per cell small.
    """
    num_salts = math.isqrt(docs.count()) // 16 + 1
    size_class = floor(log2(col("size") + 1) * SIZE_CLASSES_PER_DOUBLING)
    salted_df = docs.select(
        payload.alias("row"),
        _source_key(col("source")).alias("origin"),
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("lot"),
    ).withColumn("cell", size_class * num_salts + pmod("lot", lit(num_salts)))

    cell_sizes_df = salted_df.groupBy("origin", "cell").agg(
        count("*").alias("n"), F.sum("size").alias("size")
    )
    cell_offsets_df = _compute_cell_offsets(
        materialize_to_parquet(cell_sizes_df), config
    )

    cell_window = Window.partitionBy("origin", "cell").orderBy("size", "lot")
    cell_window = cell_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    interval_end = (col("cell_start") + F.sum("expected").over(cell_window)).cast(
        COPIES_DECIMAL_TYPE
    )
    num_copies = floor("end") - floor(col("end") - col("expected"))
    intervals_df = salted_df.join(
        cell_offsets_df, ["origin", "cell"], "left"
    ).withColumn("end", interval_end)
    return intervals_df.withColumn("copies", num_copies.cast("long"))


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the sort order of sources, with null last."""
    return coalesce(concat(lit("+"), source), lit("null"))


def _compute_cell_offsets(cells_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each cell with its source's statistics and its start offset in the prefix sum."""
    sources_df = cells_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets_df = _with_targets(
        materialize_to_parquet(_with_weights(sources_df, config)), config
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        COPIES_DECIMAL_TYPE
    )
    random_offset = pmod(xxhash64(lit(config.seed), "origin"), lit(10**9)) / 10**9

    preceding_window = Window.partitionBy("origin").orderBy("cell")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    cell_copies = (col("n").cast("decimal(13, 0)") * col("expected")).cast(
        COPIES_DECIMAL_TYPE
    )
    cell_start = (
        random_offset.cast(COPIES_DECIMAL_TYPE)
        + coalesce(F.sum(cell_copies).over(preceding_window), lit(0))
    ).cast(COPIES_DECIMAL_TYPE)
    return (
        cells_df.join(targets_df, "origin")
        .withColumn("expected", expected_copies)
        .select(
            "origin",
            "cell",
            "source_size",
            "target",
            "expected",
            cell_start.alias("cell_start"),
        )
    )


def _with_weights(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        source_key = col("origin")
        weight_cases = [
            when(source_key == _source_key(lit(s)), float(w))
            for s, w in config.weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_cycle = lit([float(weight) for weight in config.weights])
    ranked_df = with_preceding_aggregates(
        sources_df, [], ["origin"], total={"rank": lit(1)}
    )
    return ranked_df.withColumn(
        "weight", weight_cycle[(col("rank") % len(config.weights)).cast("int")]
    )


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, allocated by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            total_words * config.total - capped_words * config.max_epochs
        ) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources_df.withColumn("target", least(cap, weight * words_per_weight))
