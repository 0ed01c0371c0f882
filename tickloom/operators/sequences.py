"""Skew-tolerant window operations over ordered groups.

A plain window sends a whole group to one task. Each operator here splits groups into partitions
of bounded size, and exchanges only the state that the result needs between them.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    inline,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.functions.numbers import floor_div

SLICE_ROWS_CONF_KEY = "spark.tickloom.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
MIN_SLICES = 5
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 8

HORIZONS_PER_BLOCK = 8


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    last: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    greatest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group.

    Each column in ``last`` gets the last preceding non-null value, each in ``total`` the sum of
    the preceding values, and each in ``greatest`` their maximum. This covers lags, as-of joins,
    row numbers, running sums and running maxima. ``order_by`` must be unique within a group. The
    input is read up to four times, so cache or materialize it if it is expensive to compute.

    Large groups are range-partitioned into even slices at sampled boundaries. Each slice is
    aggregated independently, then combined with one summary row per preceding slice. There are
    always fewer than ``2 * MAX_SLICES`` summary rows, so they are safe to broadcast.
    """
    last, total, greatest = last or {}, total or {}, greatest or {}

    def apply_window(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in last}
            | {name: coalesce(F.sum(name).over(window), lit(0)) for name in total}
            | {name: F.max(name).over(window) for name in greatest}
        )

    with_measures = rows.withColumns({**last, **total, **greatest})
    boundaries = _sample_slice_boundaries(rows, keys, order_by)
    if not boundaries:
        return apply_window(with_measures, keys, order_by)

    group_key = struct(*keys) if keys else lit(0)
    sliced, boundaries_df = _assign_slices(
        with_measures, struct(*keys, *order_by), boundaries
    )
    slice_summaries = (
        sliced.withColumn("_group", group_key)
        .join(
            broadcast(boundaries_df.select(group_key.alias("_group"))),
            "_group",
            "left_semi",
        )
        .groupBy("_slice", "_group")
        .agg(
            *[
                max_by(n, when(col(n).isNotNull(), struct(*order_by))).alias(n)
                for n in last
            ],
            *[F.sum(name).alias(name) for name in total],
            *[F.max(name).alias(name) for name in greatest],
        )
    )
    prefix_aggregates = apply_window(slice_summaries, ["_group"], ["_slice"]).select(
        "_group", "_slice", struct(*last, *total, *greatest).alias("_carried")
    )
    return (
        apply_window(sliced, ["_slice", *keys], order_by)
        .withColumn("_group", group_key)
        .join(broadcast(prefix_aggregates), ["_group", "_slice"], "left")
        .withColumns(
            {name: coalesce(name, f"_carried.{name}") for name in last}
            | {name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in total}
            | {name: F.greatest(name, f"_carried.{name}") for name in greatest}
        )
        .select(with_measures.columns)
    )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups too large for one task: at least ``MIN_SLICES`` slices of rows."""
    group_counts = rows.groupBy(*keys).count()
    return group_counts.filter(
        col("count") >= MIN_SLICES * _get_slice_rows(rows)
    ).select(*keys)


def _get_slice_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS)))


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return fewer than ``MAX_SLICES`` sorted JSON boundaries that split large groups evenly.

    Sampling only affects load balancing. The boundaries are collected as constants, so slice
    assignment is deterministic across task retries.
    """
    row_count = rows.count()
    num_slices = min(row_count // _get_slice_rows(rows), MAX_SLICES)
    if num_slices < MIN_SLICES:
        return []
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / row_count)
    sample = rows.select(struct(*keys, *order_by).alias("place")).sample(
        fraction, seed=0
    )
    sorted_keys = sort_array(collect_set("place"))
    quantiles = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    as_json = transform(
        F.slice(quantiles, 1, MAX_SLICES - 1), lambda boundary: to_json(boundary)
    )
    boundaries = sample.agg(as_json).first()[0]

    # A group that contains only one boundary is about the size of a slice, so it is not split.
    group_keys = [tuple(map(json.loads(boundary).get, keys)) for boundary in boundaries]
    boundary_counts = Counter(group_keys)
    return [
        boundary
        for boundary, key in zip(boundaries, group_keys)
        if boundary_counts[key] > 1
    ]


def _assign_slices(
    rows: DataFrame, sort_key: Column, boundaries: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``_slice`` index, and the boundaries as a DataFrame.

    The index is the number of boundaries at or before the row's sort key.
    """
    key_array_type = rows.select(array(sort_key)).schema[0].dataType

    def to_array_literal(json_keys: list[str]) -> Column:
        return from_json(lit(f"[{','.join(json_keys)}]"), key_array_type)

    sliced = rows.withColumns({"_place": sort_key, "_slice": lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        # One binary search step, over only the boundaries that can be a pivot at this depth.
        pivot = get(
            to_array_literal(boundaries[2**power - 1 :: 2 ** (power + 1)]),
            col("_slice"),
        )
        is_upper_half = coalesce(pivot <= col("_place"), lit(False))
        sliced = sliced.withColumn(
            "_slice", 2 * col("_slice") + is_upper_half.cast("int")
        )
    return sliced, rows.sparkSession.range(1).select(
        inline(to_array_literal(boundaries))
    )


def with_next_within(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``values`` from the next row in the group, or nulls if none follows within ``horizon``.

    ``time_col`` must be an integer that is unique within a group, which bounds the number of rows
    per time block. Rows near the start of a block are also replicated to the previous block.
    """
    block_length = horizon * HORIZONS_PER_BLOCK
    row_time = col(time_col)
    row_block = floor_div(row_time, block_length)
    is_in_overlap = pmod(row_time, lit(block_length)) < horizon
    blocks = when(is_in_overlap, array(row_block, row_block - 1)).otherwise(
        array(row_block)
    )
    window = Window.partitionBy("_block", *keys).orderBy(time_col)
    is_in_horizon = lead(time_col).over(window) - row_time <= horizon
    next_values = {
        n: when(is_in_horizon, lead(value).over(window)) for n, value in values.items()
    }
    return (
        rows.withColumn("_block", explode(blocks))
        .withColumns(next_values)
        .filter(col("_block") == row_block)
        .drop("_block")
    )


def trailing_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    *,
    sums: Sequence[str],
    lows: Sequence[str] = (),
    highs: Sequence[str] = (),
    ties_first: bool = False,
) -> DataFrame:
    """Replace each row's measures with their aggregates over ``(time - width, time]`` in its group.

    Spark's sliding frames re-aggregate the whole frame for every row. Instead, time is split into
    blocks of ``width``: each window is then a prefix of its own block plus a suffix of the previous
    block, and both are running aggregates. Nothing is subtracted, so a huge value causes no loss of
    precision once it has left the window. ``time_col`` must be an integer; pre-aggregating to one
    row per timestamp bounds the block size.

    With ``ties_first``, rows that share a timestamp are all kept, but are summed with each other
    first. Their sums then round as they would with one row per timestamp.
    """
    row_time = col(time_col)
    entry_edge = struct(row_time.alias("_edge"), lit(True).alias("_enters"))
    exit_edge = struct((row_time + width).alias("_edge"), lit(False).alias("_enters"))
    edges = rows.select("*", inline(array(entry_edge, exit_edge))).drop(time_col)
    edges = edges.withColumn("_block", floor_div(col("_edge"), width))
    if ties_first:
        # This column order lets the prefix window reuse the same sort.
        tie_window = Window.partitionBy("_block", *keys, "_edge", "_enters").orderBy(
            "_edge"
        )
        is_first = row_number().over(tie_window) == 1
        edges = edges.withColumns(
            {name: when(is_first, F.sum(name).over(tie_window)) for name in sums}
        )
    block_window = Window.partitionBy("_block", *keys)
    prefix_window = block_window.orderBy("_edge").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(desc("_edge")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggs(agg_func, name: str) -> list[Column]:
        prefix_agg = agg_func(when(col("_enters"), col(name))).over(prefix_window)
        suffix_agg = agg_func(when(~col("_enters"), col(name))).over(suffix_window)
        return [prefix_agg, suffix_agg]

    aggregates = (
        {
            name: sum(coalesce(part, lit(0)) for part in partial_aggs(F.sum, name))
            for name in sums
        }
        | {name: least(*partial_aggs(F.min, name)) for name in lows}
        | {name: F.greatest(*partial_aggs(F.max, name)) for name in highs}
    )
    return (
        edges.withColumns(aggregates)
        .filter("_enters")
        .withColumnRenamed("_edge", time_col)
        .select(rows.columns)
    )
