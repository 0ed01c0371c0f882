"""Tests for the skew-resistant window and ranking operators against Python references."""

import random

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.samples import make_dataframe, values
from tests.settings import settings
from tickloom.operators.ranking import (
    filter_latest_candidates,
    filter_page,
    top_k_per_group,
    with_pagination,
)
from tickloom.operators.sequences import (
    trailing_totals,
    with_next_within,
    with_preceding_aggregates,
)

SCHEMA = "key string, time long, value double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["", "a", "名", None]
    key_times = {(rng.choice(keys), rng.randint(-300, 300)) for _ in range(600)}
    sorted_key_times = sorted(key_times, key=lambda pair: (pair[0] is not None, pair))
    return [
        (key, time, rng.choice([None, None, 1.0, 2.5, -4.0]))
        for key, time in sorted_key_times
    ]


def assert_preceding_aggregates(spark, rows):
    value = col("value")
    result = with_preceding_aggregates(
        make_dataframe(spark, SCHEMA, rows),
        ["key"],
        ["time"],
        last={"last": value},
        total={"sum": value},
        greatest={"max": value},
    )
    expected = []
    for key, time, _ in rows:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        last_value, max_value = (
            (preceding[-1], max(preceding)) if preceding else (None, None)
        )
        expected.append((key, time, last_value, sum(preceding), max_value))
    assert values(result, "key", "time", "last", "sum", "max") == expected


def test_preceding_aggregates_without_slicing(spark, rows):
    assert_preceding_aggregates(spark, rows)


def test_preceding_aggregates_with_slicing(spark, rows, as_if_large):
    assert_preceding_aggregates(spark, rows)


def test_forward_fills_across_all_null_slices(spark, as_if_large):
    assert_preceding_aggregates(
        spark, [("hot", time, 7.0 if time == 3 else None) for time in range(200)]
    )


def test_single_group_is_distributed_across_tasks(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_preceding_aggregates(
            spark.range(2_000), [], ["id"], total={"before": lit(1)}
        )
        task_rows = values(
            numbered_df.withColumn("task", spark_partition_id()), "id", "before", "task"
        )
    assert all(row_id == preceding_count for row_id, preceding_count, _ in task_rows)
    tasks = [task for _, _, task in task_rows]
    assert max(map(tasks.count, set(tasks))) < len(tasks) / 3


@pytest.mark.parametrize("horizon", [1, 3])
def test_finds_next_row_within_horizon(spark, rows, horizon):
    df = make_dataframe(spark, SCHEMA, rows)
    result = with_next_within(df, ["key"], "time", horizon, {"next": col("time")})
    expected = [
        (
            key,
            time,
            next((t for k, t, _ in rows if k == key and 0 < t - time <= horizon), None),
        )
        for key, time, _ in rows
    ]
    assert values(result, "key", "time", "next") == expected


@pytest.mark.parametrize("width", [1, 7])
def test_trailing_totals(spark, rows, width):
    df = make_dataframe(spark, SCHEMA, rows).selectExpr(
        "*", "value AS low", "value AS high"
    )
    measures = {"sums": ["value"], "lows": ["low"], "highs": ["high"]}
    result = trailing_totals(df, ["key"], "time", width, **measures)
    expected = []
    for key, time, _ in rows:
        window = [
            v
            for k, t, v in rows
            if k == key and 0 <= time - t < width and v is not None
        ]
        expected.append(
            (
                key,
                time,
                sum(window),
                min(window, default=None),
                max(window, default=None),
            )
        )
    assert values(result, "key", "time", "value", "low", "high") == expected


def test_large_value_outside_window_causes_no_precision_loss(spark):
    df = make_dataframe(spark, SCHEMA, [("a", 0, 1e30), ("a", 5, 0.25), ("a", 11, 0.5)])
    totals_df = trailing_totals(df, ["key"], "time", 10, sums=["value"])
    assert values(totals_df, "time", "value")[-1] == (11, 0.75)


def test_latest_candidates_include_ties_on_large_table(spark):
    ticks_df = spark.range(2_000_000).withColumn("time", expr("id div 4"))
    assert values(filter_latest_candidates(ticks_df, "time", 5), "id") == list(
        range(1_999_992, 2_000_000)
    )


def test_top_k_per_group_with_pagination(spark, rows):
    df = make_dataframe(spark, SCHEMA, rows).repartition(5)
    paginated_df = with_pagination(
        top_k_per_group(df, ["key"], [desc("time")], 41), ["key"], "position"
    )
    hot_key_df = paginated_df.filter(col("key") == "hot")
    latest_times = sorted(
        (time for key, time, _ in rows if key == "hot"), reverse=True
    )[:41]
    assert values(hot_key_df, "position", "time") == list(enumerate(latest_times, 1))
    assert values(filter_page(hot_key_df, 3), "position", "total_pages") == [(41, 3)]
    with pytest.raises(ValueError, match="counted from 1"):
        filter_page(hot_key_df, 0)
