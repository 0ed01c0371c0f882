"""Test the machine learning jobs, evaluating predictive models on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.samples import (
    NOW_MS,
    append_table_files,
    at,
    book,
    read_json_records,
    collect_records,
    trade,
    values,
)
from tickloom.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.plans import learning

TEST_DAY_MS = NOW_MS - DAY_MS


def roc_area(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = np.array(labels)
    return (ranks[positives].sum() - positives.sum() * (positives.sum() + 1) / 2) / (
        positives.sum() * (~positives).sum()
    )


def make_book_with_bid(ms, bid, **overrides):
    return book(ms=ms, bid_price1=bid, ask_price1=bid + 0.02, **overrides)


def test_mid_move_classifier_is_competitive_with_baselines_on_holdout_day(
    spark, medium_market, tmp_path
):
    predictions_df = learning.mid_move_classifier(spark, medium_market, str(tmp_path))
    predictions = pd.DataFrame(collect_records(predictions_df))
    metrics = {
        row["predictor"]: row
        for row in read_json_records(tmp_path / "mid_move/quality")
    }
    model_metrics = metrics["model"]
    assert model_metrics["examples"] == len(predictions) >= 300
    assert model_metrics["roc_area"] == pytest.approx(
        roc_area(predictions.went_up, predictions.p_up)
    )
    squared_errors = (predictions.p_up - predictions.went_up) ** 2
    assert model_metrics["mean_squared_error"] == pytest.approx(squared_errors.mean())
    assert model_metrics["roc_area"] >= metrics["bid_share"]["roc_area"] - 0.03 > 0.5
    assert (
        model_metrics["mean_squared_error"]
        < metrics["training_up_rate"]["mean_squared_error"]
    )


def test_mid_move_examples_exclude_gaps_ties_and_invalid_books(spark, tmp_path):
    start = TEST_DAY_MS
    rows = [
        make_book_with_bid(start, 10.0),
        make_book_with_bid(start, 10.0, read_from="elsewhere"),
        make_book_with_bid(start + 1, 5.0),
        make_book_with_bid(start + 1, 6.0),
        make_book_with_bid(start + 2, 5.0, ask_size5=math.nan),
        make_book_with_bid(start + 3, 5.0, bid_size3=None),
        make_book_with_bid(start + 10_000, 11.0),
        make_book_with_bid(start + 20_001, 12.0),
        make_book_with_bid(start + 20_002, 12.0),
        make_book_with_bid(start + 20_003, 9.0),
    ]
    predictions_df = learning.mid_move_classifier(
        spark, append_table_files(tmp_path, book_snapshots=rows)
    )
    expected = [(start, True, 0.5), (start + 20_002, False, 0.5)]
    assert values(predictions_df, "long_timestamp", "went_up", "p_up") == expected


def test_volume_forecast_outperforms_both_baselines(spark, medium_market, tmp_path):
    forecasts = pd.DataFrame(
        collect_records(learning.volume_forecast(spark, medium_market, str(tmp_path)))
    )
    [metrics] = read_json_records(tmp_path / "volume_forecast/quality")
    assert set(forecasts.groupby("symbol").size()) == {24}
    assert (forecasts.forecast >= 0).all()
    rmse = math.sqrt(((forecasts.forecast - forecasts.actual) ** 2).mean())
    assert metrics["model_rmse"] == pytest.approx(rmse)
    assert rmse < min(metrics["previous_hour_rmse"], metrics["previous_day_mean_rmse"])


def test_volume_forecast_has_no_lookahead_leakage(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        trade(hour + 200, TEST_DAY_MS + hour * HOUR_MS, rng.uniform(1, 99), 1.0, symbol)
        for symbol in "ABC"
        for hour in range(-144, 12)
    ]
    rows += [
        trade(1, 0, symbol="ANCIENT"),
        trade(1, TEST_DAY_MS, symbol="NEW"),
        rows[-1],
    ]
    noon = at(TEST_DAY_MS + 12 * HOUR_MS)
    data_dir = append_table_files(tmp_path, agg_trades=rows)
    columns = ("hour_start", "symbol", "actual", "forecast")
    before = values(learning.volume_forecast(spark, data_dir), *columns)
    append_table_files(
        data_dir, agg_trades=[trade(999, TEST_DAY_MS + 12 * HOUR_MS, 1e6, 1.0, "A")]
    )
    after = values(learning.volume_forecast(spark, data_dir), *columns)

    assert {row[1] for row in after} == {"A", "B", "C", "ANCIENT"}
    assert [row[2] for row in after if row[0] == noon] == [
        pytest.approx(math.log1p(1e6)),
        0,
        0,
        0,
    ]
    forecasts_through_noon = [
        [row[3] for row in result if row[0] <= noon] for result in (before, after)
    ]
    assert forecasts_through_noon[0] == pytest.approx(forecasts_through_noon[1])


def test_liquidity_clusters_converge_are_ordered_by_spread_and_beat_quartiles(
    spark, medium_market, tmp_path
):
    symbol_days = pd.DataFrame(
        collect_records(
            learning.liquidity_clusters(spark, medium_market, str(tmp_path))
        )
    )
    symbol_days = symbol_days.sort_values(["spread_bps", "symbol", "book_date"])
    points = np.log(symbol_days[["spread_bps", "depth"]].to_numpy())
    [saved_model] = read_json_records(tmp_path / "liquidity/model")
    assert saved_model["scales"] == pytest.approx(points.std(axis=0))
    points /= points.std(axis=0)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    clusters = [points[symbol_days.cluster == cluster_id] for cluster_id in range(4)]
    centroids = np.array([group.mean(axis=0) for group in clusters])
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == symbol_days.cluster).mean() >= 0.99
    assert symbol_days.groupby("cluster").spread_bps.mean().is_monotonic_increasing
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))


@pytest.mark.parametrize(
    ("sizes", "classes"),
    [([], 0), ([1.0], 1), ([1.0] * 9 + [2.0], 2), ([1.0] * 20 + [2.0, 3.0, 900.0], 4)],
)
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, sizes, classes):
    rows = [book(f"S{index:02d}", bid_size1=size) for index, size in enumerate(sizes)]
    data_dir = append_table_files(
        tmp_path, book_snapshots=[*rows, book("CROSSED", bid_price1=99.0)]
    )
    cluster_ids = values(learning.liquidity_clusters(spark, data_dir), "cluster")
    assert (len(cluster_ids), set(cluster_ids)) == (len(sizes), set(range(classes)))


def test_detects_injected_anomalies_and_their_causes(spark, tmp_path):
    rng = random.Random(10)
    rows = [trade(1, NOW_MS, symbol="ALONE"), trade(-1, NOW_MS, math.nan)]
    price = 100.0
    for minute in range(400):
        price *= math.exp(rng.uniform(-0.001, 0.001) + (0.05 if minute == 100 else 0))
        trade_count = 60 if minute == 300 else 6
        for offset_ms in range(trade_count):
            quantity = rng.uniform(0.5, 1.5) * (
                500 if minute == 200 else 6 / trade_count
            )
            ms = NOW_MS + minute * MINUTE_MS + offset_ms
            is_sell = minute != 300 and rng.random() < 0.5
            rows.append(trade(len(rows), ms, price, quantity, is_buyer_maker=is_sell))
    scores_df = learning.trade_anomaly_scores(
        spark, append_table_files(tmp_path, agg_trades=rows + rows[:50])
    )
    assert scores_df.count() == 401
    assert values(scores_df.filter("is_anomaly"), "minute_start", "cause") == [
        (at(NOW_MS + minute * MINUTE_MS), cause)
        for minute, cause in [(100, "price"), (200, "volume"), (300, "flow")]
    ]


def test_flags_volume_spike_with_ten_minutes_of_history(spark, tmp_path):
    sizes = [1.0, 1.2, 0.9, 1.1, 0.8, 900.0, 1.0, 1.3, 0.9, 1.1]
    rows = [
        trade(n, NOW_MS + n * MINUTE_MS, 100.0, size) for n, size in enumerate(sizes)
    ]
    scores_df = learning.trade_anomaly_scores(
        spark, append_table_files(tmp_path, agg_trades=rows)
    )
    anomalies = values(scores_df.filter("is_anomaly"), "minute_start", "cause")
    assert anomalies == [(at(NOW_MS + 5 * MINUTE_MS), "volume")]


@pytest.mark.parametrize("hours", [25, 26, 144])
def test_volume_forecast_fits_on_short_history(spark, tmp_path, out, hours):
    rows = [
        trade(n, TEST_DAY_MS + n * HOUR_MS, 2.0 ** (n % 24)) for n in range(-hours, 24)
    ]
    learning.volume_forecast(spark, append_table_files(tmp_path, agg_trades=rows), out)
    [saved_model], [metrics] = (
        read_json_records(f"{out}/volume_forecast/{name}")
        for name in ("model", "quality")
    )
    assert len(saved_model["weights"]) == 7
    assert hours < 48 or metrics["model_rmse"] < metrics["previous_day_mean_rmse"] * 0.7
