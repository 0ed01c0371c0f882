"""Jobs that train a model, save it, and run inference with the saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from tickloom.functions.times import HOUR_MS, epoch_ms
from tickloom.models import anomaly, liquidity, mid_move, volume
from tickloom.models.linear import LinearModel
from tickloom.plans.defaults import LAST_DAY_START
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input
from tickloom.sources.json_records import write_json_records
from tickloom.sources.reuse import materialize, materialize_to_parquet
from tickloom.sources.table import overwrite_table


def mid_move_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: datetime = LAST_DAY_START,
) -> DataFrame:
    """Train a mid-price direction classifier on books before ``test_from`` and score the rest."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/mid_move"
    examples = materialize_to_parquet(
        mid_move.build_move_examples(read_input(spark, data_dir, "book_snapshots"))
    )
    is_holdout = col("long_timestamp") >= epoch_ms(test_from)
    train_df = examples.filter(~is_holdout)
    mid_move.train(train_df).save(spark, f"{job_dir}/model")

    model = LinearModel.load(spark, f"{job_dir}/model")
    predictions = examples.filter(is_holdout).withColumn("p_up", model.probability())
    write_json_records(
        mid_move.evaluate_holdout(predictions, train_df), f"{job_dir}/quality"
    )
    return predictions.select("symbol", "long_timestamp", "went_up", "p_up")


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: datetime = LAST_DAY_START,
) -> DataFrame:
    """Train an hour-ahead quote volume model and forecast the day starting at ``test_from``."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/volume_forecast"
    test_hour = epoch_ms(test_from) // HOUR_MS
    trades = read_input(spark, data_dir, "agg_trades")
    examples = materialize(volume.build_hourly_examples(trades, test_hour))
    is_holdout = col("hour") >= test_hour
    volume.train(examples.filter(~is_holdout)).save(spark, f"{job_dir}/model")

    model = LinearModel.load(spark, f"{job_dir}/model")
    forecasts = volume.with_forecast(examples.filter(is_holdout), model)
    write_json_records(volume.held_out_errors(forecasts), f"{job_dir}/quality")
    hour_start = timestamp_millis(col("hour") * HOUR_MS).alias("hour_start")
    return forecasts.select("symbol", hour_start, "actual", "forecast")


def liquidity_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    classes: int = liquidity.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster stock-days by spread and depth; cluster 0 has the tightest spread."""
    path = f"{resolve_output_dir(spark, output_dir)}/liquidity/model"
    daily_metrics = materialize(
        liquidity.compute_daily_liquidity(read_input(spark, data_dir, "book_snapshots"))
    )
    liquidity.train(daily_metrics, classes).save(spark, path)
    return daily_metrics.withColumn(
        "cluster", liquidity.LiquidityModel.load(spark, path).cluster()
    )


def trade_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alert_score: float = anomaly.ALERT_THRESHOLD,
) -> DataFrame:
    """Fit per-symbol baselines and score each minute for price, volume and order flow anomalies."""
    path = f"{resolve_output_dir(spark, output_dir)}/trade_anomalies/baselines"
    minute_metrics = materialize_to_parquet(
        anomaly.compute_minute_metrics(read_input(spark, data_dir, "agg_trades"))
    )
    baselines = overwrite_table(anomaly.fit_baselines(minute_metrics), path)
    return anomaly.score_minutes(minute_metrics, baselines, alert_score)
