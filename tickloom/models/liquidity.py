"""Cluster stock-days into liquidity classes with k-means on log spread and log depth."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from tickloom.operators.book_metrics import (
    has_valid_sizes,
    has_valid_spread,
    spread_bps,
)
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.schemas import DOUBLE, schema
from tickloom.sources.json_records import read_json_record, write_json_record

NUM_CLUSTERS = 4
FEATURES = ("spread_bps", "depth")
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 200

MODEL_SCHEMA = schema(scales=ArrayType(DOUBLE), centres=ArrayType(ArrayType(DOUBLE)))


@dataclass(frozen=True)
class LiquidityModel:
    """The standard deviations used to scale the two log features, and the cluster centroids."""

    scales: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the scaled log features of a stock-day."""
        scales = lit(self.scales)
        return [log(name) / scales[axis] for axis, name in enumerate(FEATURES)]

    def distances(self) -> Column:
        """Return the squared Euclidean distance to each centroid."""
        return transform(
            lit(self.centres).cast(MODEL_SCHEMA["centres"].dataType),
            lambda centroid: sum(
                (x - centroid[axis]) ** 2 for axis, x in enumerate(self.point())
            ),
        )

    def cluster(self) -> Column:
        """Return the zero-based index of the nearest centroid."""
        distances = self.distances()
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the current model at ``path``."""
        write_json_record(spark, path, MODEL_SCHEMA, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LiquidityModel":
        """Load the current model from ``path``."""
        return cls(**read_json_record(spark, path, MODEL_SCHEMA))


def compute_daily_liquidity(books: DataFrame) -> DataFrame:
    """Compute the mean spread and mean top-of-book depth per symbol and day."""
    return (
        books.filter(has_valid_spread() & has_valid_sizes())
        .groupBy("symbol", "book_date")
        .agg(
            avg(spread_bps()).alias("spread_bps"),
            avg(col("bid_size1") + col("ask_size1")).alias("depth"),
        )
    )


def train(stock_days: DataFrame, num_clusters: int = NUM_CLUSTERS) -> LiquidityModel:
    """Fit k-means on materialized stock-days, numbering the clusters by ascending mean spread.

    Lloyd's algorithm is initialized from spread quantile buckets, not randomly as in MLlib. Each
    iteration lowers the squared distances, so the clusters are deterministic and never fit worse
    than the initial buckets. An iteration is one aggregation that returns one row per cluster.
    """
    stddev_exprs = [stddev_pop(log(name)) for name in FEATURES]
    count, *stddevs = stock_days.agg(F.count("*"), *stddev_exprs).first()
    model = LiquidityModel(
        [value if value and value > 1e-12 else 1.0 for value in stddevs], []
    )
    order_cols = ["spread_bps", "symbol", "book_date"]
    ranked = with_preceding_aggregates(
        stock_days, [], order_cols, total={"rank": lit(1)}
    )
    bucket = _quantile_bucket(col("rank"), count, num_clusters)
    model = _update_centroids(
        model,
        _collect_cluster_stats(ranked, model, bucket, bucket),
        stock_days,
        num_clusters,
    )
    stats = _collect_cluster_stats(stock_days, model, model.cluster(), model.cluster())

    for _ in range(MAX_ITERATIONS):
        new_model = _update_centroids(model, stats, stock_days, num_clusters)
        new_stats = _collect_cluster_stats(
            stock_days, new_model, new_model.cluster(), model.cluster()
        )
        has_converged = (
            sum(row.newcomers for row in new_stats) <= CONVERGENCE_TOLERANCE * count
        )
        if has_converged and len(new_model.centres) == len(stats):
            by_spread = sorted(stats, key=lambda row: row.spread)
            return replace(
                model, centres=[model.centres[row.cluster] for row in by_spread]
            )
        model, stats = new_model, new_stats
    raise RuntimeError(
        f"the liquidity classes did not settle in {MAX_ITERATIONS} passes"
    )


def _collect_cluster_stats(
    stock_days: DataFrame, model: LiquidityModel, cluster: Column, prev_cluster: Column
) -> list[Row]:
    """Collect the mean features, mean spread and reassigned row count, sorted by cluster."""
    stats_df = stock_days.groupBy(cluster.alias("cluster")).agg(
        array(*map(avg, model.point())).alias("mean"),
        avg("spread_bps").alias("spread"),
        count_if(cluster != prev_cluster).alias("newcomers"),
    )
    return sorted(stats_df.collect())


def _quantile_bucket(rank: Column, count: int, num_buckets: int) -> Column:
    """Map a zero-based rank to a zero-based bucket. As with NTILE, larger buckets come first."""
    bucket_size, remainder = divmod(count, num_buckets)
    starts = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    ]
    return sum(((rank >= start).cast("int") for start in starts), lit(0))


def _update_centroids(
    model: LiquidityModel, stats: list[Row], stock_days: DataFrame, num_clusters: int
) -> LiquidityModel:
    """Set the centroids to the cluster means, reseeding an empty cluster at the farthest point."""
    model = replace(model, centres=[row.mean for row in stats])
    if not 0 < len(stats) < num_clusters:
        return model
    min_distance = array_min(model.distances())
    farthest = F.max(struct(min_distance, array(*model.point())))
    distance, point = stock_days.agg(farthest).first()[0]
    return (
        replace(model, centres=[*model.centres, point]) if distance > 1e-18 else model
    )
