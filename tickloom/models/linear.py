"""Linear models: fitted by MLlib, saved as one JSON record, and applied as a column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit
from pyspark.sql.types import MapType

from tickloom.schemas import DOUBLE, STRING, schema
from tickloom.sources.json_records import read_json_record, write_json_record

# Ridge penalty strength, as the approximate number of pseudo-examples in a zero-weight prior.
PRIOR_EXAMPLES = 50

MODEL_SCHEMA = schema(intercept=DOUBLE, weights=MapType(STRING, DOUBLE))


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (weight * col(name) for name, weight in sorted(self.weights.items()))
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability, treating the linear predictor as log odds."""
        return 1 / (1 + exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the current model at ``path``."""
        write_json_record(spark, path, MODEL_SCHEMA, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the current model from ``path``."""
        return cls(**read_json_record(spark, path, MODEL_SCHEMA))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit ridge regression with a penalty scaled by 1/n. Empty input yields an all-zero model."""
    if not (count := examples.count()):
        return LinearModel()
    estimator = LinearRegression(solver="normal", regParam=PRIOR_EXAMPLES / count)
    return _to_linear_model(
        estimator.fit(_assemble_features(examples, features, label)), features
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit logistic regression with an L2 penalty scaled by 1/n.

    If either class is missing, return an intercept-only model of the smoothed base rate.
    """
    count, positive_count = examples.agg(F.count("*"), count_if(label)).first()
    if positive_count in (0, count):
        return LinearModel(
            math.log((positive_count + 1) / (count - positive_count + 1))
        )
    estimator = LogisticRegression(regParam=len(features) / count, tol=1e-4)
    return _to_linear_model(
        estimator.fit(_assemble_features(examples, features, label)), features
    )


def _assemble_features(
    examples: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    return assembled.select("features", label.cast("double").alias("label"))


def _to_linear_model(mllib_model, features: Sequence[str]) -> LinearModel:
    weights = mllib_model.coefficients.toArray().tolist()
    return LinearModel(mllib_model.intercept, dict(zip(features, weights)))
