"""Generalised linear models, fitted with MLlib and scored as native column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.plates import (
    MIN_PATTERN_DIGITS,
    NUMBER_PATTERNS,
    digit_count,
    number_pattern,
    plate_digits,
)
from lotledger.session import materialize

Features = Mapping[str, Column]

RIDGE_PENALTY = 1e-3
REWEIGHTING_ITERATIONS = 3
# Weights are rounded to remove floating-point noise caused by distributed summation order.
WEIGHT_DECIMALS = 6
# Numbers with at least this many digits are the reference category for the length features.
COMMON_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Features,
        label: Column,
        family: str = "gaussian",
        weight: Column | float = 1.0,
    ) -> "LinearModel":
        """Fit a least-squares (``gaussian``) or logistic (``binomial``) regression.

        Features and label must not be null. Empty input yields a model that always scores 0.
        """
        feature_vector = array_to_vector(
            F.array(*[value.cast("double") for value in features.values()])
        )
        train_df = df.select(feature_vector, label.cast("double"), F.lit(weight))
        train_df = materialize(train_df.toDF("features", "label", "weight"))
        if train_df.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        estimator = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-3
        )
        model = estimator.setWeightCol("weight").fit(train_df)
        weights = [round(float(value), WEIGHT_DECIMALS) for value in model.coefficients]
        return cls(
            round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    @classmethod
    def fit_robustly(
        cls, df: DataFrame, features: Features, label: Column, scale: float
    ) -> "LinearModel":
        """Fit with the Cauchy loss, using iteratively reweighted least squares.

        Residuals much larger than ``scale`` have little influence.
        """
        model = cls.fit(df, features, label)
        for _ in range(REWEIGHTING_ITERATIONS):
            scaled_residual = (label - model.score(features)) / scale
            model = cls.fit(df, features, label, weight=1 / (1 + scaled_residual**2))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        model_df = spark.read.schema(
            "intercept double, weights map<string, double>"
        ).json(path)
        return cls(*model_df.first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON record to directory ``path``, overwriting any existing model."""
        weights = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"), weights.alias("weights")
        )
        model_df.write.mode("overwrite").json(path)

    def score(self, features: Features) -> Column:
        """Return the linear predictor: the predicted label, or log-odds for a logistic model."""
        terms = [
            value.cast("double") * self.weights[name]
            for name, value in features.items()
        ]
        return sum(terms, F.lit(self.intercept))


def with_number_attributes(plates: DataFrame) -> DataFrame:
    """Add the ``digits`` and ``pattern`` of each bare ``plate``, for ``build_number_features``."""
    return plates.withColumns(
        {"digits": digit_count(), "pattern": number_pattern(plate_digits())}
    )


def build_number_features() -> dict[str, Column]:
    """Build one-hot features for a plate number's length and digit pattern."""
    digits = F.col("digits")
    length_features = {
        f"digits_{length}": digits == length for length in range(1, COMMON_DIGITS)
    }
    has_min_digits = digits >= MIN_PATTERN_DIGITS
    return length_features | {
        name: has_min_digits & (F.col("pattern") == name) for name in NUMBER_PATTERNS
    }
