"""Spark ML gradient-boosted trees and isotonic calibration, with fallbacks for single-class or empty data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.files import read_json, write_json
from marginmill.session import create_literal_df


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


@dataclass(frozen=True)
class Booster:
    """A GBT classifier over the ``features`` columns. Predicts ``constant`` if the training data lacks a class."""

    features: Sequence[str]
    trees: GBTClassificationModel | None
    constant: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        num_rounds: int,
        max_depth: int,
    ) -> "Booster":
        """Train on a materialized sample of bounded size with a binary ``label`` (0 or 1).

        Boosting makes one pass per tree level, so the sample is coalesced into a single sorted partition. This
        keeps each pass fast and makes training deterministic.
        """
        positive_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
        if positive_rate in (0, 1):
            return cls(features, None, positive_rate)
        sorted_df = (
            train_df.select("label", *features)
            .coalesce(1)
            .sortWithinPartitions("label", *features)
        )
        classifier = GBTClassifier(
            maxIter=num_rounds,
            maxDepth=max_depth,
            stepSize=0.3,
            maxBins=64,
            minInstancesPerNode=2,
            seed=0,
        )
        return cls(
            features,
            classifier.fit(_with_feature_vector(sorted_df, features)),
            positive_rate,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model. ``booster.json`` is written last so that a partial save can't be loaded."""
        if self.trees is not None:
            self.trees.save(f"{model_dir}/trees")
        metadata = {
            "features": self.features,
            "has_trees": self.trees is not None,
            "constant": self.constant,
        }
        write_json(spark, f"{model_dir}/booster.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Booster":
        metadata = read_json(spark, f"{model_dir}/booster.json")
        trees = (
            GBTClassificationModel.load(f"{model_dir}/trees")
            if metadata["has_trees"]
            else None
        )
        return cls(metadata["features"], trees, metadata["constant"])

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add ``estimate``, the predicted probability of label 1."""
        if self.trees is None:
            return df.withColumn("estimate", F.lit(self.constant))
        disabled_outputs = {
            self.trees.rawPredictionCol: "",
            self.trees.predictionCol: "",
        }
        scored_df = self.trees.transform(
            _with_feature_vector(df, self.features), disabled_outputs
        )
        return scored_df.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("estimate")
        )


def fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression that maps ``estimate`` to ``calibrated``, the observed rate of ``label`` 1.

    An example is added at each endpoint so that the curve spans 0 to 1 even if the sample lacks a class.
    """
    endpoints_df = create_literal_df(
        scored_df.sparkSession,
        [(0.0, 0.0), (1.0, 1.0)],
        "estimate double, label double",
    )
    train_df = (
        scored_df.select("estimate", F.col("label").cast("double"))
        .union(endpoints_df)
        .coalesce(1)
    )
    return IsotonicRegression(featuresCol="estimate", predictionCol="calibrated").fit(
        train_df
    )
