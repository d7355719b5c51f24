"""Models of playing style learned with Spark ML, distributed end to end."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.components import stored
from pitchside.operators.target import latest_stats_per_club, valid_percent, with_code

STYLE_FEATURES = ("possession", "passing_accuracy")


def win_share_examples(target: DataFrame, min_matches: int = 10) -> DataFrame:
    """Current rows with enough matches and valid percentages: ``label`` is the
    share of matches won; ids that are multiples of 5 are held out."""
    latest = latest_stats_per_club(target)
    ok = (
        (F.col("matches_played") >= min_matches)
        & F.col("won").isNotNull()
        & valid_percent("possession")
        & valid_percent("passing_accuracy")
    )
    return latest.where(ok).select(
        "id",
        *STYLE_FEATURES,
        (F.col("won") / F.col("matches_played")).alias("label"),
        (F.pmod(F.col("id"), F.lit(5)) == 0).alias("holdout"),
    )


def win_share_regression(target: DataFrame, degree: int = 2) -> DataFrame:
    """Fit win share on possession and passing accuracy (a ridge-regularised
    polynomial regression) on the training rows and predict every example."""
    examples = stored(target.sparkSession, win_share_examples(target), "examples")  # read by each step of the fit
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
            PolynomialExpansion(inputCol="scaled", outputCol="features", degree=degree),
            LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(examples.where(~F.col("holdout")))
    return model.transform(examples).select("id", "label", F.col("prediction").alias("predicted"), "holdout")


def holdout_quality(predictions: DataFrame) -> DataFrame:
    """Root-mean-square error on held-out rows against always predicting the
    training mean."""
    train_mean = predictions.where(~F.col("holdout")).select(F.avg("label")).first()[0]
    hold = predictions.where("holdout")
    return hold.select(
        F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("label")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("n_holdout"),
    )


def style_clusters(target: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Registered clubs grouped into ``k`` playing styles by k-means on their
    current possession and passing accuracy (standardised), with their
    nationality code and each cluster's centre in original units."""
    latest = with_code(latest_stats_per_club(target)).where(
        valid_percent("possession") & valid_percent("passing_accuracy")
    )
    latest = stored(target.sparkSession, latest.select("id", "code", *STYLE_FEATURES), "styles")  # read by each step of the fit
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    assigned = pipeline.fit(latest).transform(latest)
    centres = assigned.groupBy("cluster").agg(
        F.avg("possession").alias("cluster_possession"),
        F.avg("passing_accuracy").alias("cluster_passing"),
        F.count(F.lit(1)).alias("cluster_size"),
    )
    return assigned.join(F.broadcast(centres), "cluster").select(
        "id", "code", "possession", "passing_accuracy", F.col("cluster").cast("int").alias("cluster"),
        "cluster_possession", "cluster_passing", "cluster_size",
    )
