"""Restaurant segments: k-means over cost for one, stars, orders placed and delivery rating."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["cost_for_one", "stars", "orders_placed", "delivery_rating"]


def restaurant_features(base: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per restaurant id: mean cost, stars, orders and delivery rating over its rows."""
    listing = base.groupBy("id").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES[:3]])
    rating = restaurants.groupBy("id").agg(F.avg(F.col("delivery_rating").cast("double")).alias("delivery_rating"))
    return listing.join(rating, "id", "left")


def segment(features: DataFrame, k: int = 5, seed: int = 7, model_path: str | None = None) -> DataFrame:
    """Assign each restaurant to one of ``k`` segments (missing features imputed by the median)."""
    imputed = [f"_{c}" for c in FEATURES]
    pipe = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(features)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(features).select("id", F.col("segment").cast("int"), *FEATURES)
