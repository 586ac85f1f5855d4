"""Text models: review type and rating from review text, vegetarian flag from dish text.

Features are hashed word counts (no vocabulary has to be collected on the driver), with
optional hashed bigrams; models are Spark ML logistic and linear regressions.  Test
rows are the labelled rows whose id is divisible by 5; models never see them in
training.  Each trained pipeline is saved with its test metric.  Training passes over its
rows several times, so their features are worked out once and stored beside the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.functions.numbers import lenient_float
from menulake.sources.tables import write_and_reload

REVIEW_TYPES = ["Poor", "Average", "Good", "Very Good", "Excellent"]


def _text_features(text_col: str, n_features: int = 1 << 14, bigrams: bool = False) -> list:
    stages = [RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
              HashingTF(inputCol="_tok", outputCol="_tf1", numFeatures=n_features)]
    if not bigrams:
        return stages + [VectorAssembler(inputCols=["_tf1"], outputCol="features")]
    return stages + [
        NGram(n=2, inputCol="_tok", outputCol="_bi"),
        HashingTF(inputCol="_bi", outputCol="_tf2", numFeatures=n_features),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="features"),
    ]


def _is_test(id_col: str = "id"):
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def _fit(stages: list, train: DataFrame, path: str) -> tuple[PipelineModel, DataFrame]:
    """The pipeline of ``stages`` fitted to ``train``, and the labels and features stored at ``path`` that its last stage learned from."""
    before = Pipeline(stages=stages[:-1]).fit(train)
    features = F.col("features").alias("features", metadata={})  # else each file would describe every one of them
    stored = write_and_reload(before.transform(train).select("label", features), path)
    return PipelineModel(before.stages + [stages[-1].fit(stored)]), stored


def save_metrics(model_path: str, spark, metrics: dict) -> None:
    """Store a model's test metrics beside it."""
    spark.createDataFrame([tuple(metrics.values())], list(metrics.keys())).coalesce(1).write.mode(
        "overwrite").json(f"{model_path}/_metrics")


def train_review_type(reviews: DataFrame, model_path: str) -> tuple[DataFrame, float]:
    """Train on labelled non-test rows, predict test rows; return (id, predicted) and test accuracy."""
    labelled = reviews.where(F.col("reviews").isNotNull() & (F.col("reviews") != "")
                             & F.col("type").isin(*REVIEW_TYPES)).select("id", "reviews", "type")
    train, test = labelled.where(~_is_test()), labelled.where(_is_test())
    indexer = StringIndexer(inputCol="type", outputCol="label", stringOrderType="frequencyDesc")
    lr = LogisticRegression(maxIter=25, regParam=0.001, elasticNetParam=0.0, family="multinomial")
    model, _ = _fit([indexer] + _text_features("reviews") + [lr], train, f"{model_path}_features")
    labels = model.stages[0].labels
    out = model.transform(test)
    out = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(out)
    scored = write_and_reload(out.select("id", "predicted", "type"), f"{model_path}_predictions")
    acc = scored.agg(F.avg((F.col("predicted") == F.col("type")).cast("double"))).first()[0]
    model.write().overwrite().save(model_path)
    save_metrics(model_path, reviews.sparkSession, {"test_accuracy": float(acc or 0.0)})
    return scored.select("id", "predicted"), acc


def train_review_rating(reviews: DataFrame, model_path: str) -> tuple[DataFrame, float, float]:
    """Regress the numeric rating on text; return (id, predicted), test RMSE and mean-baseline RMSE."""
    labelled = reviews.select("id", "reviews", lenient_float("ratings").cast("double").alias("label")).where(
        F.col("reviews").isNotNull() & (F.col("reviews") != "") & F.col("label").isNotNull())
    train, test = labelled.where(~_is_test()), labelled.where(_is_test())
    lr = LinearRegression(maxIter=25, regParam=0.3, elasticNetParam=0.0)
    model, stored = _fit(_text_features("reviews", bigrams=True) + [lr], train, f"{model_path}_features")
    mean = stored.agg(F.avg("label")).first()[0]
    pred = model.transform(test).select("id", F.col("prediction").alias("predicted"), "label")
    pred = write_and_reload(pred, f"{model_path}_predictions")
    m = pred.agg(F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("rmse"),
                 F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("base")).first()
    model.write().overwrite().save(model_path)
    save_metrics(model_path, reviews.sparkSession, {"test_rmse": float(m["rmse"] or 0.0),
                                                    "baseline_rmse": float(m["base"] or 0.0)})
    return pred.select("id", "predicted"), m["rmse"], m["base"]


def train_veg_flag(food_items: DataFrame, model_path: str) -> tuple[DataFrame, float]:
    """Learn veg / non-veg from dish name and description; predict test rows and rows without a flag."""
    rows = food_items.where(F.col("item_name").isNotNull()).select(
        "id", "veg_non_veg",
        F.concat_ws(" ", F.col("item_name"), F.coalesce(F.col("item_description"), F.lit(""))).alias("text"))
    labelled = F.col("veg_non_veg").isin("veg", "non-veg")
    train = rows.where(labelled & ~_is_test()).withColumn("label", (F.col("veg_non_veg") == "veg").cast("double"))
    lr = LogisticRegression(maxIter=25, regParam=0.001)
    model, _ = _fit(_text_features("text") + [lr], train, f"{model_path}_features")
    targets = rows.where((labelled & _is_test()) | ~labelled | F.col("veg_non_veg").isNull())
    pred = model.transform(targets).select(
        "id", "veg_non_veg", F.when(F.col("prediction") == 1.0, "veg").otherwise("non-veg").alias("predicted"))
    pred = write_and_reload(pred, f"{model_path}_predictions")
    acc = pred.where(labelled & _is_test()).agg(
        F.avg((F.col("predicted") == F.col("veg_non_veg")).cast("double"))).first()[0]
    model.write().overwrite().save(model_path)
    save_metrics(model_path, food_items.sparkSession, {"test_accuracy": float(acc or 0.0)})
    return pred.select("id", "predicted"), acc


def load(model_path: str) -> PipelineModel:
    """Load a saved pipeline to score new rows."""
    return PipelineModel.load(model_path)
