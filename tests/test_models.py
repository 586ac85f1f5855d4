"""Held-out quality of the text models on the sf0.01 sample lake."""

import os

from pyspark.sql import functions as F

from menulake.ml import text_models as tm


def test_review_type_beats_majority(spark, data_root, tmp_path):
    rv = spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet"))
    _, acc = tm.train_review_type(rv, str(tmp_path / "m"))
    lab = rv.where(F.col("reviews").isNotNull() & (F.col("reviews") != "") & F.col("type").isin(*tm.REVIEW_TYPES))
    train = lab.where(F.pmod("id", F.lit(5)) != 0)
    test = lab.where(F.pmod("id", F.lit(5)) == 0)
    majority = train.groupBy("type").count().orderBy(F.desc("count"), "type").first()[0]
    base = test.agg(F.avg((F.col("type") == majority).cast("double"))).first()[0]
    assert acc >= base + 0.05
    assert tm.load(str(tmp_path / "m")) is not None


def test_rating_regressor_beats_mean(spark, data_root, tmp_path):
    rv = spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet"))
    _, rmse, base = tm.train_review_rating(rv, str(tmp_path / "m"))
    assert rmse <= 0.9 * base


def test_veg_classifier_accuracy(spark, data_root, tmp_path):
    fi = spark.read.parquet(os.path.join(data_root, "sf0.01", "food_items.parquet"))
    pred, acc = tm.train_veg_flag(fi, str(tmp_path / "m"))
    assert acc >= 0.95
    assert pred.select("predicted").distinct().count() <= 2


def test_rating_regressor_reads_its_texts_once_for_training(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    rows = [(i, f"{'good' if i % 3 else 'bad'} food {i % 7}", "5" if i % 3 else "1") for i in range(200)]  # made up for the test
    reviews = spark.createDataFrame(rows, "id long, reviews string, ratings string")
    pred, _, _ = tm.train_review_rating(reviews.mapInArrow(counted, reviews.schema), str(tmp_path / "model"))
    assert pred.count() == 40
    assert read.value <= 2 * len(rows)  # once for training, once for the test rows
