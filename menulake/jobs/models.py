"""Model jobs: train on the lake's tables, save the model with its test metric, return predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menulake.ml import complaint_themes as themes
from menulake.ml import segments, text_models
from menulake.plans import listings as L
from menulake.plans import menus as M
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder


def review_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating label of each held-out review (id divisible by 5)."""
    folder = run_folder(spark, "review_type_classifier")
    pred, _ = text_models.train_review_type(read_table(spark, data_dir, "reviews"), f"{folder}/model")
    return write_and_reload(pred, f"{folder}/predictions")


def review_rating_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted numeric rating of each held-out review (id divisible by 5)."""
    folder = run_folder(spark, "review_rating_regressor")
    pred, _, _ = text_models.train_review_rating(read_table(spark, data_dir, "reviews"), f"{folder}/model")
    return write_and_reload(pred, f"{folder}/predictions")


def dish_veg_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted veg flag of held-out dishes and of dishes without a flag."""
    folder = run_folder(spark, "dish_veg_classifier")
    pred, _ = text_models.train_veg_flag(read_table(spark, data_dir, "food_items"), f"{folder}/model")
    return write_and_reload(pred, f"{folder}/predictions")


def restaurant_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant ids with their k-means segment and the features it was built from."""
    folder = run_folder(spark, "restaurant_segments_kmeans")
    base = L.curate_listings(read_table(spark, data_dir, "restaurant_info")).restaurant_base
    restaurants = M.enrich_restaurants(read_table(spark, data_dir, "food_items"), base)
    features = write_and_reload(segments.restaurant_features(base, restaurants), f"{folder}/features")
    return segments.segment(features, model_path=f"{folder}/model")


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five themes of ten words each that poorly rated reviews use together."""
    return themes.learn_themes(read_table(spark, data_dir, "reviews"), run_folder(spark, "complaint_themes"))
