"""Streaming jobs survive restarts; the database store round-trips rows exactly."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from menulake.analytics.quality import dedup_reviews
from menulake.sources.tables import table_path
from menulake.streaming import ingest, pages, reviews


def test_review_counts_restart_equals_batch(spark, data_root, tmp_path):
    lake = os.path.join(data_root, "sf0.01")
    path = table_path(lake, "reviews")
    for _ in range(2):
        reviews.start_review_counts(spark, path, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = {r["restaurant_name"]: (r["n_reviews"], r["n_rated"]) for r in
           reviews.review_counts_table(spark, str(tmp_path / "out")).collect()}
    raw = spark.read.parquet(path)
    want = {r[0]: (r[1], r[2]) for r in reviews.running_counts(raw).collect()}
    assert got == want


def test_dedup_stream_restart_emits_once(spark, data_root, tmp_path):
    lake = os.path.join(data_root, "odd")
    path = table_path(lake, "reviews")
    for _ in range(2):
        reviews.start_dedup(spark, path, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out"))
    content = ["restaurant_name", "user_name", "reviews", "timestamp", "ratings", "type"]
    assert out.count() == dedup_reviews(spark.read.parquet(path)).count()
    assert out.groupBy(*content).count().where("count > 1").count() == 0


def test_ingest_restart_adds_nothing(spark, data_root, tmp_path):
    lake = os.path.join(data_root, "sf0.1")
    path = table_path(lake, "landed_objects")
    ingest.start_ingest(spark, path, str(tmp_path / "lake"), str(tmp_path / "ck")).awaitTermination()
    first = ingest.ingested_rows(spark, str(tmp_path / "lake")).count()
    ingest.start_ingest(spark, path, str(tmp_path / "lake"), str(tmp_path / "ck")).awaitTermination()
    rows = ingest.ingested_rows(spark, str(tmp_path / "lake"))
    assert rows.count() == first > 0
    keys = rows.groupBy("object_key").agg(F.countDistinct("table_name").alias("t"))
    assert keys.where("t > 1").count() == 0


def test_latest_pages_stream(spark, data_root, tmp_path):
    lake = os.path.join(data_root, "sf0.01")
    path = table_path(lake, "web_pages")
    pages.start_latest_pages(spark, path, str(tmp_path / "ch"), str(tmp_path / "ck")).awaitTermination()
    got = pages.current_pages(spark, str(tmp_path / "ch"))
    raw = spark.read.parquet(path)
    want = raw.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    assert got.count() == want.count()
    assert got.join(want, ["url", "fetched_at"], "left_anti").count() == 0


def test_ingest_takes_earliest_event_whatever_the_arrival_order(spark, tmp_path):
    # Made-up landing events: the later upload of a key lands first, the earlier one in a later batch.
    schema = "object_key string, bucket string, event_name string, event_time timestamp, size bigint, body string"
    late = spark.createDataFrame([("reviews/a.csv", "b", "put", None, 1, '"1"|"R"|"u"|"late"|"t"|"5"|"Good"\n')],
                                 schema).withColumn("event_time", F.to_timestamp(F.lit("2023-02-02 00:00:00")))
    early = spark.createDataFrame([("reviews/a.csv", "b", "put", None, 1, '"1"|"R"|"u"|"early"|"t"|"5"|"Good"\n'),
                                   ("reviews/a.csv", "b", "removed", None, 0, None)],
                                  schema).withColumn("event_time", F.to_timestamp(F.lit("2023-02-01 00:00:00")))
    landing = tmp_path / "landing"
    late.coalesce(1).write.parquet(str(landing / "one"))
    early.coalesce(1).write.mode("append").parquet(str(landing / "one"))
    lake, ck = str(tmp_path / "lake"), str(tmp_path / "ck")
    ingest.start_ingest(spark, str(landing / "one"), lake, ck, files_per_trigger=1).awaitTermination()
    rows = ingest.ingested_rows(spark, lake).collect()
    assert [(r["object_key"], r["fields"][2]) for r in rows] == [("reviews/a.csv", "early")]
    ingest.start_ingest(spark, str(landing / "one"), lake, ck, files_per_trigger=1).awaitTermination()
    assert ingest.ingested_rows(spark, lake).count() == 1


def test_ingest_late_earlier_event_without_good_lines(spark, tmp_path):
    # Made-up events: the later upload lands first; the earlier upload, arriving later, has only a bad line.
    schema = "object_key string, bucket string, event_name string, event_time timestamp, size bigint, body string"
    late = spark.createDataFrame([("reviews/b.csv", "b", "put", None, 1, '"1"|"R"|"u"|"late"|"t"|"5"|"Good"\n')],
                                 schema).withColumn("event_time", F.to_timestamp(F.lit("2023-02-02 00:00:00")))
    early = spark.createDataFrame([("reviews/b.csv", "b", "put", None, 1, '"x"|"bad"\n')],
                                  schema).withColumn("event_time", F.to_timestamp(F.lit("2023-02-01 00:00:00")))
    landing = str(tmp_path / "landing")
    late.coalesce(1).write.parquet(landing)
    early.coalesce(1).write.mode("append").parquet(landing)
    lake = str(tmp_path / "lake")
    ingest.start_ingest(spark, landing, lake, str(tmp_path / "ck"), files_per_trigger=1,
                        database="ingest_test_late").awaitTermination()
    assert ingest.ingested_rows(spark, lake).count() == spark.table("ingest_test_late.reviews").count() == 0


@pytest.mark.parametrize("with_csv", [True, False])
def test_ingest_of_batches_without_csv_files(spark, tmp_path, with_csv):
    # Made-up events: a text file lands first, and perhaps an export in the next batch.
    schema = "object_key string, bucket string, event_name string, event_time timestamp, size bigint, body string"
    when = dt.datetime(2023, 2, 1)
    landing, lake, database = str(tmp_path / "landing"), str(tmp_path / "lake"), f"ingest_test_{with_csv}"
    spark.createDataFrame([("README.txt", "b", "put", when, 1, "hello")], schema).coalesce(1).write.parquet(landing)
    if with_csv:
        rows = [("reviews/c.csv", "b", "put", when, 1, '"1"|"R"|"u"|"fine"|"t"|"5"|"Good"\n')]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    ingest.start_ingest(spark, landing, lake, str(tmp_path / "ck"), files_per_trigger=1, database=database).awaitTermination()
    returned = [(r["table_name"], r["id"]) for r in ingest.ingested_rows(spark, lake).collect()]
    catalogued = [(t, r["id"]) for t in ("restaurant_info", "food_items", "reviews") for r in spark.table(f"{database}.{t}").collect()]
    assert returned == catalogued == ([("reviews", 1)] if with_csv else [])
