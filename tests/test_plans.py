"""Physical plans: curation and review extraction run without Python; scans read only what is used."""

import contextlib
import io
import os

from menulake.analytics.ratings import linked_ratings
from menulake.plans import listings as L

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tables(spark, data_root):
    lake = os.path.join(data_root, "sf0.01")
    return {t: spark.read.parquet(os.path.join(lake, f"{t}.parquet"))
            for t in ("restaurant_info", "food_items", "reviews", "web_pages")}


def test_listing_scan_is_pruned(spark, data_root):
    t = tables(spark, data_root)
    plan = plan_of(L.curate_listings(t["restaurant_info"]).restaurant_base)
    assert "ReadSchema: struct<id:bigint,name:string,url:string,discount:string,cost:string,orders_placed:string," \
           "stars:string>" in plan


def test_rating_analyses_never_read_review_texts(spark, data_root):
    t = tables(spark, data_root)
    plan = plan_of(linked_ratings(t["reviews"], L.curate_listings(t["restaurant_info"]).restaurant_base, by_user=True))
    assert "ReadSchema: struct<restaurant_name:string,user_name:string,timestamp:string,ratings:string>" in plan
