"""Page jobs: generic extraction over the shared page table and scraping from stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.analytics.quality import latest_listing_per_url
from menulake.functions.text import strip_tags
from menulake.operators import frontier
from menulake.operators.html import extract_records
from menulake.plans import branches as B
from menulake.plans import extraction as X
from menulake.schemas import FOOD_ITEMS_COLUMNS, RESTAURANT_INFO_COLUMNS, REVIEWS_COLUMNS
from menulake.sources.append import append_rows, number_after_max, with_appended
from menulake.sources.publish import publish_tables
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder

LISTING_COMPARED = ["name", "discount", "categories", "cost", "orders_placed", "stars", "timings"]


def page_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``li`` element of every shared page, in document order, with its text."""
    pages = read_table(spark, data_dir, "pages").where(F.col("html").isNotNull())
    return extract_records(pages, ["page_id"], [{"name": "text", "sel": None}], {"tag": "li"}).select(
        "page_id", "pos", "text")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of every shared page with its target and text."""
    pages = read_table(spark, data_dir, "pages").where(F.col("html").isNotNull())
    fields = [{"name": "href", "sel": None, "take": "attr:href"}, {"name": "text", "sel": None}]
    return extract_records(pages, ["page_id"], fields, {"tag": "a", "has_attr": "href"}).select(
        "page_id", "pos", "href", "text")


def page_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shared page with every angle-bracket span deleted."""
    return read_table(spark, data_dir, "pages").select("page_id", strip_tags("html").alias("text"))


def embedded_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the JSON state embedded in every stored fetch."""
    return X.embedded_json_payloads(read_table(spark, data_dir, "web_pages"))


def review_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review embedded in every stored fetch, raw."""
    return X.review_entries(read_table(spark, data_dir, "web_pages"))


def menu_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant header of every stored menu page."""
    return X.menu_headers(read_table(spark, data_dir, "web_pages"))


def menu_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dish of every stored menu page."""
    return X.menu_dishes(read_table(spark, data_dir, "web_pages"))


def pending_menu_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing urls whose restaurant name has no menu row yet."""
    return frontier.pending_menu_urls(read_table(spark, data_dir, "restaurant_info"),
                                      read_table(spark, data_dir, "food_items"))


def pending_review_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing urls whose restaurant name has no review row yet, by url descending."""
    return frontier.pending_review_urls(read_table(spark, data_dir, "restaurant_info"),
                                        read_table(spark, data_dir, "reviews"))


def review_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered review pages to fetch for each pending listing."""
    t = {n: read_table(spark, data_dir, n) for n in ("restaurant_info", "reviews", "web_pages")}
    return X.review_page_urls(t["restaurant_info"], t["reviews"], t["web_pages"])


def _append(spark: SparkSession, rows: DataFrame, existing: DataFrame, order: list, table: str,
            columns: list[str], target: str | None) -> DataFrame:
    numbered = number_after_max(rows, existing, order)
    folder = run_folder(spark, "extracted")
    written = write_and_reload(numbered, f"{folder}/{table}_rows")
    append_rows(written, columns, f"{target or folder}/{table}")
    return written


def extract_listings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Listing cards of the stored listing pages, appended to restaurant_info with new ids.

    The raw table is the lake's table and what earlier runs appended under ``target``; without a
    target the new rows go to a folder of this run.  The two jobs below work alike.
    """
    rows = X.extract_listings(read_table(spark, data_dir, "web_pages"))
    existing = with_appended(read_table(spark, data_dir, "restaurant_info"), target, "restaurant_info")
    written = _append(spark, rows, existing, [F.col("page_url"), F.col("pos")], "restaurant_info",
                      RESTAURANT_INFO_COLUMNS, target)
    return written.select("page_url", "pos", "name", "url", "discount", "categories", "cost", "orders_placed",
                          "stars", "timings")


def extract_menus_incremental(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """New raw menu rows for listings without menu rows, appended to food_items with new ids."""
    t = {n: with_appended(read_table(spark, data_dir, n), target, n) for n in ("restaurant_info", "food_items")}
    rows = X.extract_menus_incremental(t["restaurant_info"], t["food_items"], read_table(spark, data_dir, "web_pages"))
    rows = rows.withColumn("_k", F.monotonically_increasing_id())
    written = _append(spark, rows, t["food_items"], [F.col("listing_url"), F.col("_k"), F.col("pos")],
                      "food_items", FOOD_ITEMS_COLUMNS, target)
    return written.drop("_k", "id")


def extract_reviews_incremental(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """New raw review rows from stored review pages of listings without reviews, appended with new ids."""
    t = {n: with_appended(read_table(spark, data_dir, n), target, n) for n in ("restaurant_info", "reviews")}
    rows = X.extract_reviews_incremental(t["restaurant_info"], t["reviews"], read_table(spark, data_dir, "web_pages"))
    rows = rows.withColumn("_k", F.monotonically_increasing_id())
    written = _append(spark, rows, t["reviews"], [F.col("page_url"), F.col("review_key"), F.col("_k")],
                      "reviews", REVIEWS_COLUMNS, target)
    return written.drop("_k", "id")


def new_and_changed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each crawled listing card against the latest known card of its url."""
    crawl = X.extract_listings(read_table(spark, data_dir, "web_pages")).where(F.col("url") != "NULL")
    known = latest_listing_per_url(read_table(spark, data_dir, "restaurant_info")).select(
        F.col("url").alias("_url"), *[F.col(c).alias(f"_k_{c}") for c in LISTING_COMPARED])
    joined = crawl.join(known, crawl["url"] == known["_url"], "left")
    diffs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_k_{c}")), F.lit(c)) for c in LISTING_COMPARED]),
                     lambda x: x.isNotNull())
    is_new = F.col("_url").isNull()
    status = F.when(is_new, "new").when(F.size(diffs) > 0, "changed").otherwise("unchanged")
    changed = F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_sort(diffs))
    return joined.select("page_url", "pos", "url", status.alias("status"), changed.alias("changed_fields"))


def curate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restaurants, items and reviews of each branch, found by the addresses of its pages; return a summary."""
    pages, branch = read_table(spark, data_dir, "web_pages"), B.branches(read_table(spark, data_dir, "restaurant_info"))
    restaurants, items = B.branch_menus(branch, pages)
    tables = {"restaurants": restaurants, "items": items, "reviews": B.branch_reviews(branch, pages)}
    folder = publish_tables(spark, run_folder(spark, "curate_by_branch"), tables)
    return B.branch_summary(*[spark.read.parquet(f"{folder}/{name}") for name in tables])
