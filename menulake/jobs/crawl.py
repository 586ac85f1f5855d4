"""Jobs that let the raw tables grow: crawl rounds over stored pages, and menus read again when they change.

The raw tables are the lake's own and the rows that earlier runs committed under ``target``.  Each round commits its
rows to all its tables at once, so a run that fails halfway leaves them as they were, and the next run goes on
from the grown tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.jobs.curation import publish_curated, row_counts
from menulake.plans import extraction as X
from menulake.schemas import RAW_TABLE_COLUMNS
from menulake.sources.append import commit_rows, number_after_max, with_committed
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder


def _numbered(rows: DataFrame, table: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` as written, with new ids of ``table``; equal rows keep their number when the job reads them again."""
    keys: list[Column] = [F.col(c) for c in order]
    rows = rows.withColumn("_copy", F.monotonically_increasing_id())
    return write_and_reload(number_after_max(rows, table, [*keys, F.col("_copy")]).drop("_copy"), folder)


def crawl_round(raw: dict[str, DataFrame], pages: DataFrame) -> dict[str, DataFrame]:
    """New rows of the three raw tables: all listing cards, then menus and reviews of listings that have none."""
    folder = run_folder(pages.sparkSession, "crawl")
    new = {}

    def add(name: str, rows: DataFrame, *order: str) -> None:
        new[name] = _numbered(rows, raw[name], list(order), f"{folder}/{name}").select(*RAW_TABLE_COLUMNS[name])

    add("restaurant_info", X.extract_listings(pages), "page_url", "pos")
    listings = raw["restaurant_info"].unionByName(new["restaurant_info"])
    add("food_items", X.extract_menus_incremental(listings, raw["food_items"], pages), "listing_url", "pos")
    add("reviews", X.extract_reviews_incremental(listings, raw["reviews"], pages), "page_url", "review_key")
    return new


def crawl_and_curate(spark: SparkSession, data_dir: str, target: str | None = None, rounds: int = 2) -> DataFrame:
    """Extract the stored pages into the raw tables and curate them, ``rounds`` times; rows of each table after each round."""
    target = target or run_folder(spark, "crawl_and_curate")
    pages = read_table(spark, data_dir, "web_pages")
    given = {name: read_table(spark, data_dir, name).select(*columns) for name, columns in RAW_TABLE_COLUMNS.items()}
    counts = []
    for n in range(1, rounds + 1):
        commit_rows(f"{target}/raw", crawl_round({name: with_committed(df, f"{target}/raw", name) for name, df in given.items()}, pages))
        raw = {name: with_committed(df, f"{target}/raw", name) for name, df in given.items()}
        curated = publish_curated(spark, raw["restaurant_info"], raw["food_items"], raw["reviews"], f"{target}/curated")
        tables = {f"raw.{name}": df for name, df in raw.items()} | {f"curated.{name}": df for name, df in curated.items()}
        counts.append(row_counts(tables).select(F.lit(n).alias("round"), "table_name", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def refresh_stale_menus(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Menu rows of stored pages newer than the last menu scrape, added to food_items and menu_scrapes under the same new ids."""
    log = f"{target or run_folder(spark, 'refresh_stale_menus')}/raw"
    listings, food_items, scrapes = (
        with_committed(read_table(spark, data_dir, name), log, name) for name in ("restaurant_info", "food_items", "menu_scrapes"))
    found = X.refresh_stale_menus(listings, food_items, scrapes, read_table(spark, data_dir, "web_pages"))
    rows = _numbered(found, food_items, ["listing_url", "pos"], f"{run_folder(spark, 'stale_menus')}/rows")
    commit_rows(log, {"food_items": rows.select(*RAW_TABLE_COLUMNS["food_items"]),
                      "menu_scrapes": rows.select(F.col("id").alias("item_id"), "scraped_at")})
    return rows.drop("id")
