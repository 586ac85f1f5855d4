"""Data-quality views of the raw tables: repeats, shared names, spellings and parse failures."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulake.functions.dates import review_date, review_date_sql
from menulake.functions.hours import opening_hours_ctes, with_opening_hours
from menulake.functions.numbers import cost_for_one, item_cost, lenient_float, lenient_int, orders_placed, stars
from menulake.functions.text import pseudonymize_user
from menulake.operators.joins import join_checked_small
from menulake.workspace import checkpoint_root

REVIEW_CONTENT = ["restaurant_name", "user_name", "reviews", "timestamp", "ratings", "type"]


def exact_repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) seen more than once, per table.

    Rows are first grouped by (id, 64-bit hash of the whole row), which shuffles 16 bytes
    per row instead of the row's text; only rows whose (id, hash) occurs more than once are
    then grouped on their full content, so a hash collision can never merge different rows.
    """
    parts = []
    for name, df in tables.items():
        checkpoint_root(df.sparkSession)
        hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in df.columns]))
        candidates = (hashed.groupBy("id", "_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                      .select("id", "_h").checkpoint())
        rows = join_checked_small(hashed, candidates, ["id", "_h"], "left_semi").drop("_h")
        groups = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        parts.append(groups.select(F.lit(name).alias("table_name"), "id", "copies"))
    return reduce(DataFrame.unionByName, parts)


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review content: its values, the smallest id and the group size."""
    agg = reviews.groupBy(*REVIEW_CONTENT).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    return agg.select("id", *REVIEW_CONTENT, "copies")


def latest_listing_per_url(listings: DataFrame) -> DataFrame:
    """The greatest-id card of each listing url, with the number of distinct ids scraped there.

    Rows without a usable url (NULL or the text ``NULL``) are kept, one per distinct row.
    """
    cols = listings.columns
    has_url = F.col("url").isNotNull() & (F.col("url") != "NULL")
    row = F.struct(*[F.col(c) for c in cols])
    per_id = listings.where(has_url).groupBy("url", "id").agg(F.max(row).alias("_row"))
    per_url = per_id.groupBy("url").agg(F.max("_row").alias("_row"), F.count(F.lit(1)).alias("scrapes"))
    latest = per_url.select(*[F.col("_row")[c].alias(c) for c in cols], "scrapes")
    loose = listings.where(~has_url | F.col("url").isNull()).distinct().withColumn("scrapes", F.lit(1).cast("bigint"))
    return latest.unionByName(loose)


def latest_page_per_url(pages: DataFrame, urls: DataFrame | None = None, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """The newest fetch of every url (or of the urls in ``urls.url``) and how many fetches it has.

    Over a Parquet scan, the winning physical row of each url (file and row index) is chosen
    from url, fetch time and row position only; the page bodies are then fetched by that row
    id, so HTML is never sorted.  When the winners fit under ``max_broadcast_bytes`` (measured
    first) they are broadcast and the bodies are probed where they are read, without a
    shuffle; otherwise a shuffled hash join builds on the winners.  Other inputs take the
    newest (fetched_at, html) per url in one aggregation.
    """
    try:
        located = pages.select("url", "fetched_at", "html", F.col("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        if urls is not None:
            pages = pages.join(urls.select("url").distinct(), "url", "left_semi")
        agg = pages.groupBy("url").agg(
            F.max(F.struct("fetched_at", "html")).alias("_p"), F.count(F.lit(1)).alias("fetch_count"))
        return agg.select("url", F.col("_p.html").alias("html"), F.col("_p.fetched_at").alias("fetched_at"),
                          "fetch_count")
    keys = located.select("url", "fetched_at", "_file", "_row")
    if urls is not None:
        keys = keys.join(urls.select("url").distinct(), "url", "left_semi")
    winners = keys.groupBy("url").agg(
        F.max(F.struct("fetched_at", "_file", "_row")).alias("_w"), F.count(F.lit(1)).alias("fetch_count"))
    winners = winners.select("fetch_count", F.col("_w._file").alias("_file"), F.col("_w._row").alias("_row"))
    bodies = located.select("_file", "_row", "url", "html", "fetched_at")
    if urls is not None:
        winners = winners.checkpoint()
        joined = join_checked_small(bodies, winners, ["_file", "_row"], "inner", max_bytes=max_broadcast_bytes)
    else:
        joined = bodies.join(winners.hint("shuffle_hash"), ["_file", "_row"], "inner")
    return joined.select("url", "html", "fetched_at", "fetch_count")


def shared_name_fanout(listings: DataFrame, food_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listing name: rows sharing it in each raw table and the row counts the name joins produce."""
    def counts(df: DataFrame, col: str, alias: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).agg(
            F.count(F.lit(1)).alias(alias))

    out = (
        counts(listings, "name", "listings")
        .join(counts(food_items, "name", "menu_rows"), "name", "left")
        .join(counts(reviews, "restaurant_name", "review_rows"), "name", "left")
        .fillna(0, ["menu_rows", "review_rows"])
    )
    return out.select(
        "name", "listings", "menu_rows", "review_rows",
        (F.col("listings") * F.col("menu_rows")).alias("joined_menu_rows"),
        (F.col("listings") * F.col("review_rows")).alias("joined_review_rows"),
    )


def normal_name(c: Column) -> Column:
    """Spelling-insensitive form of a name: lowercase, no ``percent`` or ``%``, single spaces, trimmed."""
    low = F.lower(c)
    no_pct = F.regexp_replace(low, "percent|%", "")
    return F.trim(F.regexp_replace(no_pct, r"(?U)\s+", " "))


def name_spelling_mismatches(listings: DataFrame, food_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listing names with no exact menu or review counterpart but one equal after normalising spelling."""
    names = listings.where(F.col("name").isNotNull()).select(F.col("name").alias("listing_name")).distinct()
    names = names.withColumn("_norm", normal_name(F.col("listing_name")))
    sources = (
        food_items.select(F.lit("menu").alias("source"), F.col("name").alias("other"))
        .unionByName(reviews.select(F.lit("review").alias("source"), F.col("restaurant_name").alias("other")))
        .where(F.col("other").isNotNull()).distinct()
        .withColumn("_norm", normal_name(F.col("other")))
    )
    matched = names.join(sources, "_norm", "inner").groupBy("listing_name", "source").agg(
        F.max((F.col("other") == F.col("listing_name")).cast("int")).alias("_exact"),
        F.array_sort(F.collect_set("other")).alias("other_names"))
    return matched.where(F.col("_exact") == 0).select("listing_name", "source", "other_names")


def pseudonym_collisions(reviews: DataFrame) -> DataFrame:
    """Pseudonym values shared by two or more distinct user names (NULL counted as a name)."""
    names = reviews.select("user_name").distinct().withColumn("hashed_user_name", pseudonymize_user("user_name"))
    agg = names.groupBy("hashed_user_name").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sort_array(F.collect_list(F.struct("user_name"))).alias("_names"))
    return agg.where(F.col("n_names") >= 2).select(
        "hashed_user_name", "n_names", F.transform("_names", lambda s: s["user_name"]).alias("names"))


def _present(raw: Column) -> Column:
    t = F.trim(raw)
    return raw.isNotNull() & ~t.isin("", "NULL", "None")


def parse_failure_report(listings: DataFrame, food_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per parsed raw column: rows, present values, parsed values and present values that failed."""
    food_items = with_opening_hours(
        food_items.select("item_cost", "no_of_reviews", "delivery_rating", "timings"), opening="_opening")
    checks = {
        "restaurant_info": (listings, [
            ("restaurant_info.cost", "cost", cost_for_one("cost")),
            ("restaurant_info.orders_placed", "orders_placed", orders_placed("orders_placed")),
            ("restaurant_info.stars", "stars", stars("stars")),
        ]),
        "food_items": (food_items, [
            ("food_items.item_cost", "item_cost", item_cost("item_cost")),
            ("food_items.no_of_reviews", "no_of_reviews", lenient_int("no_of_reviews")),
            ("food_items.delivery_rating", "delivery_rating", lenient_float("delivery_rating")),
            ("food_items.timings", "timings", F.col("_opening")),
        ]),
        "reviews": (reviews, [
            ("reviews.ratings", "ratings", lenient_float("ratings")),
            ("reviews.timestamp", "timestamp", review_date("timestamp")),
        ]),
    }
    parts = []
    for df, cols in checks.values():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i, (_, raw, parsed) in enumerate(cols):
            p = _present(F.col(raw))
            aggs += [F.count_if(p).alias(f"p{i}"), F.count_if(parsed.isNotNull()).alias(f"ok{i}"),
                     F.count_if(p & parsed.isNotNull()).alias(f"pok{i}")]
        row = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(src).alias("source"), F.col(f"p{i}").alias("n_present"),
                     F.col(f"ok{i}").alias("n_parsed"), F.col(f"pok{i}").alias("_pok"))
            for i, (src, _, _) in enumerate(cols)]))
        parts.append(row.select("n_rows", stacked.alias("s")).select("s.source", "n_rows", "s.n_present", "s.n_parsed", "s._pok"))
    out = reduce(DataFrame.unionByName, parts)
    failed = F.col("n_present") - F.col("_pok")
    return out.select(
        "source", "n_rows", "n_present", "n_parsed", failed.alias("n_failed"),
        F.when(F.col("n_present") > 0, failed / F.col("n_present")).alias("fail_share"))


# Reference SQL (DuckDB) over the raw views.
EXACT_REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS copies FROM {t} GROUP BY ALL HAVING count(*) > 1"
    .replace("GROUP BY ALL", "GROUP BY " + ", ".join(cols))
    for t, cols in {
        "restaurant_info": ["id", "name", "url", "discount", "categories", "cost", "orders_placed", "stars", "timings"],
        "food_items": ["id", "name", "address", "url", "timings", "no_of_reviews", "delivery_rating", "item_name",
                       "item_cost", "item_description", "veg_non_veg"],
        "reviews": ["id"] + REVIEW_CONTENT,
    }.items())

DEDUP_REVIEWS_SQL = f"""SELECT min(id) AS id, {', '.join(REVIEW_CONTENT)}, CAST(count(*) AS BIGINT) AS copies
FROM reviews GROUP BY {', '.join(REVIEW_CONTENT)}"""

LATEST_PAGE_PER_URL_SQL = """SELECT url, arg_max(html, fetched_at) AS html, max(fetched_at) AS fetched_at,
  CAST(count(*) AS BIGINT) AS fetch_count FROM web_pages GROUP BY url"""

SHARED_NAME_FANOUT_SQL = """
WITH l AS (SELECT name, count(*) AS listings FROM restaurant_info WHERE name IS NOT NULL GROUP BY name),
m AS (SELECT name, count(*) AS menu_rows FROM food_items WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT restaurant_name AS name, count(*) AS review_rows FROM reviews WHERE restaurant_name IS NOT NULL
      GROUP BY restaurant_name)
SELECT l.name, CAST(listings AS BIGINT) AS listings, CAST(coalesce(menu_rows, 0) AS BIGINT) AS menu_rows,
  CAST(coalesce(review_rows, 0) AS BIGINT) AS review_rows,
  CAST(listings * coalesce(menu_rows, 0) AS BIGINT) AS joined_menu_rows,
  CAST(listings * coalesce(review_rows, 0) AS BIGINT) AS joined_review_rows
FROM l LEFT JOIN m ON l.name = m.name LEFT JOIN r ON l.name = r.name"""

LATEST_LISTING_PER_URL_SQL = """
WITH usable AS (SELECT * FROM restaurant_info WHERE url IS NOT NULL AND url <> 'NULL'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY id DESC, name DESC NULLS LAST,
             discount DESC NULLS LAST, categories DESC NULLS LAST, cost DESC NULLS LAST,
             orders_placed DESC NULLS LAST, stars DESC NULLS LAST, timings DESC NULLS LAST) AS rk,
             count(DISTINCT id) OVER (PARTITION BY url) AS scrapes FROM usable)
SELECT id, name, url, discount, categories, cost, orders_placed, stars, timings, CAST(scrapes AS BIGINT) AS scrapes
FROM ranked WHERE rk = 1
UNION ALL
SELECT DISTINCT id, name, url, discount, categories, cost, orders_placed, stars, timings, CAST(1 AS BIGINT)
FROM restaurant_info WHERE url IS NULL OR url = 'NULL'"""

NAME_SPELLING_MISMATCHES_SQL = r"""
WITH n AS (SELECT DISTINCT name AS listing_name,
             trim(regexp_replace(regexp_replace(lower(name), 'percent|%', '', 'g'), '\s+', ' ', 'g')) AS k
           FROM restaurant_info WHERE name IS NOT NULL),
s AS (SELECT DISTINCT source, other,
        trim(regexp_replace(regexp_replace(lower(other), 'percent|%', '', 'g'), '\s+', ' ', 'g')) AS k
      FROM (SELECT 'menu' AS source, name AS other FROM food_items
            UNION ALL SELECT 'review', restaurant_name FROM reviews) WHERE other IS NOT NULL)
SELECT n.listing_name, s.source, list_sort(list(s.other)) AS other_names
FROM n JOIN s ON n.k = s.k
GROUP BY n.listing_name, s.source
HAVING count(*) FILTER (WHERE s.other = n.listing_name) = 0"""


def _parse_failure_sql() -> str:
    decimal = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
    present = "({c} IS NOT NULL AND trim({c}) NOT IN ('', 'NULL', 'None'))"
    checks = [
        ("restaurant_info", "restaurant_info.cost", "cost",
         "CASE WHEN regexp_full_match(trim(substr(split_part(cost, ' ', 1), 2)), '[+-]?[0-9]+(\\.[0-9]+)?') "
         "THEN try_cast(regexp_extract(trim(substr(split_part(cost, ' ', 1), 2)), '^([+-]?[0-9]+)', 1) AS INTEGER) END"),
        ("restaurant_info", "restaurant_info.orders_placed", "orders_placed",
         "CASE WHEN regexp_full_match(trim(regexp_replace(orders_placed, '[^0-9]+', ' ', 'g')), '[0-9]+') "
         "THEN try_cast(trim(regexp_replace(orders_placed, '[^0-9]+', ' ', 'g')) AS INTEGER) END"),
        ("restaurant_info", "restaurant_info.stars", "stars",
         f"CASE WHEN regexp_full_match(trim(regexp_replace(stars, '[^0-9.]', ' ', 'g')), {decimal}) "
         "THEN try_cast(trim(regexp_replace(stars, '[^0-9.]', ' ', 'g')) AS FLOAT) END"),
        ("food_items", "food_items.item_cost", "item_cost",
         f"CASE WHEN regexp_full_match(trim(replace(item_cost, '₹', '')), {decimal}) "
         "THEN try_cast(trim(replace(item_cost, '₹', '')) AS FLOAT) END"),
        ("food_items", "food_items.no_of_reviews", "no_of_reviews",
         "CASE WHEN regexp_full_match(trim(no_of_reviews), '[+-]?[0-9]+(\\.[0-9]+)?') "
         "THEN try_cast(regexp_extract(trim(no_of_reviews), '^([+-]?[0-9]+)', 1) AS INTEGER) END"),
        ("food_items", "food_items.delivery_rating", "delivery_rating",
         f"CASE WHEN regexp_full_match(trim(delivery_rating), {decimal}) THEN try_cast(trim(delivery_rating) AS FLOAT) END"),
        ("_hours", "food_items.timings", "timings", "opening_time"),
        ("reviews", "reviews.ratings", "ratings",
         f"CASE WHEN regexp_full_match(trim(ratings), {decimal}) THEN try_cast(trim(ratings) AS FLOAT) END"),
        ("reviews", "reviews.timestamp", "timestamp", review_date_sql("timestamp")),
    ]
    parts = []
    for table, source, col, parsed in checks:
        p = present.format(c=col)
        parts.append(
            f"SELECT '{source}' AS source, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS n_present, "
            f"CAST(count(*) FILTER (WHERE ({parsed}) IS NOT NULL) AS BIGINT) AS n_parsed, "
            f"CAST(count(*) FILTER (WHERE {p}) - count(*) FILTER (WHERE {p} AND ({parsed}) IS NOT NULL) AS BIGINT) "
            f"AS n_failed, "
            f"(count(*) FILTER (WHERE {p}) - count(*) FILTER (WHERE {p} AND ({parsed}) IS NOT NULL)) "
            f"/ nullif(count(*) FILTER (WHERE {p}), 0) AS fail_share FROM {table}")
    return f"WITH {opening_hours_ctes('food_items')} " + " UNION ALL ".join(parts)


PARSE_FAILURE_REPORT_SQL = _parse_failure_sql()

PAGE_PLAIN_TEXT_SQL = "SELECT page_id, regexp_replace(html, '<[^>]*>', '', 'g') AS text FROM pages"
