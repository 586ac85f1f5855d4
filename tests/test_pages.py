"""HTML and embedded-JSON extraction (pages below are made up for the tests)."""

import html as htmllib
import json
import os

import pyarrow as pa
from pyspark.sql import functions as F


def render_card(r):
    esc = htmllib.escape
    offer = f'<span class="rc-t rc-off">{esc(r["discount"])}</span>' if r["discount"] else ""
    return (f'<div class="rc-card xq1"><a href="{esc(r["url"])}" class="rc-link"><img src="/i.jpg"></a>'
            f'<div class="rc-body"><h4>{esc(r["name"])}</h4><div class="rc-star">{esc(r["stars"])}</div>{offer}'
            f'<span class="rc-t rc-eta">30 min</span><p class="rc-t rc-cat">{esc(r["categories"])}'
            f'<p class="rc-t rc-cost">{esc(r["cost"])}</p></div></div>')


def payload_page(obj, extra=""):
    literal = json.dumps(json.dumps(obj))
    return f'<html><script>window.__S = JSON.parse({literal});{extra}</script></html>'


def test_shared_pages_parse(spark, data_root):
    from menulake.jobs import pages as P

    lake = os.path.join(data_root, "sf0.01")
    items = P.page_list_items(spark, lake)
    links = P.page_links(spark, lake)
    assert items.count() > 0 and links.count() > 0
    assert items.where(F.col("text").contains("<")).count() == 0
    text = P.page_plain_text(spark, lake)
    again = text.select("page_id", F.regexp_replace("text", "<[^>]*>", "").alias("t2"), "text")
    assert again.where(F.col("t2") != F.col("text")).count() == 0


def render_menu(header, dishes):
    esc = htmllib.escape
    parts = [f'<html><head><script>if (a < b) {{ x = "</p>"; }}</script></head><body>',
             f'<h1 class="mp-name hd1">{esc(header["name"])}</h1>',
             f'<a class="mp-addr" href="{esc(header["url"])}">{esc(header["address"])}</a>',
             f'<span class="mp-hours">{esc(header["timings"])}</span>',
             '<span class="mp-count">9</span>', f'<span class="mp-count">{esc(header["no_of_reviews"])}</span>',
             f'<span class="mp-rate dl">{esc(header["delivery_rating"])}</span><p>Recommended<br>']
    for d in dishes:
        flag = f'<div class="mp-flag" type="{esc(d["veg_non_veg"])}"></div>' if d["veg_non_veg"] else ""
        parts.append(f'<div class="mp-dish">{flag}<h4>{esc(d["item_name"])}</h4>'
                     f'<span class="mp-price">{esc(d["item_cost"])}</span><p class="mp-desc">{esc(d["item_description"])}'
                     f'</div>')
    return "".join(parts) + "</body></html>"
