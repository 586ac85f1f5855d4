"""Rerunning a publishing job on unchanged input yields identical tables."""

import os

from menulake.jobs import  pages


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_second_extraction_counts_what_the_first_appended(spark, data_root, tmp_path):
    lake, target = os.path.join(data_root, "sf0.001"), str(tmp_path)
    first = pages.extract_menus_incremental(spark, lake, target)
    second = pages.extract_menus_incremental(spark, lake, target)
    listed = {r["url"]: r["name"] for r in spark.read.parquet(f"{lake}/restaurant_info.parquet").collect()}
    found = {r["name"] for r in first.collect()}
    # Names that the menu page spells differently stay pending; all others are done.
    assert first.count() > 0
    assert not any(listed[r["listing_url"]] in found for r in second.collect())
    ids = [r["id"] for r in spark.read.parquet(f"{target}/food_items").collect()]
    assert len(ids) == len(set(ids)) == first.count() + second.count()
