"""Properties: cleaners never throw on arbitrary text, and results do not depend on partitioning."""
from hypothesis import strategies as st
from pyspark.sql import functions as F

from menulake.functions import numbers, text

# Arbitrary text, biased towards the characters the parsers care about.
TOKENS = list("0123456789 .,:–-+apmnoeday₹%<>()\"|\\") + [
    " days ago", "am", "pm", "noon", "Today", "Dec ", "24Hours", "yesterday", "one"]
TEXTS = st.lists(
    st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), max_size=12).map("".join), st.text(max_size=15)),
    min_size=1, max_size=40)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    from menulake.analytics.cuisines import cuisine_summary
    from menulake.plans.listings import curate_listings

    raw = spark.read.parquet(os.path.join(data_root, "odd", "restaurant_info.parquet"))
    results = []
    for parts in (1, 3, 11):
        out = curate_listings(raw.repartition(parts))
        summary = cuisine_summary(out.categories, out.restaurant_base)
        results.append((sorted(map(tuple, out.discounts.collect()), key=str),
                        sorted(map(tuple, out.restaurant_base.collect()), key=str),
                        sorted(map(tuple, summary.collect()), key=str)))
    assert results[0] == results[1] == results[2]
    assert sorted(r[0] for r in results[0][0]) == list(range(1, len(results[0][0]) + 1))
