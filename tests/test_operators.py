"""Distributed operators against brute-force versions on small made-up inputs."""

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from menulake.operators.components import component_sizes, connected_components
from menulake.operators.joins import skew_safe_join
from menulake.operators.sequence import with_sequence
from menulake.operators.topk import top_k_per_group


def test_skew_safe_join_equals_join(spark):
    rng = random.Random(1)
    big = spark.createDataFrame([(i, rng.choice(["hot"] * 8 + ["a", "b", None])) for i in range(400)], "i int, k string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "k2 string, v int")
    for how in ("inner", "left"):
        want = sorted(map(tuple, big.join(small, big.k == small.k2, how).collect()), key=str)
        got = sorted(map(tuple, skew_safe_join(big, small, "k", "k2", how=how, buckets=8, min_share=0.1).collect()),
                     key=str)
        assert got == want


def test_skew_safe_join_computes_columns_once(spark):
    big = spark.createDataFrame([(i, "hot") for i in range(20)], "i int, k string").withColumn("v", F.regexp_replace("k", "o", "a"))
    small = spark.createDataFrame([("hot", 1)], "k2 string, w int")
    plan = skew_safe_join(big, small, "k", "k2")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == plan.count("xxhash64(") == 1


def test_top_k_equals_window(spark):
    rng = random.Random(2)
    df = spark.createDataFrame([(rng.choice("xyz"), i, rng.randint(0, 30)) for i in range(300)], "g string, i int, v int")
    order = [F.col("v").desc(), F.col("i").asc()]
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 7")
    got = top_k_per_group(df, ["g"], order, 7, buckets=5)
    assert sorted(map(tuple, got.select("g", "i", "v", "rank").collect())) == sorted(
        map(tuple, want.select("g", "i", "v", "rank").collect()))


def test_sequence_is_global_order(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in random.Random(3).sample(range(5000), 900)], "k string")
    got = with_sequence(df, [F.col("k")], start=11, partitions=7).orderBy("seq").collect()
    keys = [r["k"] for r in got]
    assert keys == sorted(keys)
    assert [r["seq"] for r in got] == list(range(11, 11 + 900))


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    nodes = list(range(1, 120))
    edges = [(n, f"k{rng.randint(0, 60)}") for n in nodes if rng.random() < 0.8]
    edges += [(n, "hub") for n in nodes[:15]]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    size = {n: sum(1 for m in nodes if comp[m] == comp[n]) for n in nodes}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node long")
    edf = spark.createDataFrame(edges, "node long, key string")
    got = {r["node"]: (r["component"], r["size"]) for r in
           component_sizes(connected_components(ndf, edf)).collect()}
    assert got == {n: (comp[n], size[n]) for n in nodes}


def _jaccard(a, b):
    def grams(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    ga, gb = grams(a), grams(b)
    return len(ga & gb) / len(ga | gb)


def test_a_long_chain_of_links_is_one_component(spark):
    nodes = spark.createDataFrame([(i,) for i in range(300)], "node long")
    edges = spark.createDataFrame([(i, k) for i in range(300) for k in (i, i + 1)], "node long, key long")
    assert connected_components(nodes, edges).where("component != 0").count() == 0
