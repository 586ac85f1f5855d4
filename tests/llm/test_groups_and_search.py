"""Near duplicates, nearest vectors and shards against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from menulake.llm import near_duplicates, nearest, sharding


def _shingles(text, n):
    w = (text or "").split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randint(0, 4000)}"
    texts = [None, "", " \n", "one", "One", "one two", "a b c d"]
    for size, copies in ((6, 6), (30, 12), (80, 40), (300, 5)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 12))):
                copy[rng.randrange(size)] = word()
            texts += [" ".join(copy)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    sets = [_shingles(t and t.lower(), 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id until nothing changes
        before = list(group)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, words=4).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_near_copies_are_found_among_many_texts_with_one_long_passage(spark):
    words = lambda n, of: " ".join(f"{of}w{i}" for i in range(n))
    passage, rows = words(85, "all"), []
    for i in range(1200):  # similarity 0.73 to all others; each even text of the first 200 and its successor have 0.81
        own = f"{words(5, f'p{i // 2}')} {words(10, f't{i}')}" if i < 200 else words(15, f"t{i}")
        rows.append((i, f"{passage} {own}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    gone = near_duplicates.near_duplicate_groups(docs).where("not kept")
    assert sorted((r.doc_id, r.component_id) for r in gone.collect()) == [(i + 1, i) for i in range(0, 200, 2)]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(50))
    rows = [(1, long, 5), (2, long + " more", 6), (3, None, 7), (3, None, 7), (4, "other", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]
    assert near_duplicates.drop_near_duplicates(docs.where("false")).count() == 0


def test_top_k_matches_all_scores_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 6)), 1)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1020, [1.0, None] + [0.0] * 4, 0), (1040, [float("nan")] * 6, 0), (1060, [float("inf")] * 6, 0), (1080, [1.0] * 3, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest.top_k(df, F.col("vec_id") % 20 == 0, k=9, shard_rows=150, block_rows=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    want = {}
    for q in range(0, 700, 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:9]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert nearest.top_k(df.where("false"), F.lit(True)).count() == 0


def test_top_k_of_large_components(spark):
    vectors = [[5e7, 1.0], [1e7, 0.0], [1e7, 1 / 64], [-3e7, 2.0], [1.0, 1.0], [1e300, 0.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.top_k(df.where("vec_id < 5"), F.col("vec_id") == 0, k=3, shard_rows=2).orderBy("rank").collect()
    score = lambda v: int(64 * 5e7) * int(64 * v[0]) + 64 * int(64 * v[1])  # above 2**53, where doubles would tie
    assert [(r.vec_id, r.score) for r in got] == [(2, score(vectors[2])), (1, score(vectors[1])), (4, score(vectors[4]))]
    best = nearest.top_k(df, F.col("vec_id") == 0, k=1).first()
    assert (best.vec_id, best.score) == (5, nearest.LARGEST)


def test_shards_are_even_although_one_source_holds_most_rows(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 300) if i % 9 else None, rng.choice(["hot"] * 9 + ["b", None]), "en", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int")
    got = sharding.shard_documents(docs, 7).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == 4000 and list(size.index) == list(range(7))
    assert size.max() - size.min() <= 4 * (600 + sharding.ROW_BYTES)
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.shard_documents(docs.where("false"), 7).count() == 0
    repeated = spark.createDataFrame([(1, "a", None, None, 1)] * 5, docs.schema)
    assert sorted(r.slot for r in sharding.shard_documents(repeated, 1).collect()) == list(range(5))
